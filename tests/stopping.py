"""Inject a mid-job failure to simulate losing a node."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from forgemart.sources.published import PublishedTable
from forgemart.sources.tables import Table


@contextmanager
def stopping_after(writes: int):
    """Fail the enclosed job immediately after it publishes ``writes`` table versions."""
    attempts = count(1)

    def patch_publish(table_cls):
        original_publish = table_cls.publish

        def publish_or_fail(*args):
            attempt = next(attempts)
            result = original_publish(*args) if attempt <= writes else None
            if attempt >= writes:
                raise RuntimeError("stopped on purpose")
            return result

        return patch.object(table_cls, "publish", publish_or_fail)

    with patch_publish(Table), patch_publish(PublishedTable):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield

"""Tables for downstream consumers: a stable directory holding only the current Parquet files.

A new version is written to a staging path, where it can be validated, then swapped in by renaming.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from forgemart.files import Location, write_new
from forgemart.operators.joins import KeyFilter, lookup
from forgemart.schemas import TableSpec
from forgemart.sources.tables import conform_to_schema

# Number of replaced versions to retain for rollback.
RETAINED_VERSIONS = 1

_PUBLISHED = "_PUBLISHED"


class PublishedTable:
    """A table published at ``<root>/<name>``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self.folder = f"{root}/{spec.name}"
        self._staging = f"{root}/_staged/{spec.name}"
        self._history = f"{root}/_replaced/{spec.name}"

    def exists(self) -> bool:
        return self._current() is not None

    def read(self, version_path: str | None = None) -> DataFrame:
        """Read the current version, or the staged or replaced version at ``version_path``."""
        if path := version_path or self._current():
            return self.spark.read.schema(self.spec.ddl).parquet(path)
        return conform_to_schema(self.spark.range(0).select(), self.spec)

    def has_mark(self, marker: str) -> bool:
        """Return whether the current version was published with the given marker file."""
        current_path = self._current()
        return (
            bool(current_path)
            and Location(self.spark, f"{current_path}/{marker}").exists()
        )

    def replaced_versions(self) -> list[str]:
        """List the paths of replaced versions that are still stored, oldest first."""
        return sorted(Location(self.spark, f"{self._history}/*").matches())

    def expired_versions(self) -> list[str]:
        return self.replaced_versions()[::-1][RETAINED_VERSIONS:]

    def stage(self, df: DataFrame) -> str:
        """Write a staged version, not yet visible to readers, and return its path."""
        staged_path = f"{self._staging}/{uuid.uuid4().hex}"
        write_new(df.select(*self.spec.columns), staged_path)
        return staged_path

    def discard(self, staged_path: str) -> None:
        Location(self.spark, staged_path).remove_if_own()

    def publish(self, staged_path: str, marker: str | None = None) -> DataFrame:
        """Promote a staged version to current and return its rows.

        Expired versions are deleted only if this process wrote them.
        """
        for name in filter(None, (_PUBLISHED, marker)):
            Location(self.spark, f"{staged_path}/{name}").touch()
        history = self.replaced_versions()
        current = Location(self.spark, self.folder)
        if current.exists():
            version_number = int(history[-1].rpartition("/")[2]) + 1 if history else 1
            current.move_to(
                Location(self.spark, f"{self._history}/{version_number:09}")
            )
        Location(self.spark, staged_path).move_to(current)
        for version_path in self.expired_versions():
            Location(self.spark, version_path).remove_if_own()
        return self.read(self.folder)

    def replace(self, df: DataFrame, marker: str | None = None) -> DataFrame:
        return self.publish(self.stage(df), marker)

    def restore(self) -> DataFrame:
        """Roll back by republishing the most recently replaced version."""
        return self.replace(self.read(self.replaced_versions()[-1]))

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, marker: str | None = None
    ) -> DataFrame:
        """Publish ``df`` in place of the rows matching ``keys``, copying other rows unchanged."""
        existing = self.read()
        key_filter = KeyFilter(keys, self.spec.key)
        unmatched = lookup(
            key_filter.candidates(existing), keys, self.spec.key, "left_anti"
        )
        return self.replace(
            key_filter.others(existing).union(unmatched).unionByName(df), marker
        )

    def _current(self) -> str | None:
        """Return the current path, or the last replaced version if a job died between renames."""
        if Location(self.spark, f"{self.folder}/{_PUBLISHED}").exists():
            return self.folder
        return max(self.replaced_versions(), default=None)

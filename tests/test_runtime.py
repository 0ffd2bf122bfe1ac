"""Intermediate data uses the configured checkpoint directory, and parallel steps fail cleanly."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forgemart import runtime


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a fake YARN session that records the checkpoint directory set on it."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert runtime.shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_fake_cluster_session({}))


def test_spool_writes_to_checkpoint_dir(spark):
    spooled_df = runtime.spool(spark.range(10))
    assert spooled_df.count() == 10
    checkpoint_dir = runtime.shared_folder(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in spooled_df.inputFiles())


def test_failed_parallel_step_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


@pytest.mark.parametrize("row_groups, is_spread", [(1, True), (64, False)])
def test_scan_is_repartitioned_only_when_parallelism_is_low(
    spark, tmp_path, row_groups, is_spread
):
    path = str(tmp_path / "one file")
    arrow_table = pa.table(
        {"text": [random.Random(seed).randbytes(800).hex() for seed in range(6400)]}
    )
    pq.write_table(arrow_table, path, row_group_size=len(arrow_table) // row_groups)
    small_split_session = runtime.clone_session(
        spark, {"spark.sql.files.openCostInBytes": "1"}
    )
    df = small_split_session.read.parquet(path)
    assert (runtime.repartition_small_scan(df) is not df) == is_spread


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    parent = runtime.clone_session(spark, {"team.colour": "red", "team.size": "3"})
    child = runtime.clone_session(parent, {"team.size": "4"})
    assert (child.conf.get("team.colour"), child.conf.get("team.size")) == ("red", "4")
    assert parent.conf.get("team.size") == "3"

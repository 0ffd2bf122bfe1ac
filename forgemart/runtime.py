"""Helpers for multi-step jobs: shared scratch space, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgemart.files import Location

# Up to this size, repartitioning a scan is cheaper than checking whether it is needed.
SMALL_SCAN_BYTES = 8 * 1024 * 1024

# Thread-local Spark property holding the scratch scope's path. ``run_in_parallel`` propagates it.
_SCOPE = "forgemart.scratchScope"


def shared_folder(spark: SparkSession) -> str:
    """Return the intermediate data directory, which all executors share and which outlives them.

    This is the session's ``spark.checkpoint.dir``. It may be unset only in local mode, where a
    temporary directory is used instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = (
            configured_dir or f"{tempfile.gettempdir()}/forgemart-{uuid.uuid4().hex}"
        )
        if not configured_dir:
            Location(spark, checkpoint_dir).make_temporary()
        sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the shared one, removed when its scope or the application ends."""
    parent_dir = spark.sparkContext.getLocalProperty(_SCOPE) or shared_folder(
        spark
    ).rstrip("/")
    scratch_dir = f"{parent_dir}/forgemart-{uuid.uuid4().hex}"
    Location(spark, scratch_dir).make_temporary()
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch directories and spooled data created inside this block."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE)
    scratch_dir = scratch_folder(spark)
    sc.setLocalProperty(_SCOPE, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, outer_scope)
        Location(spark, scratch_dir).remove_if_own()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so later plans get column pruning and size statistics.

    The result is bound to the ``reader`` session, which defaults to the session of ``rows``.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def repartition_small_scan(
    rows: DataFrame, bytes_per_task: int = 2 * 1024 * 1024
) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    Scan parallelism is limited to one task per row group, and one row group of compressed text
    can take minutes to parse. Input with enough files or row groups is returned unchanged.
    ``bytes_per_task`` is the minimum on-disk input size that justifies a separate task.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if 2 * len(files) > num_cores:
        return rows
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    num_partitions = min(num_cores, total_bytes // bytes_per_task)
    if num_partitions < 2:
        return rows
    non_empty_partitions = rows.select(F.spark_partition_id()).distinct()
    if (
        total_bytes > SMALL_SCAN_BYTES
        and 2 * non_empty_partitions.count() > num_partitions
    ):
        return rows
    return rows.repartition(num_partitions)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply config ``overrides`` without affecting other sessions."""
    session = spark.newSession()
    runtime_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**runtime_conf, **overrides}.items():
        session.conf.set(key, value)
    return session


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    If one fails, the others still finish before its error is raised.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_summary_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame of job status rows, using Arrow to avoid starting Python workers."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, None if rows else pa_schema), schema
    )

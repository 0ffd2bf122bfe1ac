"""Readers for input tables at ``<folder>/<name>.<format>``, each a single file or a directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgemart.files import Location
from forgemart.schemas import RAW_TABLES, TableSpec
from forgemart.sources.tables import Table

# Reader options per format. A malformed JSON line fails the job instead of producing nulls,
# and the string length limit is raised to the maximum to allow large page bodies.
FORMATS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)},
}

# Warehouse metadata file holding the path of its origin, the directory that seeds its raw tables.
ORIGIN_FILE = "_ORIGIN"


def dataset_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder}/{name}.{file_format}"


def read_dataset(
    spark: SparkSession, folder: str, spec: TableSpec, file_format: str = "parquet"
) -> DataFrame:
    """Read a table by name with its declared schema. ``folder`` may also be a warehouse root."""
    path = dataset_path(folder, spec.name, file_format)
    if (
        not Location(spark, path).exists()
        and (table := open_table(spark, folder, spec)).exists()
    ):
        return table.read()
    reader = (
        spark.read.format(file_format).options(**FORMATS[file_format]).schema(spec.ddl)
    )
    return reader.load(path)


def open_table(
    spark: SparkSession,
    root: str,
    spec: TableSpec,
    initial: Callable[[], DataFrame] | None = None,
) -> Table:
    """Open a table in the warehouse at ``root``. By default, the origin seeds raw tables."""
    origin = None if initial else _read_table_origin(spark, root, spec)
    if origin and find_table_path(spark, origin, spec):
        initial = partial(read_dataset, spark, origin, spec)
    return Table(spark, f"{root}/{spec.name}", spec, initial)


def find_table_path(spark: SparkSession, folder: str, spec: TableSpec) -> str | None:
    """Find a table's latest full snapshot in a directory, a warehouse or its chain of origins."""
    if Location(spark, path := dataset_path(folder, spec.name)).exists():
        return path
    versions = Table(spark, f"{folder}/{spec.name}", spec).versions()
    if snapshot_paths := [
        version.path for version in versions if version.kind == "full"
    ]:
        return snapshot_paths[-1]
    origin = _read_table_origin(spark, folder, spec)
    return origin and find_table_path(spark, origin, spec)


def read_origin(spark: SparkSession, root: str) -> str | None:
    origin_file = Location(spark, f"{root}/{ORIGIN_FILE}")
    if not origin_file.exists():
        return None
    if not Location(spark, origin := origin_file.read_text()).exists():
        raise FileNotFoundError(f"{origin}, the origin of the warehouse {root}")
    return origin


def _read_table_origin(spark: SparkSession, root: str, spec: TableSpec) -> str | None:
    is_raw = any(spec.name == raw_spec.name for raw_spec in RAW_TABLES)
    return read_origin(spark, root) if is_raw else None


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the raw repositories, commits and issues, in that order, keyed by table name."""
    return {spec.name: read_dataset(spark, folder, spec) for spec in RAW_TABLES}


def stream_dataset(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    file_format: str = "parquet",
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    path = dataset_path(folder, spec.name, file_format)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{folder}/{{{spec.name}}}.{file_format}"
    reader = (
        spark.readStream.format(file_format)
        .options(**FORMATS[file_format])
        .schema(spec.ddl)
    )
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    # By default, Spark skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").load(path)

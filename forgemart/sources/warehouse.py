"""A file-based warehouse with one subdirectory per table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forgemart.files import Location
from forgemart.runtime import scratch_folder
from forgemart.schemas import RAW_TABLES, TableSpec
from forgemart.sources.datasets import (
    ORIGIN_FILE,
    find_table_path,
    open_table,
    read_origin,
)
from forgemart.sources.published import PublishedTable
from forgemart.sources.tables import Table, infer_table_spec


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under ``root``.

    ``origin`` is an input directory or another warehouse that supplies the initial raw tables.
    Each is read in place until its first write copies it into this warehouse (copy-on-write). The
    origin is never modified. Its path is persisted, so it only needs to be passed once.
    """

    spark: SparkSession
    root: str
    origin: str | None = None

    def __post_init__(self):
        if not self.origin:
            return
        origin = Location(self.spark, self.origin)
        if not origin.exists():
            raise FileNotFoundError(self.origin)
        stored_origin = read_origin(self.spark, self.root)
        if stored_origin and stored_origin != str(origin):
            raise ValueError(
                f"the warehouse {self.root} was started from {stored_origin}"
            )
        if not stored_origin:
            Location(self.spark, f"{self.root}/{ORIGIN_FILE}").write_text(str(origin))

    @classmethod
    def temporary(cls, spark: SparkSession, origin: str | None = None) -> "Warehouse":
        """Create a warehouse in the shared scratch space that is deleted on application exit."""
        return cls(spark, scratch_folder(spark), origin)

    def table(
        self, spec: TableSpec, initial: Callable[[], DataFrame] | None = None
    ) -> Table:
        """Open a table, using ``initial`` to supply its contents until the first write."""
        return open_table(self.spark, self.root, spec, initial)

    def table_to_change(self, spec: TableSpec) -> Table:
        """Open a table, extending ``spec`` with extra stored columns so writes preserve them."""
        dtypes = (self.written_spec(spec) or spec).types
        extra_cols = [
            f"{name} {dtype}"
            for name, dtype in dtypes.items()
            if name not in spec.types
        ]
        return self.table(spec.extended(", ".join(extra_cols)) if extra_cols else spec)

    def published(self, spec: TableSpec) -> PublishedTable:
        """Open a mart or report, stored as plain Parquet at ``<root>/<name>``."""
        return PublishedTable(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        table = self.table(spec)
        return (table if table.exists() else self.published(spec)).read()

    def read_raw_tables(self) -> dict[str, DataFrame]:
        """Read the raw repositories, commits and issues, in that order, keyed by table name."""
        return {spec.name: self.read(spec) for spec in RAW_TABLES}

    def written_spec(self, spec: TableSpec) -> TableSpec | None:
        """Infer a spec from the table's on-disk schema, or return None if it does not exist."""
        path = find_table_path(self.spark, self.root, spec)
        return (
            infer_table_spec(spec.name, self.spark.read.parquet(path), spec.key)
            if path
            else None
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read the written data back."""
        table = self.table(infer_table_spec(name, df))
        return table.scan(table.replace(df))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``save``, but for a table read by external tools."""
        return self.published(infer_table_spec(name, df)).replace(df)

    def expired_versions(self) -> list[str]:
        """List expired or orphaned directories left by earlier or interrupted processes."""
        table_dirs = Location(self.spark, f"{self.root}/[^_]*").matches()
        specs = [
            TableSpec(table_dir.rpartition("/")[2], "") for table_dir in table_dirs
        ]
        tables = [
            opener(spec) for spec in specs for opener in (self.table, self.published)
        ]
        staged_dirs = Location(self.spark, f"{self.root}/_staged/*/*").matches()
        return sorted(
            staged_dirs
            + [path for table in tables for path in table.expired_versions()]
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables it writes."""
        return f"{self.root}/_progress/{stream_name}"

"""Versioned Parquet tables with atomic writes.

Spark cannot overwrite the Parquet files it is reading, and a failed overwrite loses the data. Each
write therefore goes to a new numbered partition, which is committed by adding a marker file. A
version holds a complete snapshot (``full``), new rows (``append``), or rows to upsert by key
(``patch``). Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.files import Location, write_new
from forgemart.operators.joins import KeyFilter
from forgemart.schemas import TableSpec

# Compact a table once patches exceed this fraction of its bytes, which keeps the rewrite cost
# proportional to the changed data, or once it has accumulated this many incremental versions.
MAX_PATCHED_SHARE = 0.2
MAX_INCREMENTS = 256
# Broadcast the patch keys on read when the patches total at most this size on disk.
BROADCAST_BYTES = 16 * 1024 * 1024
# Number of full snapshots retained for time travel.
RETAINED_FULL_VERSIONS = 2

_VERSION_COLUMN = "table_version"
_MARKER_PATTERN = re.compile(
    rf"(.+/{_VERSION_COLUMN}=(\d+))/_PUBLISHED-(full|append|patch)(?:-(\d+))?"
)


@dataclass(frozen=True, order=True)
class Version:
    """A table version on disk. ``delivery`` is the ID of the micro-batch that wrote it, if any."""

    number: int
    kind: str
    delivery: int | None
    path: str

    @classmethod
    def marked_by(cls, marker: str) -> "Version":
        path, number, kind, batch_id = _MARKER_PATTERN.fullmatch(marker).groups()
        return cls(int(number), kind, int(batch_id) if batch_id else None, path)

    @property
    def marker(self) -> str:
        batch_suffix = "" if self.delivery is None else f"-{self.delivery}"
        return f"{self.path}/_PUBLISHED-{self.kind}{batch_suffix}"


class Table:
    """A versioned table in ``folder``. Until first written, it reads ``initial`` or is empty."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        initial: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._initial = initial

    def versions(self) -> list[Version]:
        """List the published versions, oldest first."""
        markers = Location(
            self.spark, f"{self.folder}/{_VERSION_COLUMN}=*/_PUBLISHED-*"
        ).matches()
        return sorted(map(Version.marked_by, markers))

    def exists(self) -> bool:
        return bool(self._initial or self.versions())

    def is_due_for_rewrite(self) -> bool:
        """Return whether the next write will be a full snapshot rather than an increment."""
        versions = self._parts()
        if not versions or len(versions) > MAX_INCREMENTS:
            return True
        patches = [v for v in versions if v.kind == "patch"]
        return bool(patches) and self._size(patches) > MAX_PATCHED_SHARE * self._size(
            versions
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest), isolated from the next write."""
        return self._combine(self._parts(version))

    def stage(
        self, rows: DataFrame, kind: str = "full", batch_id: int | None = None
    ) -> Version:
        """Write a version that is not visible to readers until it is published."""
        version_dirs = Location(
            self.spark, f"{self.folder}/{_VERSION_COLUMN}=*"
        ).matches()
        number = (
            max((int(path.rpartition("=")[2]) for path in version_dirs), default=0) + 1
        )
        version = Version(
            number, kind, batch_id, f"{self.folder}/{_VERSION_COLUMN}={number}"
        )
        write_new(rows.select(*self.spec.columns), version.path)
        return version

    def scan(self, version: Version) -> DataFrame:
        """Read only the rows in this version's directory, whether or not it is published."""
        return self.spark.read.schema(self.spec.ddl).parquet(version.path)

    def publish(self, version: Version) -> Version:
        Location(self.spark, version.marker).touch()
        return version

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> Version:
        """Overwrite the table with ``rows`` and delete expired versions written by this process."""
        version = self.publish(self.stage(rows, "full", batch_id))
        for expired_path in self.expired_versions():
            Location(self.spark, expired_path).remove_if_own()
        return version

    def expired_versions(self) -> list[str]:
        versions = self.versions()
        retained = [v for v in versions if v.kind == "full"][-RETAINED_FULL_VERSIONS:]
        return [v.path for v in versions if retained and v < retained[0]]

    def append(self, rows: DataFrame) -> Version:
        """Append ``rows``. Their keys must not already exist in the table."""
        if self.is_due_for_rewrite():
            return self.replace(rows.select(*self.spec.columns).union(self.read()))
        return self.publish(self.stage(rows, "append"))

    def patch(self, rows: DataFrame, batch_id: int | None = None) -> Version:
        """Upsert ``rows``, replacing all existing rows with a matching key."""
        if not self.exists():
            return self.replace(rows, batch_id)
        staged_patch = self.stage(rows, "patch", batch_id)
        if not self.is_due_for_rewrite():
            return self.publish(staged_patch)
        version = self.replace(self._combine([*self._parts(), staged_patch]), batch_id)
        Location(self.spark, staged_patch.path).remove_if_own()
        return version

    def _parts(self, version: int | None = None) -> list[Version]:
        """Return the latest full snapshot and its subsequent increments, as of ``version``."""
        versions = [
            v for v in self.versions() if version is None or v.number <= version
        ]
        start = max((i for i, v in enumerate(versions) if v.kind == "full"), default=0)
        return versions[start:]

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        """Merge ``versions`` on read, dropping rows whose key appears in a later patch."""
        if not versions:
            return self._before_first_write()
        df = self._scan_numbered(versions)
        if versions[0].kind != "full":
            df = df.unionByName(
                self._before_first_write().withColumn(_VERSION_COLUMN, F.lit(0))
            )
        patches = [v for v in versions if v.kind == "patch"]
        if not patches:
            return df.drop(_VERSION_COLUMN)

        key_cols = self.spec.key
        patch_df = self._scan_numbered(patches)
        latest_df = patch_df.groupBy(
            *(F.col(name).alias(f"_{name}") for name in key_cols)
        ).agg(F.max(_VERSION_COLUMN).alias("_patched"))
        is_superseded = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_cols]
        is_superseded.append(F.col(_VERSION_COLUMN) < F.col("_patched"))
        if self._size(patches) <= BROADCAST_BYTES:
            return df.join(F.broadcast(latest_df), is_superseded, "left_anti").drop(
                _VERSION_COLUMN
            )
        key_filter = KeyFilter(patch_df, key_cols)
        current_df = key_filter.candidates(df).join(
            latest_df, is_superseded, "left_anti"
        )
        return key_filter.others(df).unionByName(current_df).drop(_VERSION_COLUMN)

    def _scan_numbered(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.ddl}, {_VERSION_COLUMN} int")
        return reader.option("basePath", self.folder).parquet(
            *(v.path for v in versions)
        )

    def _size(self, versions: Sequence[Version]) -> int:
        return sum(Location(self.spark, v.path).size() for v in versions)

    def _before_first_write(self) -> DataFrame:
        initial_df = (
            self._initial() if self._initial else self.spark.range(1).select().limit(0)
        )
        return conform_to_schema(initial_df, self.spec)


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast columns to match ``spec``, filling missing columns with nulls."""
    source_columns = rows.columns
    return rows.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in source_columns else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in spec.types.items()
        )
    )


def infer_table_spec(
    name: str, rows: DataFrame, key: tuple[str, ...] = ()
) -> TableSpec:
    """Build a table spec from the schema of ``rows``."""
    return TableSpec(
        name, ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes), key
    )

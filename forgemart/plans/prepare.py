"""Initialize a new warehouse or migrate an existing one. Both operations are idempotent."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.functions.dates import timestamp_literal
from forgemart.runtime import run_in_parallel, union_all
from forgemart.schemas import RAW_TABLES, TableSpec
from forgemart.sources.warehouse import Warehouse


def prepare_raw_tables(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Create missing raw tables and add missing columns to existing ones."""
    prepare = partial(prepare_table, warehouse, now=now or datetime.now(UTC))
    run_in_parallel(warehouse.spark, (partial(prepare, spec) for spec in RAW_TABLES))


def prepare_table(warehouse: Warehouse, spec: TableSpec, now: datetime) -> None:
    """Create or migrate a table to ``spec``, backfilling a new ``fetched_at`` with ``now``."""
    existing_spec = warehouse.written_spec(spec)
    if existing_spec is None:
        warehouse.save(spec.name, warehouse.read(spec))
        return
    missing_cols = {
        name: (
            timestamp_literal(now) if name == "fetched_at" else F.lit(None).cast(dtype)
        )
        for name, dtype in spec.types.items()
        if name not in existing_spec.columns
    }
    if missing_cols:
        extra_cols = [
            name for name in existing_spec.columns if name not in spec.columns
        ]
        df = warehouse.read(existing_spec).withColumns(missing_cols)
        warehouse.save(spec.name, df.select(*spec.columns, *extra_cols))


def describe_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return each stored column's type, row and null counts and, for timestamps, latest value."""
    return union_all(
        _describe(spec.name, warehouse.read(warehouse.written_spec(spec)))
        for spec in RAW_TABLES
    )


def _describe(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            (
                F.max(name) if dtype == "timestamp" else F.lit(None).cast("timestamp")
            ).alias("newest"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))

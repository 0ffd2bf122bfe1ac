"""Merge records into warehouse tables. Each table's merge is atomic and idempotent."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.feeds import Feed, stamped
from forgemart.operators.joins import KeyFilter
from forgemart.operators.merge import MergeRule, compute_changes, merge
from forgemart.runtime import run_in_parallel, spool
from forgemart.schemas import TableSpec
from forgemart.sources.tables import Table, conform_to_schema
from forgemart.sources.warehouse import Warehouse


def merge_into(
    table: Table,
    records: DataFrame,
    rule: MergeRule,
    sequence_col: str,
    key_filter: KeyFilter | None = None,
) -> None:
    """Merge records into a table. If it is versioned and non-empty, only changed rows are written.

    Columns missing from ``records`` keep their existing values and are null in inserted rows.
    """
    existing = table.read()
    provided_cols = {*records.columns, f"first_{sequence_col}", f"last_{sequence_col}"}
    missing_cols = {
        name: dtype
        for name, dtype in table.spec.types.items()
        if name not in provided_cols
    }
    records = records.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    )
    if not table.versions() or existing.isEmpty():
        table.replace(merge(existing, records, rule, sequence_col, key_filter))
    else:
        write_changes(
            table,
            spool(compute_changes(existing, records, rule, sequence_col, key_filter)),
        )


def write_changes(table: Table, changes: DataFrame) -> None:
    """Write spooled ``compute_changes`` output, appending pure inserts to avoid read overhead."""
    row_count, update_count = changes.select(F.count("*"), F.count("before")).first()
    if update_count:
        table.patch(changes)
    elif row_count or not table.versions():
        table.append(changes)


def with_position_columns(
    spec: TableSpec, rule: MergeRule, sequence_col: str, dtype: str
) -> TableSpec:
    """Extend a spec to track each row's source records, so late-arriving ones merge correctly."""
    prefixes = ("first", "last") if rule.updated else ("first",)
    return spec.extended(
        ", ".join(f"{prefix}_{sequence_col} {dtype}" for prefix in prefixes)
    )


def quarantine_spec(feed: Feed) -> TableSpec:
    """Return the spec of the quarantine table for a feed's records with a null merge key."""
    return TableSpec(f"quarantine_{feed.records.name}", feed.records.ddl, ("seq",))


def merge_records(
    warehouse: Warehouse,
    feed: Feed,
    records: DataFrame,
    load_time: datetime | None = None,
) -> DataFrame:
    """Merge flat records into their raw table. Quarantine and return those with a null key."""
    records = stamped(records, load_time)
    quarantined = records.filter(F.isnull(feed.rule.key)).withColumnRenamed(
        "fetched_at", "loaded_at"
    )
    quarantined = conform_to_schema(quarantined, feed.records).distinct()
    run_in_parallel(
        warehouse.spark,
        [
            lambda: merge_into(
                warehouse.table_to_change(feed.table), records, feed.rule, "seq"
            ),
            partial(warehouse.table(quarantine_spec(feed)).patch, quarantined),
        ],
    )
    return quarantined

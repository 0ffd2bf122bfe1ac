"""Ordered upserts that update only a subset of columns when the key already exists.

The result is equivalent to applying records one at a time in ascending position order: updated
columns come from the key's last record, and all others from the existing row or, for a new key, its
first record. Nulls overwrite like any other value. Records with a null key are ignored.

A target table may track positions in the columns ``first_<position>`` and ``last_<position>``,
which makes merges idempotent and order-independent. If these columns are missing or null, the
existing row is treated as older than every record.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.operators.joins import KeyFilter


@dataclass(frozen=True)
class MergeRule:
    """A table's merge key and the columns to update when the key matches."""

    key: str
    updated: tuple[str, ...] = ()


def reduce_by_key(records: DataFrame, rule: MergeRule, position: str) -> DataFrame:
    """Reduce the records to one row per key with their net effect and first and last position.

    Map-side partial aggregation keeps hot keys and duplicates cheap to shuffle.
    """
    insert_only = [
        name
        for name in records.columns
        if name not in (rule.key, position, *rule.updated)
    ]
    first = F.struct(*insert_only, F.col(position).alias(f"first_{position}"))
    last = F.struct(*rule.updated, F.col(position).alias(f"last_{position}"))
    return (
        records.filter(F.col(rule.key).isNotNull())
        .groupBy(rule.key)
        .agg(
            F.min_by(first, position).alias("_first"),
            F.max_by(last, position).alias("_last"),
        )
        .select(rule.key, "_first.*", "_last.*")
    )


def merge(
    target: DataFrame,
    records: DataFrame,
    rule: MergeRule,
    position: str,
    key_filter: KeyFilter | None = None,
) -> DataFrame:
    """Upsert ``records`` into ``target`` and return the full merged table.

    Target rows ruled out by ``key_filter`` are not shuffled. If ``records`` is expensive to compute,
    the filter can be built from any DataFrame that contains all of its keys.
    """
    batch = reduce_by_key(records, rule, position)
    key_filter = key_filter or KeyFilter(records, [rule.key])
    if not rule.updated and f"first_{position}" not in target.columns:
        inserts = batch.join(key_filter.candidates(target), rule.key, "left_anti")
        return target.unionByName(inserts.select(*target.columns))
    joined = _join_with_stored(batch, key_filter.candidates(target), rule, "full")
    return key_filter.others(target).unionByName(
        joined.select(*_merged_columns(target.columns, rule, position))
    )


def compute_changes(
    target: DataFrame,
    records: DataFrame,
    rule: MergeRule,
    position: str,
    key_filter: KeyFilter | None = None,
    before: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that the merge would insert or update.

    Each row has a ``before`` struct with the pre-image of the row it replaces: the key plus the
    columns listed in ``before``. The struct is null for inserts.
    """
    key_filter = key_filter or KeyFilter(records, [rule.key])
    batch = reduce_by_key(records, rule, position)
    columns = target.columns
    preimage = F.struct(
        *(F.col("_old")[name].alias(name) for name in (rule.key, *before))
    )
    preimage = F.when(F.isnotnull("_old"), preimage).alias("before")
    if rule.updated:
        merged_cols = _merged_columns(columns, rule, position)
        joined = _join_with_stored(batch, key_filter.candidates(target), rule, "left")
        return joined.filter(~F.struct(*merged_cols).eqNullSafe(F.col("_old"))).select(
            *merged_cols, preimage
        )

    # Rows are only inserted or replaced in full, so most target columns can be pruned.
    required_cols = [
        name for name in columns if name in (rule.key, f"first_{position}", *before)
    ]
    joined = _join_with_stored(
        batch, key_filter.candidates(target.select(*required_cols)), rule, "left"
    )
    changes = joined.filter(_is_new_earliest(columns, position))
    return changes.select(*(f"_new.{name}" for name in columns), preimage)


def _join_with_stored(
    batch: DataFrame, target: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    """Join the reduced batch (as struct ``_new``) to the target (as struct ``_old``) by key."""
    source = batch.select(rule.key, F.struct("*").alias("_new"))
    return source.join(
        target.select(rule.key, F.struct("*").alias("_old")), rule.key, how
    )


def _is_new_earliest(columns: Sequence[str], position: str) -> Column:
    first = f"first_{position}"
    is_earlier = f"_new.{first} < _old.{first}" if first in columns else "false"
    return F.expr(f"_old IS NULL OR {is_earlier}")


def _is_new_latest(columns: Sequence[str], position: str) -> Column:
    last = f"last_{position}"
    is_later = (
        f"_old.{last} IS NULL OR _new.{last} > _old.{last}"
        if last in columns
        else "true"
    )
    return F.expr(f"_new IS NOT NULL AND ({is_later})")


def _merged_columns(
    columns: Sequence[str], rule: MergeRule, position: str
) -> list[Column]:
    """Build expressions that select each column from ``_new`` or ``_old`` per the merge rule."""
    is_earliest = _is_new_earliest(columns, position)
    is_latest = _is_new_latest(columns, position)

    def merge_column(name):
        use_new = (
            is_latest if name in (*rule.updated, f"last_{position}") else is_earliest
        )
        return (
            F.when(use_new, F.col(f"_new.{name}"))
            .otherwise(F.col(f"_old.{name}"))
            .alias(name)
        )

    return [merge_column(name) for name in columns]

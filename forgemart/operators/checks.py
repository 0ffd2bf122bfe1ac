"""Four column-level data quality checks: list their violations, or count them all in one pass."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.operators.joins import lookup
from forgemart.runtime import union_all


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return ``unique`` violations: non-null values that appear in more than one row."""
    return _value_counts(df.filter(F.col(column).isNotNull()), column).filter(
        "n_records > 1"
    )


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``not_null`` violations: one row per null value, identified by ``column_name``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    has_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return df.filter(has_null).withColumn("column_name", F.explode(null_columns))


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return ``accepted_values`` violations: non-null values that are not in ``accepted``."""
    return _value_counts(df.filter(~F.col(column).isin(*accepted)), column)


def find_orphan_rows(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return ``relationships`` violations: rows whose non-null key is missing from ``parent``."""
    children = df.filter(F.col(column).isNotNull())
    return lookup(children, parent.select(column).distinct(), column, "left_anti")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(column).agg(F.count("*").alias("n_records"))
    return counts.select(
        F.col(column).cast("string").alias("checked_value"), "n_records"
    )


def unpivot_columns(df: DataFrame, slots: Mapping[int, str]) -> DataFrame:
    """Unpivot the given columns into rows of ``slot`` and either ``number`` or ``text``.

    The shared schema lets values from many columns and tables be counted in a single shuffle.
    """
    dtypes = dict(df.dtypes)

    def format_stack_args(slot, column):
        number, text = "NULL", "NULL"
        if dtypes[column] in ("int", "bigint"):
            number = f"`{column}`"
        elif dtypes[column] == "timestamp":
            number = f"unix_micros(`{column}`)"
        else:
            text = f"`{column}`"
        return f"{slot}, bigint({number}), string({text})"

    stack_args = ", ".join(
        format_stack_args(slot, column) for slot, column in slots.items()
    )
    return df.selectExpr(f"stack({len(slots)}, {stack_args}) AS (slot, number, text)")


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a table.

    ``kind`` is ``unique``, ``not_null``, ``accepted_values`` (strings listed in ``accepted``),
    ``relationships`` (foreign key to the column of the same name in ``parent``) or ``row_count``.
    """

    table: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()
    parent: str | None = None


def count_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its ``table``, ``column``, ``kind`` and ``found`` count.

    All checks are derived from one row count per value, where parent values are included with a
    count of zero. This needs a single shuffle and no join, and hot keys are aggregated map-side.
    """
    columns = list(dict.fromkeys((check.table, check.column) for check in checks))
    slots = {check: columns.index((check.table, check.column)) for check in checks}
    slots_by_source: dict[tuple[str, bool], dict[int, str]] = defaultdict(dict)
    for check, slot in slots.items():
        slots_by_source[check.table, False][slot] = check.column
        if check.parent:
            slots_by_source[check.parent, True][slot] = check.column

    values = union_all(
        unpivot_columns(tables[name], source_slots).withColumn(
            "in_parent", F.lit(is_parent)
        )
        for (name, is_parent), source_slots in slots_by_source.items()
    )
    sums, row_exprs = [], []
    for i, (check, slot) in enumerate(slots.items()):
        sums.append(
            F.sum(F.when(F.expr(f"slot = {slot}"), _check_count_expr(check))).alias(
                f"sum_{i}"
            )
        )
        row_exprs.append(
            f"'{check.table}', '{check.column}', '{check.kind}', coalesce(sum_{i}, 0)"
        )
    return (
        values.groupBy("slot", "number", "text")
        .agg(
            F.expr("count_if(NOT in_parent) AS rows"),
            F.expr("any(in_parent) AS in_parent"),
        )
        .agg(*sums)
        .selectExpr(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (table, column, kind, found)"
        )
    )


def _check_count_expr(check: Check) -> Column:
    """Return an expression for one distinct value's contribution to the check's count."""
    is_null = "number IS NULL AND text IS NULL"
    match check.kind:
        case "row_count":
            return F.col("rows")
        case "unique":
            return F.expr(f"IF(NOT ({is_null}) AND rows > 1, 1, 0)")
        case "not_null":
            return F.expr(f"IF({is_null}, rows, 0)")
        case "accepted_values":
            return (~F.col("text").isin(*check.accepted)).cast("int")
        case "relationships":
            return F.expr(f"IF({is_null} OR in_parent, 0, rows)")
    raise ValueError(f"unknown kind of check: {check.kind}")

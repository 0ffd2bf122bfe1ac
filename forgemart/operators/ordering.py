"""Skew-tolerant ranks, running totals, lagged values and exact quantiles.

A window function processes each group in a single task, which does not scale for hot keys. Those
groups are range-partitioned into roughly equal sizes instead. The window runs within each range,
and one summary row per range is used to correct the results across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgemart.operators.joins import lookup
from forgemart.operators.skew import HotKeys, find_hot_keys
from forgemart.runtime import checkpoint

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weight: Column | None = None,
    carry: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a running total, a group total and optional lagged columns to each row.

    ``running`` is the sum of ``weight`` up to and including the row, and ``total`` is its sum over
    the group. Without a weight they are the row number and the group size. If ``carry`` is given,
    ``previous`` is a struct of those columns from the previous row, null on a group's first row.

    Rows that tie on ``group_by`` and ``order_by`` are never split across partitions, so the
    ordering should end with a tie-breaker. Detecting hot keys takes an extra scan, unless the
    caller passes ``hot`` keys computed from a cheaper source.
    """
    scan_args = (
        group_by,
        order_by,
        (F.lit(1) if weight is None else weight).cast("bigint"),
        carry,
    )
    if not group_by:
        return _scan_with_range_partitions(df, *scan_args)
    if hot is None:
        hot = find_hot_keys(df, group_by)
    if not hot:
        return _scan_with_window(df, *scan_args)
    non_skewed = _scan_with_window(df.filter(~hot.match()), *scan_args)
    return non_skewed.unionByName(
        _scan_with_range_partitions(df.filter(hot.match()), *scan_args)
    )


def _scan_with_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weight: Column,
    carry: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "running": F.sum(weight).over(running_window),
        "total": F.sum(weight).over(full_window),
    }
    if carry:
        new_cols["previous"] = F.lag(F.struct(*carry)).over(window)
    return df.withColumns(new_cols)


def _scan_with_range_partitions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weight: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Compute running totals per range partition, then add the offsets from preceding partitions.

    The partitions are checkpointed because Spark resamples the range boundaries for every plan.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    segment_key = ["_range", *group_by]
    last_values = (
        F.max_by(name, "_place").alias(name) for name in carry if name not in group_by
    )
    segments = partitioned.groupBy(*segment_key).agg(
        F.sum(weight).alias("_weight"), *last_values
    )
    summary = F.struct("_weight", "running", "total", *(["previous"] if carry else []))
    boundary_summaries = (
        _scan_with_window(segments, group_by, ["_range"], F.col("_weight"), carry)
        .withColumn("_pieces", F.count("*").over(Window.partitionBy(*group_by)))
        .filter("_pieces > 1")
        .select(*segment_key, summary.alias("_cut"))
    )

    adjusted_cols = {
        "running": F.expr("running + coalesce(_cut.running - _cut._weight, 0)"),
        "total": F.coalesce("_cut.total", "total"),
    }
    if carry:
        adjusted_cols["previous"] = F.coalesce("previous", "_cut.previous")
    local_totals = _scan_with_window(
        partitioned, segment_key, ["_place"], weight, carry
    )
    # Only a range's first and last group can span a boundary, so this broadcasts <= 2 rows per range.
    joined = lookup(
        local_totals, F.broadcast(boundary_summaries), segment_key, match_nulls=True
    )
    return joined.withColumns(adjusted_cols).drop("_range", "_place", "_cut")


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group, or a global one if ``group_by`` is empty."""
    return (
        with_running_totals(df, group_by, order_by)
        .withColumnRenamed("running", rank_col)
        .drop("total")
    )


def top(df: DataFrame, order_by: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based row number as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by)
        .limit(max(limit, 0))
        .select(row_number.alias(rank_col), "*")
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based row number.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in every task before the shuffle,
    which keeps skewed groups small. Larger limits fall back to range-partitioned row numbering.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        ranked = df.withColumn(rank_col, row_number)
    else:
        ranked = with_row_number(df, group_by, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def rank_values(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    tie_breakers: Order,
    copies: Column | int = 1,
) -> DataFrame:
    """Rank the non-null values of each group, so that ``quantile`` can aggregate them.

    ``copies`` is each row's frequency weight.
    """
    order_by = [F.asc_nulls_last(value_col), *tie_breakers]
    return with_running_totals(
        df, group_by, order_by, weight=F.when(F.isnull(value_col), 0).otherwise(copies)
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of ``rank_values`` output.

    Unlike ``percentile``, which buffers a group's values in memory, it keeps only the two values
    adjacent to the target position.
    """
    position = (F.col("total") - 1) * probability
    lower = F.min(F.when(F.col("running") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("running") > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))

"""Approximate reports using sketches, which bound shuffle size per group at any row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgemart.functions.dates import utc_day
from forgemart.runtime import union_all

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2_000
# The two-level merge adds a rank error of at most 1/QUANTILE_STEPS.
QUANTILE_STEPS = 1_000
# With this many counters, the count error is at most 0.03% of the rows.
FREQUENT_ITEMS = 10_000
# Per-task sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 256


def active_authors(commits: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct authors and repositories over a trailing window for each day with commits.

    Daily HLL sketches are merged over the window. The window is partitioned into date blocks,
    each containing its own days and those of the previous block.
    """
    metrics = {
        f"authors_{window_days}d": "author_name",
        f"repos_{window_days}d": "repo_name",
    }
    # Hash the values first, because HLL sketches ignore empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
        ).alias(name)
        for name, column in metrics.items()
    )
    block_id = F.floor(F.col("day") / window_days)
    window = Window.partitionBy("block").orderBy("day").rangeBetween(1 - window_days, 0)
    counts = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name).over(window))
        for name in metrics
    }
    return (
        commits.filter(F.isnotnull("committed_at"))
        .groupBy(F.unix_date(utc_day("committed_at")).alias("day"))
        .agg(F.count("*").alias("num_commits"), *sketches)
        .withColumn("block", F.explode(F.array(block_id, block_id + 1)))
        .withColumns(counts)
        .filter(F.col("block") == block_id)
        .select(F.date_from_unix_date("day").alias("date_day"), "num_commits", *metrics)
    )


def close_time_quantiles(issues: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 days to close for staged issues, per repository and overall.

    For the overall estimate, each merge group reduces its sketches to evenly spaced quantiles,
    which are then weighted by the group's issue count.
    """
    levels = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    closed = issues.filter(F.isnotnull("days_to_close"))
    closed = closed.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)

    def estimate_by(key: str, probabilities: Column) -> DataFrame:
        days = F.percentile_approx("days_to_close", probabilities, QUANTILE_ACCURACY)
        return closed.groupBy(key).agg(
            F.count("*").alias("closed_issues"), days.alias("days")
        )

    grid_sql = ", ".join(
        f"{(step + 0.5) / QUANTILE_STEPS}D" for step in range(QUANTILE_STEPS)
    )
    partials = estimate_by("part", F.expr(f"array({grid_sql})"))
    total = partials.select("closed_issues", F.explode("days").alias("step")).agg(
        F.expr(f"sum(closed_issues) DIV {QUANTILE_STEPS} AS closed_issues"),
        F.percentile("step", list(levels.values()), F.col("closed_issues")).alias(
            "days"
        ),
    )
    scopes = {
        "repo": estimate_by("repo_name", F.lit(list(levels.values()))),
        "all": total.dropna(),
    }
    return union_all(
        df.withColumn("scope", F.lit(name)) for name, df in scopes.items()
    ).select(
        "scope",
        "repo_name",
        "closed_issues",
        *(F.col("days")[i].alias(name) for i, name in enumerate(levels)),
    )


def heavy_hitters(commits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find repositories and authors with at least ``min_share`` of commits, ignoring null names.

    The cutoff is 75% of ``min_share`` to allow for estimation error in both directions: every
    qualifying name is returned, and none with less than half of ``min_share`` is included.
    """
    cutoff = 0.75 * min_share
    counters = max(FREQUENT_ITEMS, int(20 / min_share))
    names = commits.select(
        (F.spark_partition_id() % MERGE_GROUPS).alias("part"),
        "repo_name",
        "author_name",
    ).unpivot("part", None, "column_name", "name")
    sketch = F.expr(f"approx_top_k_accumulate(name, {counters})")
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {int(2 / cutoff)})"
    return (
        names.filter(F.isnotnull("name"))
        .groupBy("column_name", "part")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_commits"), F.expr(top_k).alias("top"))
        .select(
            "column_name", F.inline("top").alias("name", "est_commits"), "total_commits"
        )
        .filter(F.col("est_commits") >= cutoff * F.col("total_commits"))
    )

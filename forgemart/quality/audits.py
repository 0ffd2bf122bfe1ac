"""Raw table audits that give more detail than the pass/fail data tests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.models.marts import count_repos_by_name
from forgemart.operators.checks import unpivot_columns
from forgemart.runtime import create_summary_df, union_all


def audit_repo_names(
    repositories: DataFrame, commits: DataFrame, issues: DataFrame
) -> DataFrame:
    """Report activity repo names matching zero or multiple repositories, and their join fan-out."""
    activity = commits.select("repo_name", F.lit(True).alias("is_commit")).union(
        issues.select("repo_name", F.lit(False))
    )
    counts = activity.groupBy("repo_name").agg(
        F.count_if("is_commit").alias("commits"),
        F.count_if(~F.col("is_commit")).alias("issues"),
    )
    match_count = F.coalesce("matches", F.lit(0))
    extra_fact_rows = (F.col("commits") + F.col("issues")) * F.greatest(
        match_count - 1, F.lit(0)
    )
    return (
        counts.join(count_repos_by_name(repositories), "repo_name", "left")
        .filter(match_count != 1)
        .select(
            "repo_name",
            F.when(match_count == 0, "orphan").otherwise("shared").alias("problem"),
            match_count.alias("matches"),
            "commits",
            "issues",
            extra_fact_rows.alias("extra_fact_rows"),
        )
    )


def find_inconsistent_records(
    raw_commits: DataFrame, raw_issues: DataFrame
) -> DataFrame:
    """Return one row per state or timestamp rule violation in the raw commits and issues."""
    state = F.col("state")
    closed_at = F.col("closed_at")
    issue_rules = _time_rules("created_at") | {
        "closed_without_time": (state == "closed") & closed_at.isNull(),
        "open_with_time": (state == "open") & closed_at.isNotNull(),
        "closed_before_created": closed_at < F.col("created_at"),
    }
    return _rule_violations(
        raw_commits, "raw_commits", "sha", _time_rules("committed_at")
    ).unionByName(_rule_violations(raw_issues, "raw_issues", "id", issue_rules))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and empty counts and string length ranges per column."""
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        columns_by_index = dict(enumerate(df.columns, start=len(column_metadata)))
        unpivoted_dfs.append(unpivot_columns(df, columns_by_index))
        column_metadata += [
            {
                "slot": index,
                "table_name": table_name,
                "column_name": name,
                "data_type": dtype,
            }
            for index, (name, dtype) in zip(columns_by_index, df.dtypes)
        ]

    is_null = F.isnull("number") & F.isnull("text")
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy("slot", "number", "text")
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.when(F.col("text") == "", F.col("count"))).alias("empty_count"),
            F.min(F.length("text")).alias("min_length"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    schema = "slot int, table_name string, column_name string, data_type string"
    return (
        create_summary_df(column_stats.sparkSession, column_metadata, schema)
        # Safe to broadcast: one row of stats per column.
        .join(F.broadcast(column_stats), "slot", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "empty_count"])
        .withColumn(
            "empty_count", F.when(F.col("data_type") == "string", F.col("empty_count"))
        )
        .drop("slot", "data_type")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    counts = union_all(
        df.select(F.count("*").alias(name)) for name, df in tables.items()
    )
    return counts.select(*(F.max(name).alias(name) for name in tables))


def _time_rules(time_col: str) -> dict[str, Column]:
    return {
        "no_event_time": F.isnull(time_col),
        "event_after_fetch": F.col(time_col) > F.col("fetched_at"),
    }


def _rule_violations(
    df: DataFrame, table_name: str, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("record_key"),
        F.explode(violated_rules).alias("rule_name"),
        "repo_name",
    ).filter(F.isnotnull("rule_name"))

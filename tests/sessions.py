"""Spark settings that force large-data code paths on small inputs, and query plan helpers."""

from pyspark.sql import DataFrame

from forgemart.operators.skew import MIN_ROWS_SETTING

# Disable automatic broadcast joins, partition coalescing and the minimum row count for hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    MIN_ROWS_SETTING: "0",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]

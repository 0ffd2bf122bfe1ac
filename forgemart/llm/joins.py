"""Join helpers that broadcast the smaller side, where size allows, to avoid shuffling documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized ``df`` and add a broadcast hint if it is within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join_keys(documents: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Keep documents whose ``key`` is in the single column of ``keys``, using a null-safe join."""
    return _null_safe_join(documents, key, keys, "left_semi")


def anti_join_keys(documents: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in the single column of ``keys``, using a null-safe join."""
    return _null_safe_join(documents, key, keys, "left_anti")


def _null_safe_join(
    documents: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    unique_alias = "key".ljust(max(map(len, documents.columns)) + 1, "_")
    join_keys = broadcast_if_small(keys.toDF(unique_alias))
    return documents.join(join_keys, key.eqNullSafe(F.col(unique_alias)), how)

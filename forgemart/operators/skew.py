"""Detect hot keys so that operators can split skewed data across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark config key for the row count below which a key is never treated as hot.
MIN_ROWS_SETTING = "spark.forgemart.hotKeyMinRows"
DEFAULT_MIN_ROWS = 50_000

BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """The hash ``buckets`` that contain a hot key. Falsy if there are none."""

    bucket: Column
    buckets: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.buckets)

    def match(self) -> Column:
        """Return a predicate matching all hot keys and any other keys in the same hash buckets."""
        return self.bucket.isin(*self.buckets)


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find the keys with more rows than the average shuffle partition.

    Rows are counted per hash bucket rather than per key, so the size of the shuffle and of the
    result collected to the driver depends on the partition count, not on the data volume.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    bucket = F.pmod(
        F.xxhash64(*key_cols), F.lit(BUCKETS_PER_PARTITION * num_partitions)
    )
    counts = dict(df.groupBy(bucket).count().collect())
    threshold = max(min_rows, sum(counts.values()) // num_partitions)
    return HotKeys(
        bucket,
        tuple(
            sorted(
                bucket_id for bucket_id, count in counts.items() if count > threshold
            )
        ),
    )

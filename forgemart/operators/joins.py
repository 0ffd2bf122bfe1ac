"""Join helpers for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bloom filter sizing: keys per 64-bit word, and the key count above which no filter is built.
KEYS_PER_WORD = 8
MAX_FILTER_KEYS = 32_000_000
# Fan-out join sizing: target output rows per task, and minimum number of splits per task.
JOINED_ROWS_PER_TASK = 1_000_000
SPLITS_PER_TASK = 16


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on same-named columns, keeping the join eligible for skew optimization.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream depends on the join's partitioning. A regular join adjacent to
    an aggregation on the same key meets neither requirement. A null-safe join partitions by derived
    expressions, which no aggregation shares, so it meets both. Spark still broadcasts ``other`` if
    it is small enough. Null keys match only if ``match_nulls`` is set. ``condition`` is an
    additional join predicate.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        other = other.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    aliases = {key: f"_other_{key}" for key in keys}
    join_expr = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if condition is not None:
        join_expr &= condition
    return rows.join(other.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


class FanOut:
    """Salts and partitions rows for inner joins that produce up to ``matches`` rows per input row.

    AQE sizes and splits tasks by input size, which is a poor estimate of a fan-out join's output.
    This class derives the number of ``tasks`` from the estimated output row count instead. Hot keys
    are salted into splits, and the other side is replicated to each split. Null keys match.

    ``rows`` is scanned several times. Identical rows go to the same partition.
    """

    def __init__(self, rows: DataFrame, on: str, matches: int):
        row_count = rows.count()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(cores, 1 + row_count * matches // JOINED_ROWS_PER_TASK)
        split_size = 1 + row_count // (SPLITS_PER_TASK * self.tasks)
        split_counts = rows.groupBy(on).agg(
            F.ceil(F.count("*") / split_size).alias("_pieces")
        )
        # Safe to broadcast: fewer than SPLITS_PER_TASK keys per task can exceed the split size.
        self._split = F.broadcast(split_counts.filter("_pieces > 1"))
        self._rows, self._on = rows, on

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join the rows with ``other`` on the salted join key."""
        num_splits = F.coalesce("_pieces", F.lit(1))
        salted = self._salted(
            self._rows, F.pmod(F.xxhash64(*self._rows.columns), num_splits)
        )
        replicated = self._salted(
            other, F.explode(F.sequence(F.lit(0), num_splits - 1))
        )
        return salted.join(replicated.drop(self._on), "_piece").drop("_piece")

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        salted = lookup(rows, self._split, self._on, match_nulls=True).withColumn(
            "_salt", salt
        )
        # A struct key matches on null fields and, unlike a null-safe join, reuses this partitioning.
        keyed = salted.select(
            *rows.columns, F.struct(self._on, "_salt").alias("_piece")
        )
        return keyed.repartition(self.tasks, "_piece")


class KeyFilter:
    """A broadcast Bloom filter that prefilters a large table by key without shuffling it.

    The filter has no false negatives and a false positive rate of up to 4%. If the estimated
    distinct key count is too high, no filter is built and every row is a candidate. In both cases
    an exact join must follow.

    ``keys`` is scanned twice. The key columns must have the same names and types in the large table.
    """

    def __init__(self, keys: DataFrame, columns: Sequence[str]):
        self._words = None
        key_hash = f"xxhash64({', '.join(f'`{column}`' for column in columns)})"
        row_count, approx_keys = keys.selectExpr(
            "count(*)", f"approx_count_distinct({key_hash}, .1)"
        ).first()
        # Add a 25% margin for the error in the approximate count.
        if (capacity := min(row_count, approx_keys * 5 // 4)) <= MAX_FILTER_KEYS:
            # Round up to a power of two so that similarly sized batches reuse generated code.
            word_index = (
                f"({key_hash} >>> 18) % {1 << (capacity // KEYS_PER_WORD).bit_length()}"
            )
            mask = " | ".join(
                f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
            )
            words = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
                F.expr(f"bit_or({mask}) AS _bits")
            )
            self._words = F.broadcast(words)
            self._hit = F.expr(f"{word_index} = _word AND (~_bits & ({mask})) = 0")

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set."""
        return (
            rows if self._words is None else rows.join(self._words, self._hit, "semi")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the key set."""
        return (
            rows.limit(0)
            if self._words is None
            else rows.join(self._words, self._hit, "anti")
        )


def unseen(rows: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in the much larger ``target`` table."""
    existing_keys = KeyFilter(rows, key).candidates(target.select(*key))
    return lookup(rows, existing_keys, key, "left_anti", match_nulls=True)

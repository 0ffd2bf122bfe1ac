"""Exact set similarity join using prefix and positional filtering (Xiao et al., 2008)."""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.operators.joins import lookup
from forgemart.operators.ordering import with_running_totals
from forgemart.runtime import spool

# Sets up to this size are joined on member pairs, of which each has at most a few hundred.
SMALL_SET = 24


def find_similar_sets(
    members: DataFrame, min_similarity: Fraction, min_shared: int
) -> DataFrame:
    """Find all set pairs with overlap >= ``min_shared`` and Jaccard index >= ``min_similarity``.

    ``members`` has one row per ``set`` and ``member``. The result has ``set_a`` < ``set_b``, their
    ``shared`` member count and their ``similarity``. There are no false negatives.

    Overlaps are counted with joins; no set is ever collected into a single row.
    """
    ranked = order_members_by_frequency(members)
    candidates = candidate_pairs(ranked, min_similarity, min_shared).distinct()
    members_a = lookup(
        candidates, ranked.selectExpr("set AS a", "member"), "a", "inner"
    )
    intersection = lookup(
        members_a, ranked.selectExpr("set AS b", "member"), ["b", "member"], "semi"
    )
    shared = F.col("count")
    sizes = (F.col("size_a"), F.col("size_b"))
    return (
        intersection.groupBy(candidates.columns)
        .count()
        .filter(_meets_thresholds(min_similarity, min_shared, shared, *sizes))
        .select(
            F.least("a", "b").alias("set_a"),
            F.greatest("a", "b").alias("set_b"),
            shared.alias("shared"),
            (shared / (sizes[0] + sizes[1] - shared)).alias("similarity"),
        )
    )


def order_members_by_frequency(members: DataFrame) -> DataFrame:
    """Rank each set's members by ascending frequency and keep those that occur in multiple sets.

    Adds the set's ``size`` and ``rest``, the length of the suffix that starts at the member.
    """
    frequencies = members.groupBy("member").agg(F.count("*").alias("sets"))
    return spool(
        with_running_totals(
            lookup(members, frequencies, "member", "inner"), ["set"], ["sets", "member"]
        )
        .filter("sets > 1")
        .selectExpr("member", "set", "total AS size", "total - running + 1 AS rest")
    )


def candidate_pairs(
    ranked: DataFrame, min_similarity: Fraction, min_shared: int
) -> DataFrame:
    """Generate candidate pairs with ``size_a <= size_b``, one row per matching signature.

    The overlap of two sets is bounded by the shorter suffix from their first common member, so only
    prefixes are joined. If at least two members must be shared, small sets use member pairs as
    signatures, so that a very frequent member cannot generate candidates on its own. Only pairs
    that include a large set are then joined on a single member.
    """
    meets_thresholds = partial(_meets_thresholds, min_similarity, min_shared)
    suffix_len, size = F.col("rest"), F.col("size")
    small_limit = SMALL_SET if min_shared > 1 else 0
    small_sets = ranked.filter(size <= small_limit)
    second_members = small_sets.selectExpr("set", "member AS second", "rest AS later")
    member_pairs = (
        small_sets.join(second_members, "set")
        .filter("later < rest")
        .withColumn("rest", F.col("later") + 1)
    )
    may_match_large = (
        size * min_similarity.denominator > small_limit * min_similarity.numerator
    )

    def build_signatures(
        use_single_member: Column, best_match_size: Column, side: str
    ) -> DataFrame:
        signatures = member_pairs.drop("later").unionByName(
            ranked.filter(use_single_member), allowMissingColumns=True
        )
        aliases = {"set": side, "size": f"size_{side}", "rest": f"rest_{side}"}
        return signatures.filter(
            meets_thresholds(suffix_len, size, best_match_size)
        ).withColumnsRenamed(aliases)

    # Best case: the smaller set matches a set of equal size, and the larger set matches a subset.
    smaller = build_signatures(may_match_large, size, "a")
    larger = build_signatures(size > small_limit, suffix_len, "b")
    return (
        lookup(smaller, larger, ["member", "second"], "inner", match_nulls=True)
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            meets_thresholds(
                F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b")
            )
        )
        .select("a", "b", "size_a", "size_b")
    )


def _meets_thresholds(
    min_similarity: Fraction,
    min_shared: int,
    shared: Column,
    size: Column,
    other_size: Column,
) -> Column:
    numerator, denominator = min_similarity.as_integer_ratio()
    return (shared >= min_shared) & (
        shared * denominator >= (size + other_size - shared) * numerator
    )

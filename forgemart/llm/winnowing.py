"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Computes a rolling hash for every k-gram of tokens and selects the minimum hash in each window of
consecutive k-grams. Two texts that share a long enough passage are guaranteed to share a hash, and
its positions locate the match. All computation is row-local and uses built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.llm.expressions import let, sanitize_text

# Kana and Han are written without spaces, so each character is a separate token.
CJK_PATTERN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"
# All other tokens are delimited by ASCII whitespace and punctuation.
TOKEN_PATTERN = (
    r"[a-z0-9\x80-\x{303F}\x{3100}-\x{33FF}\x{A000}-\x{10FFFF}]+|" + CJK_PATTERN
)

# Appending to an array copies it, so the rolling hash restarts after this many k-grams.
ROLL_LENGTH = 16
MAX_POSITION = 2**31 - 1


@dataclass(frozen=True)
class Winnowing:
    """Winnowing scheme with noise threshold ``k`` and guarantee threshold ``k + window - 1``.

    Shared passages shorter than ``k`` tokens are treated as noise. Those of at least
    ``k + window - 1`` tokens are always detected.
    """

    k: int = 3
    window: int = 6

    def __post_init__(self):
        if not (1 <= self.k <= 32 and self.window >= 1):
            raise ValueError("k must be from 1 to 32, and the window at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Return the ``hash`` and first-token ``position`` of each selected k-gram, in order.

        Case, whitespace and ASCII punctuation are ignored. Hashes are ranked by their upper 32
        bits, and ties go to the rightmost in the window. Text shorter than a window is treated as
        one window, and text shorter than a k-gram as one k-gram. Null text or text without tokens
        yields an empty array.
        """
        tokens = F.regexp_extract_all(
            F.lower(sanitize_text(text)), F.lit(TOKEN_PATTERN), 0
        )
        return let(
            F.transform(tokens, lambda token: F.xxhash64(token)),
            lambda hashes: F.when(
                F.size(hashes) > 0,
                let(self._rolling_hashes(hashes), self._window_minima),
            ).otherwise(F.array()),
        )

    def _rolling_hashes(self, tokens: Column) -> Column:
        """Compute a rolling polynomial hash over GF(2) for each k-gram.

        Each step shifts by one bit, adds the incoming token and removes the outgoing one.
        """
        last_pos = F.greatest(F.size(tokens) - self.k, F.lit(0))

        def update(digest: Column, token: Column) -> Column:
            return F.shiftleft(digest, 1).bitwiseXOR(token)

        def hash_chunk(start: Column) -> Column:
            def append_next_hash(hashes: Column, incoming: Column) -> Column:
                outgoing = F.shiftleft(tokens[start + F.size(hashes) - 1], self.k)
                next_hash = update(F.element_at(hashes, -1), incoming).bitwiseXOR(
                    outgoing
                )
                return F.array_append(hashes, next_hash)

            initial = F.aggregate(
                F.slice(tokens, start + 1, self.k), F.lit(0).cast("long"), update
            )
            incoming_tokens = F.slice(tokens, start + (self.k + 1), ROLL_LENGTH - 1)
            return F.aggregate(incoming_tokens, F.array(initial), append_next_hash)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), last_pos, F.lit(ROLL_LENGTH)), hash_chunk)
        )

    def _window_minima(self, hashes: Column) -> Column:
        def encode_rank(digest: Column, pos: Column) -> Column:
            return digest.bitwiseOR(2**32 - 1) - pos

        def find_minima(ranks: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(ranks) - (self.window - 1), F.lit(1))
            )
            return F.transform(
                starts, lambda pos: F.array_min(F.slice(ranks, pos, self.window))
            )

        def decode_rank(min_rank: Column) -> Column:
            pos = F.bitwise_not(min_rank).bitwiseAND(MAX_POSITION).cast("int")
            return F.struct(hashes[pos].alias("hash"), pos.alias("position"))

        return F.transform(
            F.array_distinct(let(F.transform(hashes, encode_rank), find_minima)),
            decode_rank,
        )


def fingerprint_documents(
    documents: DataFrame, scheme: Winnowing = Winnowing()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from the full ``text``.

    Rows are processed independently. All rows and other columns are preserved, including duplicates
    and rows with a null id; empty input yields empty output. Identical texts have identical
    fingerprints. The fingerprint is empty for null or empty text and grows with text length.
    """
    return documents.withColumn("fingerprint", scheme.fingerprint(F.col("text")))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Return each shared hash's ``position`` in ``left`` and ``other_position`` in ``right``."""

    def tag_side(fingerprint: Column, side: int) -> Column:
        return F.transform(
            fingerprint,
            lambda gram: F.struct(
                gram["hash"].alias("hash"),
                F.lit(side).alias("side"),
                gram["position"].alias("at"),
            ),
        )

    def find_matches(grams: Column) -> Column:
        def match_next(gram: Column, index: Column) -> Column:
            next_gram = F.get(grams, index + 1)
            pair = F.struct(
                gram["at"].alias("position"), next_gram["at"].alias("other_position")
            )
            return F.when(
                (gram["hash"] == next_gram["hash"])
                & (gram["side"] < next_gram["side"]),
                pair,
            )

        return F.sort_array(F.array_compact(F.transform(grams, match_next)))

    return let(
        F.sort_array(F.concat(tag_side(left, 0), tag_side(right, 1))), find_matches
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` entries with hex hashes."""

    def format_entry(gram: Column) -> Column:
        return F.concat(
            F.hex(gram["hash"]), F.lit(":"), gram["position"].cast("string")
        )

    return F.concat_ws(",", F.transform(fingerprint, format_entry))

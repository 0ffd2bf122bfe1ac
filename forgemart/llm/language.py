"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored bit-sliced, with one bit per language in each slot, so ANDing an n-gram's slots gives a
bitmask of the matching languages. A text's matches are counted per language and corrected for each
filter's false positive rate, and the highest-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.llm.arrays import reduce_segments, to_struct_array
from forgemart.llm.batches import SLICE_BYTES, map_slices, share, iter_slices
from forgemart.llm.expressions import sanitize_text
from forgemart.llm.splitting import character_ngrams, words
from forgemart.runtime import spool, create_summary_df

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
N_HASHES = 3
MAX_LANGUAGES = 1024


@dataclass(frozen=True)
class LanguageFilters:
    # Sorted by amount of training text, descending. This order also breaks ties.
    languages: list[str]
    # One row of bytes per slot, where bit i represents language i.
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def lookup(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a 0/1 membership matrix with a row per n-gram hash and a column per language."""
        combined, *other_masks = (
            self.masks.take(slots, axis=0)
            for slots in _hash_to_slots(ngrams, len(self.masks))
        )
        for mask in other_masks:
            combined &= mask
        bits = np.unpackbits(combined, bitorder="little").reshape(
            len(combined), 8 * combined.shape[1]
        )
        return bits[:, : len(self.languages)]

    def identify(self, texts: pa.Array) -> pa.Array:
        tokens = words(texts, with_numbers=False)
        hits = np.zeros((len(tokens.distinct), len(self.languages)), np.uint64)
        ngram_counts = np.zeros(len(tokens.distinct), np.int64)
        for hashes, word_ids in character_ngrams(tokens.distinct, NGRAM_SIZES):
            offsets = np.searchsorted(
                word_ids, np.arange(len(ngram_counts) + 1, dtype=word_ids.dtype)
            )
            hits += reduce_segments(np.add, self.lookup(hashes), offsets)
            ngram_counts += np.diff(offsets)
        hits = reduce_segments(np.add, hits.take(tokens.rows, axis=0), tokens.bounds)
        ngram_counts = reduce_segments(np.add, ngram_counts[tokens.rows], tokens.bounds)

        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        best_indices = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return to_struct_array(
            lang_pred=predictions, score=scores.max(axis=1).clip(0, 1)
        )


def fit_languages(
    documents: DataFrame,
    n_slots: int = 1 << 20,
    min_rate: float = 2e-6,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Build the Bloom filters from the ``text`` of all documents with a non-null ``lang``.

    An n-gram is characteristic of a language if its relative frequency is at least ``min_rate``,
    which bounds the number of n-grams, and at least ``min_ratio`` times that in any other language,
    which excludes quoted foreign passages. Raises ValueError for more than 1024 languages.
    """
    spark = documents.sparkSession
    labeled = documents.select("lang", sanitize_text().alias("text")).dropna()
    partial_counts = labeled.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    counts = spool(partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")

    indexed_totals = [
        row.asDict() | {"number": lang_id} for lang_id, row in enumerate(totals)
    ]
    languages = F.broadcast(
        create_summary_df(
            spark, indexed_totals, "lang string, total bigint, number int"
        )
    )
    rates = counts.join(languages, "lang").selectExpr(
        "ngram", "number", "n / total AS rate"
    )
    rates = rates.filter(F.col("rate") >= min_rate)
    max_rates = rates.groupBy("ngram").agg(F.max("rate").alias("highest"))
    selected_ngrams = rates.join(max_rates, "ngram").filter(
        F.col("rate") >= min_ratio * F.col("highest")
    )

    masks, set_bits = _build_bit_sliced_filters(selected_ngrams, len(totals), n_slots)
    false_positive_rates = (set_bits / (n_slots + 1)) ** N_HASHES
    return LanguageFilters([row["lang"] for row in totals], masks, false_positive_rates)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the fraction of n-grams in that language.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the language with more training text. The output has one row
    per input row, including duplicates and null ids, so empty input gives empty output. Long texts
    are never truncated. Other columns are ignored.
    """
    if not filters.languages:
        defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return documents.select("doc_id").withColumns(defaults)
    broadcast_filters = share(documents.sparkSession, filters)
    prediction = map_slices(
        sanitize_text(),
        lambda texts: broadcast_filters.value.identify(texts),
        "lang_pred string, score double",
        max_bytes=SLICE_BYTES // filters.masks.shape[1],
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _build_bit_sliced_filters(
    ngrams: DataFrame, n_languages: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the masks and each language's set-bit count. Spark ORs the bits into 64-bit words."""

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _hash_to_slots(batch["ngram"].to_numpy(), n_slots):
                yield pa.record_batch([batch["number"], slots], ["number", "slot"])

    packed_bits = (
        ngrams.select("number", "ngram")
        .mapInArrow(assign_slots, "number int, slot bigint")
        .groupBy("number", F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(1L << int(slot % 64))"))
    )
    lang_ids, word_indices, values = (
        column.to_numpy() for column in packed_bits.toArrow().columns
    )
    filters = np.zeros((n_languages, n_slots // 64 + 1), "<i8")
    filters[lang_ids, word_indices] = values

    masks = np.zeros((n_slots, n_languages // 8 + 1), np.uint8)
    for lang_id, bitset in enumerate(filters.view(np.uint8)):
        masks[:, lang_id // 8] |= (
            np.unpackbits(bitset, count=n_slots, bitorder="little") << lang_id % 8
        )
    return masks, np.bitwise_count(filters.view(np.uint64)).sum(axis=1)


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Map n-gram hashes to slots by double hashing their 32-bit halves, scaled to ``n_slots``."""
    h1, h2 = ngrams.view("<u4").reshape(-1, 2).T
    return [(h1 + i * h2).astype(np.int64) * n_slots >> 32 for i in range(N_HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for lang_id, language in enumerate(languages.dictionary):
            for texts in iter_slices(
                batch["text"].filter(languages.indices.to_numpy() == lang_id)
            ):
                tokens = words(texts, with_numbers=False)
                word_counts = np.bincount(tokens.rows)
                for hashes, word_ids in character_ngrams(tokens.distinct, NGRAM_SIZES):
                    ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                    counts = np.bincount(ngrams.indices, word_counts[word_ids]).astype(
                        np.int64
                    )
                    columns = [
                        pa.repeat(language, len(counts)),
                        ngrams.dictionary,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "ngram", "n"])

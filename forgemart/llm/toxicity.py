"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

The CRF is trained on token-level tags. When only document labels are available, tags are derived
by weak supervision: a token is toxic if its document is toxic and its word or stem is a cue, i.e.
far more frequent in toxic documents than in clean ones. Scoring needs one scan and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.llm import crf
from forgemart.llm.arrays import (
    flatten_strings,
    to_list_array,
    mix64,
    segment_ids,
    reduce_segments,
    to_struct_array,
)
from forgemart.llm.batches import map_slices, iter_slices
from forgemart.llm.expressions import sanitize_text
from forgemart.llm.logistic import fit_logistic, sigmoid
from forgemart.llm.memory import release_freed_memory
from forgemart.llm.sampling import labelled_sample
from forgemart.llm.splitting import Tokens, to_lowercase, words

THRESHOLD = 0.7
# Word features are the lowercased word and its stems (prefixes) of these lengths.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Minimum toxic-to-clean frequency ratio and log-likelihood ratio required for a cue.
CUE_RATE_RATIO = 12
CUE_EVIDENCE = 12

PASSAGE_TOKENS = 8

SCORE_FIELDS = "score double, toxic_tokens double, spans array<struct<start: int, end: int, chance: double>>"


@dataclass(frozen=True)
class Tagger:
    # Feature vocabularies: one for full words and one for each stem length.
    known_forms: list[pa.Array]
    weights: crf.Weights

    @classmethod
    def fit(
        cls, tokens: Tokens, tags: np.ndarray, max_negative_passages: int = 15_000
    ) -> "Tagger":
        """Fit the CRF on tokens with binary toxicity tags.

        Trains on every passage containing a word that is tagged as toxic anywhere in the input,
        plus at most ``max_negative_passages`` of the remaining passages.
        """
        toxic_word_ids = np.unique(tokens.rows[tags])
        known_forms = [
            form.unique() for form in _word_forms(tokens.distinct.take(toxic_word_ids))
        ]

        passage_ids = np.arange(len(tags)) // PASSAGE_TOKENS
        passage_mask = np.zeros(len(tags) // PASSAGE_TOKENS + 1, bool)
        passage_mask[:: len(passage_mask) // max_negative_passages + 1] = True
        passage_mask[passage_ids[np.isin(tokens.rows, toxic_word_ids)]] = True
        token_mask = passage_mask[passage_ids]
        has_previous = (_adjacency_mask(tokens) & np.roll(token_mask, 1))[token_mask]
        train_word_ids, word_indices = np.unique(
            tokens.rows[token_mask], return_inverse=True
        )
        features = _build_features(tokens.distinct.take(train_word_ids), known_forms)
        n_features = sum(map(len, known_forms))
        return cls(
            known_forms,
            crf.fit(features, n_features, word_indices, has_previous, tags[token_mask]),
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of being toxic, given its full text."""
        emissions = self.weights.emissions(
            _build_features(tokens.distinct, self.known_forms)
        )
        coupling = self.weights.coupling
        return crf.forward_backward(
            emissions[tokens.rows], _adjacency_mask(tokens), coupling
        ).inside


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Tagger
    # Logistic regression weights that map toxic token count and density to a document score.
    calibration: np.ndarray

    def scores(self, text: Column) -> Column:
        """Return a struct of the text's ``score``, expected ``toxic_tokens`` and ``spans``."""
        return map_slices(sanitize_text(text), self._score, SCORE_FIELDS)

    def _score(self, texts: pa.Array) -> pa.Array:
        tokens = words(texts, with_numbers=True)
        marginals = self.tagger.marginals(tokens)
        expected_counts = reduce_segments(np.add, marginals, tokens.bounds)
        score = sigmoid(_document_features(marginals, tokens) @ self.calibration)
        return to_struct_array(
            score=score,
            toxic_tokens=expected_counts,
            spans=_extract_spans(texts, tokens, marginals),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Fit a model on document ``text`` joined by ``doc_id`` to ``toxic`` (0 or 1) in ``labels``.

    Samples at most ``max_documents`` and ``max_bytes`` of text per class. If either class is
    missing from the sample, returns an untrained model that scores every text below 0.001.
    """
    model = _fit_to_sample(
        labelled_sample(documents, labels, "toxic", max_documents, max_bytes)
    )
    release_freed_memory()
    return model


def _fit_to_sample(sample: pa.Table) -> ToxicityModel:
    is_toxic = sample["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        untrained = Tagger(
            _word_forms(pa.array([], pa.string())), crf.Weights(np.zeros(1), -30, 0)
        )
        return ToxicityModel(untrained, np.array([-10.0, 0, 0]))
    texts = sample["text"].combine_chunks()
    tokens = words(texts, with_numbers=True)
    tagger = Tagger.fit(tokens, tag_cues(tokens, is_toxic))
    token_batches = (
        words(text_batch, with_numbers=True) for text_batch in iter_slices(texts)
    )
    features = np.concatenate(
        [_document_features(tagger.marginals(batch), batch) for batch in token_batches]
    )
    return ToxicityModel(tagger, fit_logistic(features, is_toxic, penalty=0.1))


def score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document for toxicity.

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted``, ``toxic_tokens`` and ``spans``.
    ``predicted`` is 1 if ``score >= threshold``. A span is a run of tokens with a toxicity
    probability above 0.5. Its offsets are in code points and end-exclusive.

    Produces one row per input row, including duplicates and null ids, so empty input produces
    empty output. Null or empty texts score like texts with no toxic words, and long texts are not
    truncated. Other input columns are ignored.
    """
    scored = documents.select("doc_id", model.scores(F.col("text")).alias("found"))
    predicted = (F.col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "found.score", predicted, "found.toxic_tokens", "found.spans"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, preserving all columns."""
    return documents.filter(model.scores(F.col("text"))["score"] < threshold)


def tag_cues(tokens: Tokens, is_toxic_text: np.ndarray) -> np.ndarray:
    """Tag tokens in toxic texts whose word or stem is a cue found in at least two toxic texts.

    Word occurrences are deduplicated by their surrounding trigram. Otherwise, duplicates of a
    toxic text would turn all of its rare words into cues.
    """
    text_ids = segment_ids(tokens.bounds)
    positions = _distinct_trigram_positions(tokens.rows)
    toxic_positions = positions[is_toxic_text[text_ids[positions]]]
    clean_positions = positions[~is_toxic_text[text_ids[positions]]]
    toxic_prior = (len(toxic_positions) + 1) / (len(positions) + 2)

    is_cue = np.zeros(len(tokens.distinct), bool)
    for form in _word_forms(tokens.distinct):
        form_ids = form.dictionary_encode().indices.to_numpy()
        n_toxic, n_clean = (
            np.bincount(form_ids[tokens.rows[subset]], minlength=len(form))
            for subset in (toxic_positions, clean_positions)
        )
        log_likelihood_ratio = sum(
            count
            * np.log(np.maximum(count, 1) / np.maximum(n_toxic + n_clean, 1) / prior)
            for count, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
        )
        is_candidate = (log_likelihood_ratio >= CUE_EVIDENCE) & (
            n_toxic / toxic_prior >= CUE_RATE_RATIO * n_clean / (1 - toxic_prior)
        )
        cue_positions = toxic_positions[
            is_candidate[form_ids[tokens.rows[toxic_positions]]]
        ]
        cue_form_ids = np.unique(
            [form_ids[tokens.rows[cue_positions]], text_ids[cue_positions]], axis=1
        )[0]
        is_cue |= (np.bincount(cue_form_ids, minlength=len(form)) >= 2)[form_ids]
    return is_cue[tokens.rows] & is_toxic_text[text_ids]


def _distinct_trigram_positions(rows: np.ndarray) -> np.ndarray:
    """Return the middle token's position for one occurrence of each distinct trigram."""
    trigram_hashes = mix64(
        np.roll(rows, 1).astype(np.uint64) << 32 | rows.view(np.uint32)
    )
    trigram_hashes ^= np.roll(rows, -1).view(np.uint32)
    order = np.argsort(trigram_hashes, kind="stable").astype(np.int32)
    trigram_hashes.sort()
    return order[np.diff(trigram_hashes, prepend=~trigram_hashes[:1]) != 0]


def _word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    lowercased = to_lowercase(vocabulary)
    return [
        lowercased,
        *(pc.utf8_slice_codeunits(lowercased, 0, length) for length in STEM_LENGTHS),
    ]


def _build_features(vocabulary: pa.Array, known_forms: list[pa.Array]) -> np.ndarray:
    feature_ids, offset = [], 0
    for form, known_values in zip(_word_forms(vocabulary), known_forms):
        feature_ids.append(
            pc.add(pc.index_in(form, value_set=known_values), offset)
            .fill_null(-1)
            .to_numpy()
        )
        offset += len(known_values)
    return np.array(feature_ids)


def _adjacency_mask(tokens: Tokens) -> np.ndarray:
    has_previous = np.ones(len(tokens.rows) + 1, bool)
    has_previous[tokens.bounds] = False
    return has_previous[:-1]


def _document_features(marginals: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Compute toxic token count and density features for each text.

    Marginals are squared so that low probabilities do not accumulate over a long, clean text.
    """
    soft_count = reduce_segments(np.add, marginals**2, tokens.bounds)
    density = 200 * soft_count / (np.diff(tokens.bounds) + 50)
    return np.column_stack(
        [np.ones(len(soft_count)), 2 * np.tanh(soft_count), np.log1p(density)]
    )


def _extract_spans(texts: pa.Array, tokens: Tokens, marginals: np.ndarray) -> pa.Array:
    is_toxic = marginals > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & _adjacency_mask(tokens)
    first_tokens = np.flatnonzero(is_toxic & ~continues_span)
    last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))

    data, text_offsets = flatten_strings(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    text_byte_starts = text_offsets[
        np.searchsorted(tokens.bounds, first_tokens, "right") - 1
    ]
    span_byte_ends = (
        tokens.starts[last_tokens]
        + pc.binary_length(tokens.distinct).to_numpy()[tokens.rows[last_tokens]]
    )
    text_start, start, end = (
        (byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)).astype(
            np.int32
        )
        for byte_offsets in (
            text_byte_starts,
            tokens.starts[first_tokens],
            span_byte_ends,
        )
    )
    max_probability = np.maximum.reduceat(marginals, first_tokens)
    spans = to_struct_array(
        start=start - text_start, end=end - text_start, chance=max_probability
    )
    return to_list_array(spans, np.searchsorted(first_tokens, tokens.bounds))

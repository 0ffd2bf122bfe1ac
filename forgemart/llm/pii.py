"""Detect and mask PII using weak supervision, without labeled examples.

Three labelers vote on every candidate span (see ``pii_labelers``). The first scan counts each
pattern of votes and features; the number of possible patterns is fixed. From those counts,
expectation-maximization estimates each labeler's reliability, and its posteriors train a logistic
span classifier. A second scan applies it to each row. Both scans use only Spark built-in functions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.llm.expressions import let, running, sanitize_text
from forgemart.llm.logistic import fit_logistic, sigmoid
from forgemart.llm.pii_labelers import PII_KINDS, LABELERS, candidates

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 10


@dataclass(frozen=True)
class SpanModel:
    # Probability that a vote is correct, per labeler.
    reliabilities: dict[str, float]
    # Classifier weight for each feature from ``_build_features``.
    weights: list[float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, sorted by start and then by ``PII_KINDS`` order.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``is_base``.
        Candidates of the base kinds are accepted if and only if they are well-formed. The
        classifier adds spans of the other kinds, unless they are contained in an earlier span.
        """

        def to_output_span(span: Column) -> Column:
            fields = (span[name].alias(name) for name in ("start", "end", "is_base"))
            return F.struct(span["evidence"]["kind"].alias("kind"), *fields)

        return F.transform(let(sanitize_text(text), self._accepted), to_output_span)

    def masked(self, text: Column) -> Column:
        """Replace each PII span with a tag such as ``[EMAIL]``. Nulls are preserved."""

        def mask_text(sanitized: Column) -> Column:
            return let(
                self._accepted(sanitized),
                lambda spans: F.when(
                    F.size(spans) > 0, _replace_spans(sanitized, spans)
                ).otherwise(text),
            )

        return let(sanitize_text(text), mask_text)

    def _accepted(self, text: Column) -> Column:
        def is_pii(span: Column) -> Column:
            terms = F.zip_with(
                _build_features(span["evidence"]),
                F.lit(self.weights),
                lambda x, w: x * w,
            )
            logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            return F.when(span["is_base"], span["evidence"]["votes"][0] > 0).otherwise(
                logit > 0
            )

        def drop_nested_spans(spans: Column) -> Column:
            return let(
                _running_max_end(spans),
                lambda max_ends: F.filter(
                    spans,
                    lambda span, i: span["is_base"] | (span["byte_end"] > max_ends[i]),
                ),
            )

        return let(F.sort_array(F.filter(candidates(text), is_pii)), drop_nested_spans)


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit a model on all candidate spans in ``text``, using the priors if there are none."""
    evidence = documents.select(
        F.explode(let(sanitize_text(), candidates)["evidence"]).alias("evidence")
    )
    pattern_counts = evidence.groupBy("evidence").count()
    rows = sorted(
        pattern_counts.select(_build_features(F.col("evidence")), "count").collect()
    )
    features = np.array([row[0] for row in rows]).reshape(
        -1, len(LABELERS) + len(PII_KINDS) + 3
    )
    counts = np.array([row[1] for row in rows], float)

    reliabilities, posteriors = estimate_reliabilities(
        features[:, : len(LABELERS)], counts
    )
    # The prior keeps the classifier close to the weighted vote on unseen patterns.
    prior = np.zeros(features.shape[1])
    prior[: len(LABELERS) + 1] = [*np.log(reliabilities / (1 - reliabilities)), -1]
    weights = fit_logistic(
        features, posteriors, penalty=0.1, counts=counts, prior=prior
    )
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and each pattern's posterior probability of being PII.

    ``votes`` has one row per pattern and one column per labeler. Labeler errors are assumed to be
    independent. Only spans with at least two votes are informative about reliability. Spans without
    votes get probability 0.
    """
    n_votes = np.abs(votes).sum(axis=1)
    weights = np.where(n_votes > 1, counts, 0)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        posteriors = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        correct_votes = (weights * posteriors) @ (votes > 0) + (
            weights * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = weights @ np.abs(votes)
        updated = (correct_votes + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            total_votes + PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < 1e-7:
            return updated, np.where(n_votes > 0, posteriors, 0)
        reliabilities = updated


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in ``text``, fitting a model on the input by default.

    Null or empty texts have no spans, and long texts are scanned in full. Each input row yields one
    output row, including duplicates and rows with a null id. Empty input yields empty output.
    Candidates exactly on the decision boundary are rejected. Other columns are ignored.
    """
    model = model or fit_span_model(documents)
    return documents.select("doc_id", model.spans(F.col("text")).alias("spans"))


def mask_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Mask PII in ``text``, preserving all rows, other columns and the surrounding text."""
    model = model or fit_span_model(documents)
    return documents.withColumn("text", model.masked(F.col("text")))


def _build_features(evidence: Column) -> Column:
    """Build the feature vector: votes, intercept, log length, sentence-start flag, one-hot kind."""
    kind_flags = (evidence["kind"] == kind.name for kind in PII_KINDS)
    span_features = (
        F.lit(1),
        evidence["log_length"] / 4 - 1,
        evidence["opens_sentence"],
        *kind_flags,
    )
    return F.concat(
        evidence["votes"],
        F.array(*(feature.cast("double") for feature in span_features)),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``byte_end`` before each sorted span and after the last."""
    return F.array_prepend(running(spans["byte_end"], F.greatest), 0)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing by bytes as character offsets need a scan from the start."""

    def build_masked_text(text_bytes: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = F.substring(
                text_bytes, max_ends[i] + 1, span["byte_start"] - max_ends[i]
            )
            tag = F.format_string("[%S]", span["evidence"]["kind"])
            return F.when(
                span["byte_start"] >= max_ends[i], F.concat(gap.cast("string"), tag)
            )

        suffix = F.substring(
            text_bytes, F.element_at(max_ends, -1) + 1, F.length(text_bytes)
        ).cast("string")
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            _running_max_end(spans),
            lambda max_ends: build_masked_text(text_bytes, max_ends),
        ),
    )

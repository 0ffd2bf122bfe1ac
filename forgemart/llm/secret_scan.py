"""Scan texts for credentials and filter out false positives with a random forest.

A high-recall regex extracts candidates. A classifier trained on labelled findings then scores each
one using its length, character class transitions, dictionary word coverage, document path and
context words.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.llm.batches import map_slices, share, iter_slices
from forgemart.llm.expressions import sanitize_text
from forgemart.llm.splitting import to_lowercase, words
from forgemart.runtime import spool

# Matches a value assigned to a credential-like name.
ASSIGNMENT_PATTERN = (
    r"(?i:passw(?:or)?d|pwd|secret|token|key)"
    r"""["']?[ \t]*[=:][ \t]*["']?([^ \t\r\n"',;]{6,})"""
)
# Matches 16 or more token characters with a digit or uppercase letter after the first character,
# unless they are the left-hand side of an assignment.
OPAQUE_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(.[a-z_+/-]*+[0-9A-Z][\w+/-]*+)"
    r"""(?!["']?(?:=|[ \t]+=[ \t]*|:[ \t]*)[^\s=])"""
)
CANDIDATE_PATTERN = re.compile(f"{ASSIGNMENT_PATTERN}|{OPAQUE_TOKEN_PATTERN}", re.ASCII)
# Prefilter with no false negatives, which Arrow evaluates much faster than the full pattern.
PREFILTER_PATTERN = "|".join(
    [
        ASSIGNMENT_PATTERN,
        *(rf"[\w+/-]{{{i}}}[0-9A-Z][\w+/-]{{{15 - i}}}" for i in range(1, 16)),
    ]
)
CONTEXT_CHARS = 40
NEIGHBOURS = 2

CANDIDATE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32()}
    | {name: pa.string() for name in ("value", "before", "after")}
)
CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
# Pairs of character class indices, where -1 represents any other character.
TRANSITIONS = list(product(range(-1, len(CHARACTER_CLASSES)), repeat=2))
MIN_WORD_LENGTH = 4
# Words commonly used in placeholder credentials.
PLACEHOLDER_WORDS = (
    "change dummy example here insert password placeholder redacted replace sample secret test "
    "token xxxx your"
).split()


@dataclass(frozen=True)
class SecretModel:
    dictionary: list[str]
    forest: PipelineModel | None

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that each candidate is a real secret."""
        if self.forest is None:
            return candidates.withColumn("score", F.lit(1.0))
        predictions = self.forest.transform(
            _extract_features(candidates.drop("score"), self.dictionary)
        )
        return predictions.select(
            "finding.*", vector_to_array("probability")[1].alias("score")
        )


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets, which can be labelled to train the classifier.

    Returns ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after`` for each
    candidate. Offsets are in code points and end-exclusive.
    """
    fields = "start: int, end: int, value: string, before: string, after: string"
    candidates = map_slices(
        sanitize_text(), _extract_candidates, f"array<struct<{fields}>>"
    ).alias("found")
    with_candidates = documents.select(
        "doc_id", F.col(path_col).alias("path"), candidates
    )
    return with_candidates.select("doc_id", "path", F.inline("found"))


def frequent_words(documents: DataFrame, min_share: float = 1e-5) -> list[str]:
    """Build a dictionary of at most ``1 / min_share`` words from a corpus in any language.

    Counts words of four or more letters and keeps those whose relative frequency among them is at
    least ``min_share``.
    """
    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word string, n bigint"
    )
    word_counts = spool(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    (n_words,) = word_counts.select(F.sum("n")).first()
    common_words = word_counts.filter(F.col("n") >= min_share * (n_words or 0))
    return sorted(row["word"] for row in common_words.collect())


def fit_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str],
    n_trees: int = 40,
    max_depth: int = 10,
) -> SecretModel:
    """Train the classifier on findings with a non-null ``is_secret`` label.

    Features come from ``value``, ``path``, ``before`` and ``after``. If either class is missing,
    no classifier is trained and every candidate scores 1.
    """
    dictionary = sorted({*dictionary, *PLACEHOLDER_WORDS})
    features = _extract_features(findings.filter("is_secret IS NOT NULL"), dictionary)
    label = F.col("finding.is_secret").cast("double")
    training_data = spool(features.withColumn("label", label).drop("finding"))
    if training_data.select("label").distinct().count() < 2:
        return SecretModel(dictionary, None)
    stages = [
        CountVectorizer(
            inputCol="words", outputCol="word_flags", vocabSize=96, binary=True
        ),
        VectorSizeHint(inputCol="shape", size=3 + len(TRANSITIONS)),
        VectorAssembler(inputCols=["shape", "word_flags"], outputCol="features"),
        RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=1,
        ),
    ]
    return SecretModel(dictionary, Pipeline(stages=stages).fit(training_data))


def scan_documents(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate in ``text``, with ``is_secret`` set if ``score >= threshold``.

    The other output columns are ``doc_id``, ``path``, ``start``, ``end``, ``score`` and ``hint``
    (the first quarter of the value, up to four characters). The full value is never returned.

    Null or empty texts have no candidates, long texts are scanned in full, and a null path is
    treated as empty. Duplicate rows produce duplicate findings, null ids are preserved, and empty
    input produces empty output. Other input columns are ignored.
    """
    return model.judge(find_candidates(documents, path_col)).select(
        *("doc_id", "path", "start", "end", "score"),
        (F.col("score") >= threshold).alias("is_secret"),
        F.expr("left(value, least(length(value) DIV 4, 4))").alias("hint"),
    )


def _extract_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for text_index in np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ):
        text = texts[text_index].as_py()
        for match in CANDIDATE_PATTERN.finditer(text):
            start, end = match.span(match.lastindex)
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates[text_index].append((start, end, text[start:end], before, after))
    return pa.array(candidates, pa.list_(CANDIDATE_TYPE))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            tokens = words(texts, with_numbers=False)
            lowercase_words = to_lowercase(tokens.distinct)
            counts = np.bincount(tokens.rows)
            meets_min_length = pc.greater_equal(
                pc.utf8_length(lowercase_words), MIN_WORD_LENGTH
            )
            yield pa.record_batch([lowercase_words, counts], ["word", "n"]).filter(
                meets_min_length
            )


def _extract_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Return each row as a ``finding`` struct with ``shape`` features and context ``words``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word)
    automaton.make_automaton()
    shared_automaton = share(findings.sparkSession, automaton)

    def compute_shape_features(values: pa.Array) -> pa.Array:
        rows = [
            value_shape_features(value, shared_automaton.value)
            for value in values.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    def extract_words(column: str) -> Column:
        return F.regexp_extract_all(F.lower(sanitize_text(column)), F.lit(r"\p{L}+"), 0)

    def add_prefix(prefix: str, tokens: Column) -> Column:
        # Append the prefix as its own token so the vocabulary is never empty.
        return F.array_append(
            F.transform(tokens, lambda word: F.concat(F.lit(prefix), word)), prefix
        )

    context_words = F.concat(
        add_prefix("path:", extract_words("path")),
        add_prefix(
            "before:", F.slice(F.reverse(extract_words("before")), 1, NEIGHBOURS)
        ),
        add_prefix("after:", F.slice(extract_words("after"), 1, NEIGHBOURS)),
    )
    shape_features = array_to_vector(
        map_slices(sanitize_text("value"), compute_shape_features, "array<double>")
    )
    # Rebalancing reduces partition skew and avoids running two Python workers at once in one task.
    rebalanced = findings.hint("rebalance")
    return rebalanced.select(F.struct("*"), shape_features, context_words).toDF(
        "finding", "shape", "words"
    )


def value_shape_features(value: str, dictionary: ahocorasick.Automaton) -> list[float]:
    """Compute length, entropy, dictionary coverage and character class transition frequencies."""
    size = max(len(value), 1)
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
    word_matches = dictionary.iter(value.lower())
    covered_positions = {
        end - offset for end, length in word_matches for offset in range(length)
    }
    classes = [
        next(
            (i for i, members in enumerate(CHARACTER_CLASSES) if character in members),
            -1,
        )
        for character in value
    ]
    transition_counts = Counter(pairwise(classes))
    return [
        len(value),
        entropy,
        len(covered_positions) / size,
        *(transition_counts[pair] / size for pair in TRANSITIONS),
    ]

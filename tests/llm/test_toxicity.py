from itertools import product

import numpy as np
import pytest

from forgemart.llm import crf, queries, toxicity
from forgemart.llm.inputs import read_table
from forgemart.llm.sampling import labelled_sample
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)

# Nonsense words used as placeholders for insults.
INSULTS = ("grumwit", "snarfle", "zorblax")


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        first, second = (
            (INSULTS[doc_id % 3], INSULTS[doc_id // 3 % 3])
            if doc_id % 4 == 0
            else ("", "")
        )
        return f"{generate_text(doc_id, 20 + doc_id % 50)} {first} {generate_text(-doc_id, doc_id % 5)} {second}"

    corpus_df = documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(400)] + EDGE_CASE_ROWS[-6:],
    )
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    label_rows += [(1, None), (None, 1), (4, 1), (999, 1)]
    return toxicity.fit_toxicity(corpus_df, labels(spark, label_rows))


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 5.0])
def test_forward_backward_matches_brute_force(coupling):
    emissions = np.random.default_rng(1).normal(-coupling / 2, 2, 9)
    linked = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * linked
    weights = np.exp(tag_sequences @ emissions + coupling * pairs.sum(axis=1))
    posterior = crf.forward_backward(emissions, linked, coupling)
    assert posterior.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.inside_pair == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_crf_learns_context_dependent_toxicity():
    # Word 1 is always inside a span, word 2 only after word 1, and word 0 never.
    words = np.tile([0, 1, 2, 0, 2, 0], 50)
    tags = np.tile([0, 1, 1, 0, 0, 0], 50).astype(bool)
    features = np.array([[0, 1, 2]])
    linked = np.arange(300) > 0
    weights = crf.fit(features, 3, words, linked, tags)
    posterior = crf.forward_backward(
        weights.emissions(features)[words], linked, weights.coupling
    )
    assert np.array_equal(posterior.inside > 0.5, tags)


def test_spans_use_code_point_offsets_and_reach_end_of_long_texts(spark, model):
    texts = {1: "\U0001f600 \xe9t\xe9 Grumwit, ba snarfle zorblax"}
    texts[2] = f"{generate_text(9, 30_000)} zorblax"
    scored_rows = toxicity.score_documents(
        documents(spark, texts.items()), model
    ).collect()
    span_texts = {
        row.doc_id: [texts[row.doc_id][s.start : s.end] for s in row.spans]
        for row in scored_rows
    }
    assert span_texts == {1: ["Grumwit", "snarfle zorblax"], 2: ["zorblax"]}


def test_filter_preserves_edge_case_rows_and_columns(spark, model):
    input_df = edge_case_documents(
        spark, [(None, f"zorblax {generate_text(5, 40)} snarfle")]
    )
    scores = [row.score for row in toxicity.score_documents(input_df, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert toxicity.score_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("known", [[], [(50, 1)], [(0, 1), (1, 0)], [(50, 1), (4, 0)]])
def test_drops_no_rows_when_labels_are_uninformative(spark, known):
    fallback_model = toxicity.fit_toxicity(
        edge_case_documents(spark), labels(spark, known)
    )
    assert toxicity.drop_toxic(
        edge_case_documents(spark), fallback_model
    ).count() == len(EDGE_CASE_ROWS)


def test_sample_respects_document_and_byte_limits(spark):
    corpus_df = documents(
        spark,
        [(doc_id, str(doc_id).ljust(100 * (doc_id % 2))) for doc_id in range(100)],
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    sample = labelled_sample(
        corpus_df, labels_df, "toxic", max_documents=10, max_bytes=350
    )
    assert sorted(sample["label"].to_pylist()) == [0] * 10 + [1] * 3


def test_sample_deduplicates_identical_texts(spark):
    corpus_df = documents(spark, [(doc_id, "the same") for doc_id in range(100)])
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(100)])
    assert (
        len(
            labelled_sample(
                corpus_df, labels_df, "toxic", max_documents=10, max_bytes=350
            )
        )
        == 1
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).select("predicted", "toxic")
    predicted, toxic = np.array(labelled_df.collect()).T
    true_positives = (predicted & toxic).sum()
    # Recall is limited because about 1 in 15 of these toxic documents contains no toxic word.
    assert (
        true_positives / predicted.sum() > 0.97 and true_positives / toxic.sum() > 0.9
    )

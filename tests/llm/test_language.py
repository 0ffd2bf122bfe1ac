import numpy as np
import pytest
from pyspark.sql import functions as F

from forgemart.llm import queries
from forgemart.llm.inputs import read_table
from forgemart.llm.language import fit_languages, identify_languages
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)

# Synthetic languages and their syllables. There are enough to need a multi-byte bitmask.
LANGUAGES = {f"l{c}": f"{c}a {c}o e{c} {c}{c}i un" for c in "bdfgklmnpλж"}


def labelled_documents(spark, rows):
    return documents(spark, rows).withColumnRenamed("source", "lang")


def test_identifies_many_languages_despite_quoted_passages(large):
    quote = generate_text(0, 3, LANGUAGES["lb"])
    rows = [
        (0, f"{generate_text(1, 400, syllables)} {quote}", lang)
        for lang, syllables in LANGUAGES.items()
    ]
    filters = fit_languages(
        labelled_documents(large, [*rows, (1, None, "lb"), (2, "no label", None)])
    )
    test_rows = [
        (i, generate_text(2, 12, syllables).upper())
        for i, syllables in enumerate(LANGUAGES.values())
    ]
    result_df = identify_languages(documents(large, test_rows), filters)
    assert_same_rows(
        result_df.select("doc_id", "lang_pred"), list(enumerate(LANGUAGES))
    )


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    diverse_text = generate_text(1, 700, " ".join("cfghjqvwxyz"))
    rows = [(0, diverse_text, "crowded"), (1, generate_text(1, 200, "ba de"), "sparse")]
    filters = fit_languages(labelled_documents(spark, rows), n_slots=2048)
    random_hashes = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    observed_rates = filters.lookup(random_hashes).mean(axis=0)
    assert observed_rates == pytest.approx(filters.false_positive_rates, abs=0.02)
    assert filters.false_positive_rates.max() > 0.6
    text = f"{generate_text(3, 30, 'ba de')} {generate_text(3, 60, 'ki lo mu ri so')}"
    partial_match_df = documents(spark, [(0, text)])
    assert identify_languages(partial_match_df, filters).first().lang_pred == "sparse"


def test_handles_edge_case_rows_and_ties(spark):
    filters = fit_languages(
        labelled_documents(spark, [(0, "same", "less"), (1, "same same", "more")])
    )
    result_df = identify_languages(edge_case_documents(spark), filters)
    expected = [
        (doc_id, "more" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.filter("score BETWEEN 0 AND 1").drop("score"), expected)
    assert identify_languages(documents(spark, []), filters).count() == 0


def test_predicts_undetermined_without_training_data(spark):
    result_df = identify_languages(
        edge_case_documents(spark), fit_languages(labelled_documents(spark, []))
    )
    assert_same_rows(result_df, [(doc_id, "und", 0.0) for doc_id, _ in EDGE_CASE_ROWS])


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert labelled_df.select(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97

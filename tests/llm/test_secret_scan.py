"""All credentials in these tests are synthetic random strings."""

import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgemart.llm import secret_scan
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents, generate_text

WORDS = (
    "account buffer cache handler manager reader record service stream window".split()
)


def make_candidate_documents(doc_ids):
    """Yield one document per ID, each with a single candidate that is a secret if the ID is even."""
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 32))
        )
        digest = f"{rng.getrandbits(160):040x}"
        line, path = [
            (token, "deploy/env"),
            ("".join(map(str.title, rng.sample(WORDS, 4))), "deploy/env"),
            (f"bearer {digest}", "deploy/env"),
            (f"commit {digest}", "deploy/env"),
            (f"password={token[:10]}", "deploy/env"),
            (f"password={token[:10]}", "tests/fixtures"),
        ][doc_id % 6]
        yield doc_id, f"\xe9 {generate_text(doc_id, 5)} {line} {generate_text(-doc_id, 5)}", path


def labelled_findings(spark, doc_ids):
    candidates_df = secret_scan.find_candidates(
        documents(spark, make_candidate_documents(doc_ids))
    )
    return candidates_df.withColumn("is_secret", F.col("doc_id") % 2 == 0)


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit_secret_model(labelled_findings(spark, range(600)), WORDS)


def test_classifies_held_out_findings_by_format_context_and_path(spark, model):
    findings = secret_scan.scan_documents(
        documents(spark, make_candidate_documents(range(600, 900))), model
    ).collect()
    assert len(findings) == 300
    assert sum(row.is_secret == (row.doc_id % 2 == 0) for row in findings) >= 294


def test_reports_correct_offsets_for_edge_case_rows(spark, model):
    text = (
        f"\U0001f600 {generate_text(1, 30_000)} MY_LONG_SERVICE_TOKEN = 'q8Zr2LmX0vTb'"
    )
    findings_df = secret_scan.scan_documents(
        edge_case_documents(spark, [(None, text)] * 2), model
    )
    expected = [(12, 0, 20_000, "7777")] + [
        (None, len(text) - 13, len(text) - 1, "q8Z")
    ] * 2
    assert_same_rows(findings_df.select("doc_id", "start", "end", "hint"), expected)
    assert secret_scan.scan_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("keys", [[], [1, 3]])
def test_flags_all_candidates_when_training_data_lacks_a_class(spark, keys):
    fallback_model = secret_scan.fit_secret_model(labelled_findings(spark, keys), [])
    findings_df = secret_scan.scan_documents(
        documents(spark, make_candidate_documents(range(6))), fallback_model
    )
    assert [row.is_secret for row in findings_df.collect()] == [True] * 6


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from(["abcdefg", "x", "7", "Q", " ", "=", "/", "\xe9", "key"]))
)
def test_prefilter_has_no_false_negatives(parts):
    if secret_scan.CANDIDATE_PATTERN.search("".join(parts)):
        assert re.search(secret_scan.PREFILTER_PATTERN, "".join(parts), re.ASCII)


def test_frequent_words_excludes_short_and_rare_words(spark):
    corpus_df = documents(
        spark, enumerate(["the the the Stream stream", "cache buffer", None])
    )
    assert secret_scan.frequent_words(corpus_df, min_share=0.5) == ["stream"]

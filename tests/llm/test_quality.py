import re
from collections import Counter

from forgemart.llm import quality, queries
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def counts(text):
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    repeat_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
    )


def test_counts_match_brute_force_on_edge_cases_and_thresholds(large):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words + ["la"] * 50,
        unique_words + ["la"] * 51,
    ]
    extra_rows = [(100 + i, " ".join(words)) for i, words in enumerate(boundary_cases)]
    result_df = quality.evaluate_documents(edge_case_documents(large, extra_rows))
    expected = [
        (doc_id, *counts(text or "")) for doc_id, text in EDGE_CASE_ROWS + extra_rows
    ]
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert [row[-1] for row in expected[-4:]] == [False, True, False, True]


def test_rejects_low_quality_host_only_with_enough_samples(large):
    host_counts = {f"site{i}.example": (2 + i % 4, 20) for i in range(12)}
    host_counts |= {
        "https://WWW.Spam.example/page": (45, 5),
        "unlucky.example": (2, 1),
        None: (30, 1),
    }
    rows = [
        (text, host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["too short"] * n_failed + [generate_text(7, 60)] * n_passed
    ]
    result_df = quality.evaluate_documents(
        documents(large, [(i, *row) for i, row in enumerate(rows)])
    )
    passed_by_host = {
        row.host: row for row in result_df.filter("NOT base_failed").collect()
    }
    assert [host for host, row in passed_by_host.items() if not row.kept] == [
        "spam.example"
    ]
    assert passed_by_host["site0.example"].host_failure_rate > 2 / 22
    assert passed_by_host["unlucky.example"].host_failure_rate < 2 / 3


def test_filter_preserves_columns_and_distinguishes_null_id_rows(spark):
    input_df = edge_case_documents(spark)
    filtered_df = quality.filter_by_quality(input_df)
    assert filtered_df.columns == input_df.columns
    expected = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if not counts(text or "")[-1]
    ]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)
    assert quality.filter_by_quality(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_root):
    result = queries.quality_verdicts(spark, f"{data_root}/sf0.01").toArrow()
    assert_matches_statement(
        result.select(COUNT_COLUMNS), "quality_counts", f"{data_root}/sf0.01"
    )

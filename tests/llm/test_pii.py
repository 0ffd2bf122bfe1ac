"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from forgemart.llm import pii, queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents
from tests.sessions import get_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *("a@b.example", "x_y", "256", *"@.-  +%\n\U0001f600\xe97"),
    *(
        "192.0.2.1",
        "0000000000001",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        "99999999999",
    ),
]


def base_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def prior_model(spark):
    return pii.fit_span_model(documents(spark, []))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in [*range(12)] * 40 + [3000]
    ]
    result_df = pii.find_personal_data(documents(spark, enumerate(texts)))
    for doc_id, spans in result_df.collect():
        assert [span[:3] for span in spans if span.is_base] == base_spans(texts[doc_id])
    assert "Python" not in get_plan(result_df)


def test_masks_voted_spans_and_preserves_other_text(spark):
    masked_by_text = {
        "Dear Maria Schmidt, call (202) 555-0142.": "[NAME], call [LOCAL_PHONE].",
        "\U0001f600 ask Mr. Quentin Vorlag \xe9": "\U0001f600 ask Mr. [NAME] \xe9",
        "born 1990-02-03, lives at 12 Elm Street": "born [BIRTH_DATE], lives at [ADDRESS]",
        "ssn 078-05-1120 or DE89 3704 0044 0532 0130 00": "ssn [SSN] or [IBAN]",
        "a@b.example+1 (202) 555-0100": "[EMAIL][PHONE]",
        "from 192.0.2.1@host.example on": "from [EMAIL] on",
    }
    clean_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "released 1990-02-03 as part 202-555-0142 of order 4111 1111 1111 1112",
        "Anna Anna Anna in Northern Lights",
    ]
    input_df = edge_case_documents(
        spark, [(99, text) for text in [*masked_by_text, *clean_texts]]
    )
    result_df = pii.mask_personal_data(input_df)
    assert result_df.columns == input_df.columns
    expected = EDGE_CASE_ROWS + [
        (99, text) for text in [*masked_by_text.values(), *clean_texts]
    ]
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_edge_case_rows_have_no_spans(spark, prior_model):
    result_df = pii.find_personal_data(edge_case_documents(spark), prior_model)
    assert_same_rows(result_df, [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS])
    assert set(prior_model.reliabilities.values()) == {pii.PRIOR_RELIABILITY}


def test_handles_long_matches_and_high_match_counts(spark, prior_model):
    texts = ["a@b" + ".c" * 50_000, "1 " * 50_000, "\xe9 a@b.example " * 5000]
    masked_df = pii.mask_personal_data(
        documents(spark, enumerate(texts)), prior_model
    ).select("text")
    assert_same_rows(masked_df, [("[EMAIL]",), (texts[1],), ("\xe9 [EMAIL] " * 5000,)])


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.8, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 3)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert pii.estimate_reliabilities(patterns, counts)[0] == pytest.approx(
        reliabilities, abs=0.03
    )


def test_query_counts_and_hashes_base_spans(spark, data_root):
    def summarize_spans(text):
        spans = base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    rows = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()
    expected = [(row["doc_id"], *summarize_spans(row["text"])) for row in rows]
    assert_same_rows(queries.personal_data(spark, f"{data_root}/sf0.01"), expected)

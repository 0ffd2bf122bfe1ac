import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from forgemart.llm.winnowing import (
    Winnowing,
    fingerprint_documents,
    jaccard_similarity,
    matches,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.sessions import get_plan

CJK_PATTERN = "[぀-ヿ㐀-鿿]"


def winnow(text, k, window):
    tokens = re.findall(
        rf"{CJK_PATTERN}|(?:(?!{CJK_PATTERN})[a-z0-9\x80-\U0010ffff])+", text.lower()
    )
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), seed=42) for token in tokens]
    kgrams = [
        token_hashes[i : i + k]
        for i in range(max(len(token_hashes) - k + 1, 1))
        if token_hashes
    ]
    hashes = [
        (reduce(lambda acc, x: acc << 1 ^ x, kgram) + 2**63) % 2**64 - 2**63
        for kgram in kgrams
    ]
    starts = range(max(len(hashes) - window + 1, 1) if hashes else 0)
    windows = (range(len(hashes))[start : start + window] for start in starts)
    selected = {
        min(positions, key=lambda i: (hashes[i] >> 32, -i)) for positions in windows
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected)]


@pytest.mark.parametrize("k, window", [(3, 6), (1, 1), (5, 20)])
def test_fingerprints_match_brute_force(spark, k, window):
    input_df = edge_case_documents(spark).withColumn("fingerprint", F.lit("stale"))
    result_df = fingerprint_documents(input_df, Winnowing(k, window)).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        result_df,
        [(doc_id, winnow(text or "", k, window)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert "Python" not in get_plan(result_df)
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_window_selects_rightmost_hash_on_ties(spark):
    result_df = spark.range(1).select(
        Winnowing(1, 3).fingerprint(F.lit("a a a a a"))["position"]
    )
    assert result_df.first()[0] == [2, 3, 4]


def test_locates_every_shared_passage_of_guaranteed_length(spark):
    winnowing, pairs = Winnowing(k=3, window=6), []
    for seed in range(100):
        passage = " ".join(f"s{seed}w{i}" for i in range(8))
        left_text = f"{generate_text(seed, 10)} {passage} {generate_text(seed, 30)}"
        pairs.append(
            (left_text, f"{generate_text(seed, 25, 'xa yo zu')} {passage.upper()}")
        )
    matches_col = matches(
        winnowing.fingerprint(F.col("one")), winnowing.fingerprint(F.col("other"))
    )
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    for (positions,) in pairs_df.select(matches_col).collect():
        assert positions and all(
            10 <= left <= 15 and right == left + 15 for left, right in positions
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    winnowing = Winnowing()
    pairs = [
        (text, other)
        for other in (text, generate_text(1, 300), generate_text(2, 600, "xa yo"))
    ]
    pairs += [(None, ""), (text, "")]
    similarity_col = jaccard_similarity(
        winnowing.fingerprint(F.col("one")), winnowing.fingerprint(F.col("other"))
    )
    rows = (
        spark.createDataFrame(pairs, "one string, other string")
        .select(similarity_col)
        .collect()
    )
    assert [row[0] for row in rows] == [1, pytest.approx(0.5, abs=0.1), 0, 1, 0]

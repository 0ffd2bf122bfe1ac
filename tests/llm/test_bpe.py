import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forgemart.llm import bpe, queries
from forgemart.llm.arrays import BoundedCache
from forgemart.llm.inputs import tokenizer_file
from forgemart.llm.perfect_hash import PerfectHash
from forgemart.llm.splitting import pre_tokenize
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
CODEC = bpe.Codec(RANKS)
EDGE_CASE_TEXT = st.text(
    "'  \n\t\x1c\x85\xa0 　strevmld7\xb2.\xe9語\U0001f600", max_size=12
)


@settings(max_examples=500)
@given(st.lists(EDGE_CASE_TEXT, max_size=5))
def test_pre_tokenize_matches_reference_regex(texts):
    tokens = pre_tokenize(pa.array(texts, pa.string()))
    flat_tokens = [
        token.decode() for token in tokens.distinct.take(tokens.rows).to_pylist()
    ]
    tokens_by_text = [
        flat_tokens[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]
    assert tokens_by_text == [regex.findall(PATTERN, text) for text in texts]


@settings(max_examples=200)
@given(st.lists(st.text() | EDGE_CASE_TEXT, max_size=5))
def test_codec_matches_tiktoken_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert CODEC.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_perfect_hash_is_minimal_and_collision_free():
    keys = pa.array(RANKS, pa.large_binary())
    assert np.array_equal(np.sort(PerfectHash(keys).slots(keys)), np.arange(len(keys)))
    with pytest.raises(ValueError):
        PerfectHash(pa.array([b"twice", b"twice"]))


def test_bounded_cache_returns_correct_values_after_eviction():
    cache = BoundedCache(
        lambda keys: pa.array(map(int, keys.to_pylist()), pa.int64()), max_bytes=200
    )
    for start in range(0, 100, 7):
        numbers = list(range(start, start + 20))
        assert cache(pa.array(map(str, numbers))).to_pylist() == numbers


def test_edge_case_rows_round_trip(spark):
    encoded = bpe.encode(edge_case_documents(spark), RANKS)
    expected_ids = [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(encoded, expected_ids)
    expected_bytes = [
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(bpe.decode(encoded, RANKS), expected_bytes)
    assert bpe.encode(documents(spark, []), RANKS).count() == 0


def test_unknown_ids_decode_to_null():
    ids = pa.array([[RANKS[b"a"]], [10**6], [-1], [None], None], bpe.ID_LISTS)
    assert CODEC.decode(ids).to_pylist() == [b"a", None, None, None, b""]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.encode(malformed_df, RANKS, round_trip=True).first().decoded.decode()
        == "a�b"
    )


def test_round_trip_query_returns_digests_for_every_document(spark, data_root):
    def compute_digests(text):
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        payloads = (",".join(map(str, ids)), text)
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    rows = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()
    expected = [(row["doc_id"], *compute_digests(row["text"])) for row in rows]
    assert_same_rows(queries.token_round_trip(spark, f"{data_root}/sf0.01"), expected)

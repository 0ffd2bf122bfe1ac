import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgemart.llm import packing, queries
from forgemart.llm.bin_packing import best_fit, fix_dominant_sets, pack_bins
from forgemart.llm.inputs import tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents

TOKENIZER = tokenizer_file("byte_bpe_50k.json")
CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


def optimal_bin_count(lengths, free_space=()):
    if not lengths:
        return len(free_space)
    longest, *rest = sorted(lengths, reverse=True)
    choices = {tuple(sorted((*free_space, CAPACITY - longest)))}
    for i, space in enumerate(free_space):
        if space >= longest:
            choices.add(
                tuple(sorted((*free_space[:i], space - longest, *free_space[i + 1 :])))
            )
    return min(optimal_bin_count(rest, choice) for choice in choices)


def assert_contiguous(pieces, capacity):
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )


@settings(max_examples=400)
@given(LENGTHS)
def test_reduction_preserves_optimal_bin_count(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    n_fixed_bins = sum(n_bins for _, n_bins in fix_dominant_sets(counts))
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert n_fixed_bins + optimal_bin_count(remaining_lengths) == optimal_bin_count(
        lengths
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    expected_space = []
    for length in sorted(lengths, reverse=True):
        space = min(
            (space for space in expected_space if space >= length), default=CAPACITY
        )
        if space < CAPACITY:
            expected_space.remove(space)
        expected_space.append(space - length)
    actual_space = defaultdict(lambda: CAPACITY)
    for placement in best_fit(
        np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    ):
        for bin_id in range(
            placement.first_bin, placement.first_bin + placement.n_bins
        ):
            actual_space[bin_id] -= placement.length * placement.per_bin
    assert sorted(actual_space.values()) == sorted(expected_space)


def test_layout_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(pack_bins(histogram, 2048)) < 20_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_are_split_and_packed_without_token_loss(large, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(range(len(token_ids), 0, -64)[::-1]):
            piece = token_ids[max(end - 64, 0) : end]
            expected.append(
                (doc_id, piece_index, end - len(piece), len(piece), zlib.crc32(piece))
            )
    packed_df = packing.pack_documents(
        edge_case_documents(large), tokenizer_file(name), capacity=64
    )
    pieces = packed_df.collect()
    assert_same_rows([(*piece[:4], piece.ids_crc32) for piece in pieces], expected)
    assert_contiguous(pieces, 64)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        packing.pack_pieces(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), capacity=8
        )


def test_query_packing_efficiency_exceeds_99_percent(spark, data_root):
    pieces = queries.packed_pieces(spark, f"{data_root}/sf0.01").collect()
    assert_contiguous(pieces, 2048)
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * n_sequences

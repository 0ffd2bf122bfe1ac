import random
import re
from itertools import combinations

import numpy as np
import pytest

from forgemart.llm import near_dedup, queries
from forgemart.llm.arrays import sizes_to_offsets, mix64
from forgemart.llm.superminhash import SimilarityConfig, compute_signatures
from forgemart.llm.union_find import connected_components
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[i : i + width]) for i in starts}


def reference_components(edges):
    components = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def brute_force_dedup(rows, similarity):
    shingle_sets = [
        (key, shingles(text, similarity.shingle_words)) for key, text in rows
    ]
    pairs = combinations(
        [(key, ngrams) for key, ngrams in shingle_sets if ngrams and key is not None], 2
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if len(x & y) >= similarity.ratio * len(x | y)
    ]
    roots = reference_components(edges)
    return [
        (key, len(ngrams), roots.get(key, key), roots.get(key, key) == key)
        for key, ngrams in shingle_sets
    ]


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def test_early_stopping_does_not_change_signatures():
    def reference_signature(elements, size):
        signature = [2**64 - 1] * size
        for state in elements.reshape(-1, 1):
            order = list(range(size))
            for rank in range(size):
                state = mix64(state)
                swap_index = rank + ((int(state[0]) & 0xFFFFFF) * (size - rank) >> 24)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                signature[order[rank]] = min(
                    signature[order[rank]], rank << 40 | int(state[0]) >> 24
                )
        return signature

    offsets = sizes_to_offsets(np.array([1, 0, 3, 20, 150]))
    elements = mix64(np.arange(offsets[-1], dtype=np.uint64))
    expected = [
        reference_signature(elements[start:end], 16)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert compute_signatures(elements, offsets, 16).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(2000 * 60, dtype=np.uint64)).reshape(2000, 60)
    overlapping_sets = unions[:, :45], unions[:, 15:]
    left, right = (
        compute_signatures(sets.ravel(), 45 * np.arange(2001), 128)
        for sets in overlapping_sets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 0.85), SimilarityConfig()])
def test_groups_match_brute_force(large, similarity):
    base = generate_text(10, 120)
    passage = generate_text(11, 60)
    chain = [generate_text(12, 100)]
    for seed in range(15):
        chain.append(edited(chain[-1], seed, 2))
    unique_words = [f"w{i}" for i in range(19 + similarity.shingle_words)]
    at_threshold = unique_words[
        : len(unique_words) - round(20 * (1 - similarity.threshold))
    ]
    texts = [
        *(edited(base, seed, 1 + seed % 4) for seed in range(80)),
        *(
            f"{passage} {generate_text(seed, 2 + seed % 12)}"
            for seed in range(100, 160)
        ),
        *(
            " ".join(generate_text(13, 100).split()[seed : 100 - seed % 7])
            for seed in range(0, 60, 3)
        ),
        *chain,
        *(
            " ".join(unique_words),
            " ".join(at_threshold),
            "X",
            "TWO\twords",
            "",
            generate_text(2, 80),
        ),
    ]
    rows = list(zip(random.Random(1).sample(range(100, 1000), len(texts)), texts))
    result_df = near_dedup.near_duplicate_groups(
        edge_case_documents(large, rows), similarity
    )
    assert_same_rows(result_df, brute_force_dedup(EDGE_CASE_ROWS + rows, similarity))


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    base = generate_text(1, 150)
    texts = [edited(base, seed, 1 + seed % 3) for seed in range(1500)] + [base] * 500
    deduped_df = near_dedup.drop_near_duplicates(documents(spark, enumerate(texts)))
    assert [row.doc_id for row in deduped_df.collect()] == [0] and sum(
        pair_counts
    ) < 3 * 1500


def test_dedup_preserves_columns_and_removes_duplicate_rows(spark):
    input_df = edge_case_documents(spark, [(60, generate_text(1, 80).upper())])
    deduped_df = near_dedup.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), set(EDGE_CASE_ROWS))
    assert near_dedup.drop_near_duplicates(documents(spark, [])).count() == 0


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    edges = [(i, i + 1) for i in range(-50, 150)] + [(999, i) for i in range(500, 700)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    )
    assert dict(result_df.collect()) == reference_components(edges)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = queries.near_duplicates(spark, data_dir).toArrow()
    assert_matches_statement(result, "near_duplicates", data_dir)

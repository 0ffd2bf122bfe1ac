"""Byte-level BPE: encode texts to token ids, and decode ids to bytes.

Pre-tokens in the vocabulary are looked up with a minimal perfect hash. The rest are merged pair by
pair, using a heap over a linked list of their bytes. Both steps run once per distinct pre-token, in
the task that reads the documents, so no shuffle is needed.
"""

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.llm.arrays import (
    BoundedCache,
    sizes_to_offsets,
    to_binary_array,
    flatten_strings,
    to_list_array,
    to_struct_array,
)
from forgemart.llm.batches import map_slices, share
from forgemart.llm.expressions import sanitize_text
from forgemart.llm.perfect_hash import PerfectHash
from forgemart.llm.splitting import pre_tokenize

ID_LISTS = pa.list_(pa.int32())


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` without special tokens, returning ``doc_id`` and ``ids``.

    With ``round_trip``, also return the ``decoded`` bytes of those ids. The output has one row per
    input row, including duplicates and null ids, so empty input gives empty output. Null or empty
    texts produce no ids, and long texts are never truncated. Tied merges are applied leftmost
    first. Other columns are ignored.
    """
    codec = share(documents.sparkSession, Codec(ranks))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return (
            to_struct_array(ids=ids, decoded=codec.value.decode(ids))
            if round_trip
            else to_struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    result = map_slices(sanitize_text(), encode_batch, schema)
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``decoded`` bytes that may not be valid UTF-8.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    codec = share(encoded.sparkSession, Codec(ranks))
    decoded = map_slices(F.col("ids"), lambda ids: codec.value.decode(ids), "binary")
    return encoded.select("doc_id", decoded.alias("decoded"))


def encode_by_pre_token(texts: pa.Array, cached_encode: BoundedCache) -> pa.Array:
    """Encode each distinct pre-token once, then concatenate the ids for each text."""
    tokens = pre_tokenize(texts)
    ids = cached_encode(tokens.distinct).take(tokens.rows)
    return to_list_array(ids.values, ids.offsets.to_numpy()[tokens.bounds])


class Codec:
    """BPE encoder and decoder for a vocabulary in which a token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        keys = pa.array(id_to_token.values(), pa.large_binary())
        self._hash = PerfectHash(keys)
        self._id_in_slot = np.empty(len(keys), np.int32)
        self._id_in_slot[self._hash.slots(keys)] = list(id_to_token)
        self._memo = BoundedCache(self._resolve)

    def encode(self, texts: pa.Array) -> pa.Array:
        return encode_by_pre_token(texts, self._memo)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, token_offsets = flatten_strings(tokens)
        decoded = to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
        if not tokens.null_count:
            return decoded
        unknown_indices = np.flatnonzero(tokens.is_null())
        return pc.if_else(
            np.diff(np.searchsorted(unknown_indices, offsets)) > 0, None, decoded
        )

    def _resolve(self, pre_tokens: pa.Array) -> pa.Array:
        candidate_ids = self._id_in_slot[self._hash.slots(pre_tokens)]
        oov_indices = np.flatnonzero(
            pc.not_equal(self._tokens.take(candidate_ids), pre_tokens)
        )
        oov_pre_tokens = pre_tokens.take(oov_indices).to_numpy(zero_copy_only=False)
        merged = pa.array(
            map(self._merge, oov_pre_tokens), ID_LISTS, size=len(oov_pre_tokens)
        )
        indices = np.arange(len(pre_tokens))
        indices[oov_indices] = len(pre_tokens) + np.arange(len(oov_indices))
        return pa.concat_arrays(
            [to_list_array(candidate_ids, np.arange(len(pre_tokens) + 1)), merged]
        ).take(indices)

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Symbols are indexed by start offset and linked through ``prev_pos`` and ``next_pos``. Heap
        entries invalidated by an earlier merge are skipped, so n bytes take O(n log n) time.
        """
        get_rank, size = self._ranks.get, len(pre_token)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(pre_token[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            mid = next_pos[start]
            if not mid or next_pos[mid] != end:
                continue
            next_pos[start], next_pos[mid], prev_pos[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pre_token[prev_pos[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(pre_token[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(pre_token[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids

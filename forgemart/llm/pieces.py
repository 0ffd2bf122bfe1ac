"""Tokenize documents and split those that exceed the training sequence capacity."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgemart.llm.arrays import (
    CACHE_BYTES,
    BoundedCache,
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
    segment_ids,
    segment_positions,
    to_struct_array,
)
from forgemart.llm.batches import map_slices, share, iter_slices
from forgemart.llm.bpe import ID_LISTS, encode_by_pre_token
from forgemart.llm.expressions import sanitize_text

# Pre-tokenizer settings that produce the same splits as ``splitting.pre_tokenize``.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    memo_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id`` and split into pieces of at most ``capacity`` ids.

    Texts are never truncated. Only documents over capacity are split, and every piece after the
    first is full. Each piece has ``doc_id``, its index ``piece``, its ``start`` and ``length``
    within the document's tokens, and its ``ids`` as little-endian unsigned 32-bit integers. Each
    worker caches up to ``memo_bytes`` of tokenized words, which trades memory for speed and never
    changes the result.

    A null or empty text yields one piece containing only ``eos_token_id``. Every input row is
    processed, including duplicates and rows with a null id. Empty input yields empty output. Other
    columns are ignored.
    """
    encoder = share(documents.sparkSession, _Encoder(tokenizer_path, memo_bytes))
    pieces = map_slices(
        sanitize_text(),
        lambda texts: _cut(encoder.value.encode(texts), capacity, eos_token_id),
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
    )
    return documents.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def _cut(id_lists: pa.Array, capacity: int, eos_token_id: int) -> pa.Array:
    sizes = pc.list_value_length(id_lists).to_numpy().astype(np.int64)
    ids = np.insert(
        id_lists.flatten().to_numpy().astype("<u4"), np.cumsum(sizes), eos_token_id
    )
    offsets = sizes_to_offsets(sizes // capacity + 1)
    piece_idx = segment_positions(offsets)
    first_length = (sizes % capacity + 1)[segment_ids(offsets)]
    length = np.where(piece_idx == 0, first_length, capacity)
    pieces = to_struct_array(
        piece=piece_idx.astype(np.int32),
        start=first_length + piece_idx * capacity - length,
        length=length,
        ids=to_binary_array(ids.view(np.uint8), 4 * sizes_to_offsets(length)).cast(
            pa.binary()
        ),
    )
    return to_list_array(pieces, offsets)


class _Encoder:
    """Encodes texts to token ids using a ``tokenizers`` file, without adding special tokens.

    A plain byte-level tokenizer is only called for pre-tokens missing from the worker's cache.
    Other tokenizers, and texts that contain an added token, use the library's full pipeline.
    """

    def __init__(self, path: str, memo_bytes: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        is_plain_byte_level = (
            BYTE_LEVEL.items() <= (config["pre_tokenizer"] or {}).items()
        )
        self._by_pre_token = is_plain_byte_level and not config["normalizer"]
        self._added = [token["content"] for token in config["added_tokens"]]
        self._memo = BoundedCache(self._encode_pre_tokens, memo_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        use_fallback = np.full(len(texts), not self._by_pre_token)
        if self._added:
            added_token_pattern = "|".join(rf"\Q{token}\E" for token in self._added)
            use_fallback |= np.asarray(
                pc.match_substring_regex(texts, added_token_pattern)
            )
        if not use_fallback.any():
            return encode_by_pre_token(texts, self._memo)
        fallback_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.filter(use_fallback).to_pylist()
        ]
        parts = [
            encode_by_pre_token(texts.filter(~use_fallback), self._memo),
            pa.array(fallback_ids, ID_LISTS),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(use_fallback, kind="stable"))
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        parts = [pa.array([], ID_LISTS)]
        for batch in iter_slices(pre_tokens.cast(pa.string()), max_bytes=4096):
            encoding = self._tokenizer.encode(
                batch.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            parts.append(to_list_array(pa.array(encoding.ids, pa.int32()), offsets))
        return pa.concat_arrays(parts)

"""Vectorized tokenization of text batches into words, pre-tokens or character n-grams."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from forgemart.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    flatten_strings,
    mix64,
    segment_ids,
)

LETTER, NUMBER, SPACE = b"LNS"
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def _classify_characters(characters: str) -> bytes:
    # Use the tokenizers regex engine because its Unicode version differs from Python's.
    class_codes = {r"\p{L}": "L", r"\p{N}": "N", r"\s": "S", "[^LNS]": "O"}
    for pattern, code in class_codes.items():
        characters = normalizers.Replace(Regex(pattern), code).normalize_str(characters)
    return characters.encode()


ASCII_CLASSES = _classify_characters(bytes(range(128)).decode()).ljust(256)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the character class (letter, number, space or other) for each byte of UTF-8 text."""
    classes = np.frombuffer(bytearray(data).translate(ASCII_CLASSES), np.uint8)
    if (non_ascii := np.flatnonzero(data >= 0x80)).size:
        code_points = _code_points(data[non_ascii])
        distinct, inverse = np.unique(code_points, return_inverse=True)
        char_classes = np.frombuffer(
            _classify_characters("".join(map(chr, distinct))), np.uint8
        )
        classes[non_ascii] = np.repeat(
            char_classes[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
    return classes


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


class Tokens(NamedTuple):
    """Dictionary-encoded tokens in text order. Most operations only need the ``distinct`` ones."""

    distinct: pa.Array
    # Each token's index into ``distinct`` and its starting byte offset in the flattened texts.
    rows: np.ndarray
    starts: np.ndarray
    # The tokens of text i are in the range [bounds[i], bounds[i + 1]).
    bounds: np.ndarray


def _tokens(strings: pa.Array, starts: np.ndarray, text_offsets: np.ndarray) -> Tokens:
    encoded = strings.dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), starts, offsets)


def _run_boundaries(values: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of run and text boundaries over all byte offsets, including both ends."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[text_offsets] = True
    return is_boundary


def runs(data: np.ndarray, text_offsets: np.ndarray, mask: np.ndarray) -> Tokens:
    """Extract the maximal runs of bytes where ``mask`` is true as tokens."""
    is_boundary = _run_boundaries(mask, text_offsets)
    starts = np.flatnonzero(is_boundary[:-1] & mask)
    offsets = sizes_to_offsets(np.flatnonzero(is_boundary[1:] & mask) + 1 - starts)
    strings = to_binary_array(data[mask], offsets)
    return _tokens(strings, starts, text_offsets)


def words(texts: pa.Array, with_numbers: bool) -> Tokens:
    """Tokenize texts into runs of Unicode letters, optionally including numbers."""
    data, offsets = flatten_strings(texts)
    classes = byte_classes(data)
    is_letter = classes == LETTER
    return runs(
        data, offsets, is_letter | (classes == NUMBER) if with_numbers else is_letter
    )


def pre_tokenize(texts: pa.Array) -> Tokens:
    r"""Split texts losslessly, following the standard byte-level BPE pre-tokenization pattern:

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
    """
    data, offsets = flatten_strings(texts)
    classes = byte_classes(data)
    is_boundary = _run_boundaries(classes, offsets)

    # Split off the last character of each non-trailing whitespace run. If it is an ASCII space,
    # merge it into the next token.
    is_space_end = (classes == SPACE) & is_boundary[1:]
    is_space_end[offsets[offsets > 0] - 1] = False
    is_boundary[:-1] |= is_space_end & (data < 0x80)
    non_ascii = np.flatnonzero(is_space_end & (data >= 0x80))
    is_boundary[non_ascii - np.where(data[non_ascii - 1] >= 0xC0, 1, 2)] = True
    is_boundary[1:] &= ~(is_space_end & (data == ord(" ")))

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        starts = apostrophes[remaining_bytes >= len(contraction)]
        for i, byte in enumerate(contraction):
            starts = starts[data[starts + i] == byte]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True

    token_offsets = np.flatnonzero(is_boundary)
    return _tokens(to_binary_array(data, token_offsets), token_offsets[:-1], offsets)


def to_lowercase(strings: pa.Array) -> pa.Array:
    return pc.utf8_lower(strings.cast(pa.string()))


def character_ngrams(
    strings: pa.Array, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their source string indices for each n-gram size.

    Strings are lowercased and padded with a space on both sides so that n-grams capture word
    boundaries. Spaces are not emitted as unigrams.
    """
    padded = pc.binary_join_element_wise("", to_lowercase(strings), "", " ")
    code_points = _code_points(flatten_strings(padded)[0])
    string_ids = segment_ids(sizes_to_offsets(pc.utf8_length(padded).to_numpy()))
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, max(sizes) + 1):
        hashes = mix64(hashes[:-1] ^ code_points[size - 1 :])
        if size in sizes:
            source_ids = string_ids[: len(hashes)]
            is_valid = (
                source_ids == string_ids[size - 1 :]
                if size > 1
                else code_points != ord(" ")
            )
            yield hashes[is_valid], source_ids[is_valid]

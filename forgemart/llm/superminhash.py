"""Compute shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH band keys for texts."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgemart.llm.arrays import (
    sizes_to_offsets,
    flatten_strings,
    hash_strings,
    to_list_array,
    mix64,
    segment_ids,
    reduce_segments,
    to_struct_array,
)
from forgemart.llm.splitting import runs

SKETCH_FIELDS = (
    "n_shingles bigint, digest struct<low: bigint, high: bigint>, bands array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    signature_size: int = 192
    # Acceptable false negative rate: the probability that a pair at the threshold shares no band.
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 < self.signature_size
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and sizes at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot drop pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def band_size(self) -> int:
        """The largest band size that satisfies ``miss_chance``, minimizing false positives."""
        size = self.signature_size
        return max(
            (
                rows
                for rows in range(1, size + 1)
                if (1 - self.threshold**rows) ** (size // rows) <= self.miss_chance
            ),
            default=1,
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set as a list of 64-bit hashes."""
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest and LSH band keys."""
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        low, high = (
            reduce_segments(np.add, part, offsets).view(np.int64)
            for part in (hashes, mix64(hashes))
        )
        n_bands = self.signature_size // self.band_size
        signatures = compute_signatures(hashes, offsets, self.signature_size)[
            :, : n_bands * self.band_size
        ]
        salted = mix64(
            signatures ^ mix64(np.arange(signatures.shape[1], dtype=np.uint64))
        )
        band_keys = salted.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=to_struct_array(low=low, high=high),
            bands=to_list_array(band_keys, n_bands * np.arange(len(texts) + 1)),
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    data, text_offsets = flatten_strings(pc.ascii_lower(texts))
    tokens = runs(data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    n_words = np.diff(tokens.bounds)
    # Zero-pad the end of each text so that short texts still fill one shingle.
    pad_positions = np.repeat(tokens.bounds[1:], shingle_size - 1)
    padded = np.insert(hash_strings(tokens.distinct)[tokens.rows], pad_positions, 0)
    hashes = mix64(padded)
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1] ^ padded[shift:])

    n_shingles = np.where(
        n_words < shingle_size, np.sign(n_words), n_words - shingle_size + 1
    )
    n_unused = n_words + shingle_size - 1 - n_shingles
    is_valid = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([n_shingles, n_unused]).ravel(),
    )
    hashes = hashes[is_valid[: len(hashes)]]
    offsets = sizes_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` values for each set of 64-bit ``hashes``.

    Each element seeds a random permutation of the slots. Its value for the slot at rank j is j
    plus a random fraction, and each slot keeps the minimum over all elements. Using a permutation
    spreads the minima across elements more evenly than independent hashes, which reduces the
    variance of the similarity estimate. Permutations are generated one rank at a time, and a set
    terminates early once all its slots are filled, since later ranks cannot produce lower values.
    """
    empty_slot = np.iinfo(np.uint64).max
    signatures = np.full((len(offsets) - 1, size), empty_slot, np.uint64)
    set_ids = segment_ids(offsets).astype(np.int64)
    permutations = None
    perm_offsets = None
    for rank in range(size):
        hashes = mix64(hashes)
        swap_indices = rank + ((hashes & 0xFFFFFF) * (size - rank) >> 24).view(np.int64)
        slots = swap_indices if rank == 0 else permutations[perm_offsets + swap_indices]
        np.minimum.at(
            signatures.ravel(), set_ids * size + slots, rank << 40 | hashes >> 24
        )

        active_sets = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        has_empty_slots = np.zeros(len(signatures), bool)
        has_empty_slots[active_sets] = signatures[active_sets].max(axis=1) == empty_slot
        is_active = has_empty_slots[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        swap_indices = swap_indices[is_active]
        if not hashes.size:
            break
        if rank == 0:
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(hashes)
            )
            perm_offsets = size * np.arange(len(hashes))
        else:
            perm_offsets = perm_offsets[is_active]
        permutations[perm_offsets + swap_indices] = permutations[perm_offsets + rank]
    return signatures

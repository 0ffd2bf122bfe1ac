"""A minimal perfect hash of byte strings (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

import numpy as np
import pyarrow as pa

from forgemart.llm.arrays import sizes_to_offsets, hash_strings, mix64

BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct keys one-to-one onto slots 0 to n - 1, using a few bits per key.

    Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are
    rehashed into the next, smaller level. A key's slot is its rank: the number of set bits before
    its own. Unknown strings also map to a slot, so callers must check the key stored there.
    """

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if not 0 < len(np.unique(hashes)) == len(hashes):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        levels = []
        while hashes.size:
            size = 64 * (BITS_PER_KEY * len(hashes) // 64 + 1)
            positions = (hashes % size).astype(np.int64)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(is_unique)
            hashes = mix64(hashes[~is_unique[positions]])
        self._sizes = [len(level) for level in levels]
        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self._bits_before = sizes_to_offsets(np.bitwise_count(self._words))

    def slots(self, strings: pa.Array) -> np.ndarray:
        slots = np.zeros(len(strings), np.int64)
        hashes = hash_strings(strings)
        pending = np.arange(len(strings))
        level_offset = 0
        for size in self._sizes:
            word_idx, bit_idx = np.divmod(level_offset + hashes % size, 64)
            prefix_bits = self._words[word_idx] << (63 - bit_idx)
            hit = prefix_bits >> 63 == 1
            rank = self._bits_before[word_idx[hit]] + np.bitwise_count(prefix_bits[hit])
            slots[pending[hit]] = rank - 1
            hashes = mix64(hashes[~hit])
            pending = pending[~hit]
            level_offset = level_offset + size
        return slots

"""Helpers for vectorized processing of Arrow string arrays as flat NumPy byte buffers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

CACHE_BYTES = 48 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``. Empty segments reduce to zero."""
    is_nonempty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *reduced.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``flatten_strings``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string from the sum of its (position, byte) hashes."""
    data, offsets = flatten_strings(strings)
    return mix64(
        reduce_segments(
            np.add,
            mix64(segment_positions(offsets).view(np.uint64) << 8 | data),
            offsets,
        )
    )


class BoundedCache:
    """Memoizes an expensive vectorized string function within a budget of ``max_bytes``.

    When full, the cache evicts its newer half, since frequent strings tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = self._values = None

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        """Return the value for each of ``distinct_keys``, computing only the cache misses."""
        if self._keys is None:
            self._keys, self._values = distinct_keys, self._compute(distinct_keys)
            return self._values
        input_indices = (
            pc.index_in(self._keys, value_set=distinct_keys).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        value_indices = np.full(len(distinct_keys), -1)
        value_indices[input_indices[hit_indices]] = hit_indices
        missing_keys = distinct_keys.filter(value_indices < 0)
        value_indices[value_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        values = pa.concat_arrays([self._values, self._compute(missing_keys)])
        keys = pa.concat_arrays([self._keys, missing_keys])
        n_retained = (
            len(keys) // 2
            if keys.nbytes + values.nbytes > self._max_bytes
            else len(keys)
        )
        self._keys, self._values = keys[:n_retained], values[:n_retained]
        return values.take(value_indices)

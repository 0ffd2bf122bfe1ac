"""Apply NumPy and Arrow functions to a Spark column in slices of a few megabytes."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import forgemart.llm
from forgemart.llm.arrays import sizes_to_offsets

# Serialize the package's code with each task, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(forgemart.llm)

# Peak memory is a few dozen times the slice size, or the size of a single value if that is larger.
SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or integer-list array, without splitting any value."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield values[start:end]
        start = end


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF. It must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, max_bytes):
                yield func(values)
                # Workers are reused across tasks, and both allocators would retain freed memory.
                pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    # Mark as nondeterministic, or Spark may evaluate the UDF for a filter and again for the output.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


class _PickleByValue:
    """Serializes a value along with its class definitions, and unpickles as that value."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))

"""Limit off-heap memory usage while reading texts and fitting models."""

import pyarrow as pa
from pyspark.sql import SparkSession

from forgemart.llm.batches import SLICE_BYTES

SMALL_BUFFER_CONFIG = {
    # A task holds two off-heap copies of each batch and a third in its Python worker. The last row
    # of a batch overshoots the limit, so leave headroom for it within a single slice.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 8),
    # On a mounted file system, each vectored I/O thread retains a native buffer the size of the
    # largest column chunk it has read.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def use_small_buffers(spark: SparkSession) -> None:
    """Apply any ``SMALL_BUFFER_CONFIG`` settings not already set. They persist for the session.

    These settings do not affect results, and a text larger than a batch is still read in full.
    """
    configured_keys = {key.removeprefix("spark.hadoop.") for key in spark.conf.getAll}
    for key in SMALL_BUFFER_CONFIG.keys() - configured_keys:
        spark.conf.set(key, SMALL_BUFFER_CONFIG[key])


def release_freed_memory() -> None:
    """Release freed memory retained by this process's Arrow and NumPy allocators to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

"""Shared micro-batch helpers for the streaming jobs.

Streams store their state in warehouse tables and set no watermark, because late records must never
be dropped. Spark may replay the last micro-batch after a restart, so every step must be
idempotent: merges are inherently so, and counter tables record the last batch ID they applied.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.operators.joins import KeyFilter
from forgemart.runtime import scratch_scope, union_all
from forgemart.sources.tables import Table
from forgemart.sources.warehouse import Warehouse


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Run ``handler`` on each micro-batch since stream ``name`` last checkpointed, then stop."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, batch_id)

    (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", warehouse.progress_folder(name))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def update_counters(counters: Table, deltas: DataFrame, batch_id: int) -> None:
    """Apply a micro-batch's deltas to the affected counters exactly once.

    Call this before updating the table that ``deltas`` were computed against. A replayed batch
    is then either skipped as already applied or recomputes the same deltas.
    """
    versions = counters.versions()
    if versions and versions[-1].delivery == batch_id:
        return
    key_cols = counters.spec.key
    candidates = KeyFilter(deltas, key_cols).candidates(counters.read())
    sums = (F.sum(name).alias(name) for name in _measure_columns(counters))
    combined = union_all([candidates, deltas.withColumn("touched", F.lit(True))])
    totals = combined.groupBy(*key_cols).agg(
        *sums, F.bool_or("touched").alias("touched")
    )
    counters.patch(totals.filter("touched"), batch_id)


def read_counters(counters: Table) -> DataFrame:
    """Read the counters, excluding rows where every measure is zero."""
    return counters.read().filter(
        " OR ".join(f"{name} <> 0" for name in _measure_columns(counters))
    )


def _measure_columns(counters: Table) -> list[str]:
    return [name for name in counters.spec.columns if name not in counters.spec.key]


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Convert ``compute_changes`` output to after-images (``sign`` 1) and before-images (-1).

    Both have the columns captured in the ``before`` struct.
    """
    before_df = changes.filter(F.isnotnull("before")).select("before.*")
    after_df = changes.select(*before_df.columns)
    return after_df.withColumn("sign", F.lit(1)).union(
        before_df.withColumn("sign", F.lit(-1))
    )

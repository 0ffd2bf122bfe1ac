"""Incremental load job driven by a stream of completed fetch runs."""

from pyspark.sql import DataFrame

from forgemart.ingest.reading import Reading
from forgemart.plans.load import LOAD_FAULTS, LOAD_RUNS, TRACED_TABLES, merge_steps
from forgemart.plans.prepare import prepare_raw_tables
from forgemart.runtime import run_in_parallel, spool
from forgemart.schemas import FETCH_RUNS
from forgemart.sources.datasets import stream_dataset
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse
from forgemart.streaming.deliveries import process_available_batches


def load_new_runs(
    landing: Landing, warehouse: Warehouse, files_per_delivery: int | None = None
) -> DataFrame:
    """Merge the runs received since the last checkpoint and return the load status of all runs.

    Each stored row tracks the submissions it came from, so a late or duplicate run is ordered by
    its ``batch_id`` column and never reverts newer data.
    """
    prepare_raw_tables(warehouse)

    def merge_runs(batch_df: DataFrame, _: int) -> None:
        runs = spool(batch_df.distinct())
        run_data = Reading.stored(landing, runs).validated()
        report_steps = [
            lambda: warehouse.table(LOAD_RUNS).patch(run_data.summary()),
            lambda: warehouse.table(LOAD_FAULTS).patch(run_data.faults()),
        ]
        run_in_parallel(
            warehouse.spark,
            merge_steps(warehouse, TRACED_TABLES, run_data) + report_steps,
        )

    run_stream = stream_dataset(
        landing.spark,
        landing.folder,
        FETCH_RUNS,
        landing.file_format,
        files_per_delivery,
    )
    process_available_batches(run_stream, warehouse, "fetch_runs", merge_runs)
    return warehouse.read(LOAD_RUNS)

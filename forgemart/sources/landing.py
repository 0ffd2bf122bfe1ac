"""The landing area, where fetch runs store raw API responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.runtime import union_all
from forgemart.schemas import (
    FETCH_RUNS,
    MAX_ISSUE_PAGES,
    PAGE_DDL,
    PAGE_TABLES,
    TableSpec,
)
from forgemart.sources.datasets import dataset_path, read_dataset

MAX_BROADCAST_RUNS = 1_000_000


@dataclass(frozen=True)
class Landing:
    """A directory with the three page tables and ``fetch_runs``, as Parquet or JSON Lines."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return read_dataset(self.spark, self.folder, spec, self.file_format)

    def runs(self) -> DataFrame:
        """Read the completed fetch runs. Pages from incomplete runs are never loaded."""
        return self.read(FETCH_RUNS)

    def pages(self) -> list[DataFrame]:
        """Read all search, commit and issue pages."""
        return [self.read(spec) for spec in PAGE_TABLES]

    def pages_of(self, runs: DataFrame) -> list[DataFrame]:
        """Read the search, commit and issue pages for ``runs``, up to each run's page limits.

        Range filters on batch ID and page number enable partition and row group pruning.
        """
        # Pagination stops at an empty search page, so a run needs at most num_repos search pages.
        limits = [F.col("num_repos"), F.col("max_commit_pages"), F.lit(MAX_ISSUE_PAGES)]
        stats = runs.agg(
            F.count("*"), F.min("batch_id"), F.max("batch_id"), *map(F.max, limits)
        )
        num_runs, min_id, max_id, *max_pages = stats.head()
        runs = runs.selectExpr("batch_id AS run", "num_repos", "max_commit_pages")
        if num_runs <= MAX_BROADCAST_RUNS:
            runs = F.broadcast(runs)
        batch_id, page = F.col("batch_id"), F.col("page")
        return [
            pages.filter(
                batch_id.between(min_id, max_id) & page.between(1, max_page)
            ).join(runs, (batch_id == F.col("run")) & (page <= limit), "left_semi")
            for pages, limit, max_page in zip(self.pages(), limits, max_pages)
        ]

    def add(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a landing table."""
        writer = df.select(*spec.columns).write.format(self.file_format).mode("append")
        writer = writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        writer.save(dataset_path(self.folder, spec.name, self.file_format))

    def inventory(self) -> DataFrame:
        """Count landed rows, distinct pages, failed pages and body characters per table and run."""
        landed = union_all(
            self.read(TableSpec(spec.name, PAGE_DDL)).withColumn(
                "table_name", F.lit(spec.name)
            )
            for spec in PAGE_TABLES
        )
        # Rows for the same page are duplicates, so group by body length to avoid shuffling bodies.
        pages = landed.groupBy(
            "table_name",
            "batch_id",
            "owner",
            "repo",
            "page",
            F.length("body").alias("chars"),
        ).agg(F.count("*").alias("copies"))
        return pages.groupBy("table_name", "batch_id").agg(
            F.sum("copies").alias("landed"),
            F.count("*").alias("pages"),
            F.count_if(F.isnull("chars")).alias("failed_pages"),
            F.coalesce(F.sum("chars"), F.lit(0)).alias("body_chars"),
        )

"""Queries that read and flatten the tables of an input directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgemart.models.catalog import derive_models
from forgemart.runtime import run_in_parallel, scratch_folder, union_all
from forgemart.schemas import (
    COMMIT_PAGES,
    ISSUE_PAGES,
    MARTS,
    PAGE_TABLES,
    RAW_ISSUES,
    REPO_PAGES,
)
from forgemart.sources import pages
from forgemart.sources.datasets import read_dataset
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse


def scan_table(
    spark: SparkSession, data_dir: str, name: str = RAW_ISSUES.name
) -> DataFrame:
    """Read a raw table or model by name. Marts are computed unless already published."""
    for spec in MARTS:
        if (
            spec.name == name
            and (mart := Warehouse(spark, data_dir).published(spec)).exists()
        ):
            return mart.read()
    raw_tables = Warehouse.temporary(spark, data_dir).read_raw_tables()
    return raw_tables[name] if name in raw_tables else derive_models(raw_tables)[name]


def scan_repo_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid repositories from landed search pages, with their page positions."""
    entries = pages.repo_entries(read_dataset(spark, data_dir, REPO_PAGES))
    return pages.select_valid_records(entries).distinct()


def scan_commit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid commits from landed pages, with their page positions."""
    entries = pages.commit_entries(read_dataset(spark, data_dir, COMMIT_PAGES))
    return pages.select_valid_records(entries).distinct()


def scan_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid issues and pull requests from landed pages, with their page positions."""
    entries = pages.issue_entries(read_dataset(spark, data_dir, ISSUE_PAGES))
    return pages.select_valid_records(entries).drop("is_pull_request").distinct()


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed page body or element that would abort a load, with position and reason."""
    return union_all(
        pages.select_faults(parse(read_dataset(spark, data_dir, spec)), spec.name)
        for spec, parse in (
            (REPO_PAGES, pages.repo_entries),
            (COMMIT_PAGES, pages.commit_entries),
            (ISSUE_PAGES, pages.issue_entries),
        )
    ).distinct()


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a landing zone as JSON Lines and return the file inventory per run."""
    landing = Landing(spark, scratch_folder(spark), "json")
    run_in_parallel(
        spark,
        (
            partial(landing.add, spec, read_dataset(spark, data_dir, spec))
            for spec in PAGE_TABLES
        ),
    )
    return landing.inventory()

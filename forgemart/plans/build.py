"""Transform jobs that publish the staging views and the star schema, with or without data tests."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemart.models import staging
from forgemart.models.catalog import FACTS, LAYERS, MODELS, Model
from forgemart.models.marts import find_duplicate_names
from forgemart.operators.checks import Check, count_checks
from forgemart.operators.joins import lookup
from forgemart.quality.suite import CHECKS, format_report
from forgemart.runtime import run_in_parallel, spool, create_summary_df, union_all
from forgemart.schemas import ISSUE_STATES, MARTS
from forgemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Marks the marts that were built with quarantined rows excluded.
SCREENED_MARKER = "_SCREENED"

# Maps a model name to a function that overrides how it is derived from its upstream tables.
ModelBuilders = Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]]


@dataclass(frozen=True)
class ModelResult:
    """A model's build result: ``pass``, ``fail`` or ``skipped``. Skipped models have no counts."""

    model: str
    status: str
    row_count: int | None = None
    failures: int | None = None


@dataclass(frozen=True)
class JobResult:
    """A job's report and ``failed`` flag. The report is complete even if a data test failed."""

    report: DataFrame
    failed: bool


def build(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame] | None = None,
    checks: Sequence[Check] = CHECKS,
    recipes: ModelBuilders | None = None,
    mark: str | None = None,
    count_untested: bool = True,
) -> JobResult:
    """Build and test the models layer by layer, from ``raw`` or the warehouse's own raw tables.

    Marts follow write-audit-publish: each is staged, read back and tested, then published only if
    it passes. If a mart fails or is skipped after an upstream failure, readers keep seeing its
    previous version. If ``count_untested`` is false, models with no checks pass without a row count.
    """
    tables = dict(raw or warehouse.read_raw_tables())
    results: dict[str, ModelResult] = {}
    valid_tables = set(tables)
    tested_tables = {check.table for check in checks}
    for layer in LAYERS:
        ready = [model for model in layer if valid_tables.issuperset(model.depends_on)]
        staged = _stage_layer(warehouse, ready, tables, recipes or {})
        to_test = [
            model for model in ready if count_untested or model.name in tested_tables
        ]
        results |= {model.name: ModelResult(model.name, "pass") for model in ready}
        results |= _test_layer(to_test, tables, checks)
        for model in ready:
            if results[model.name].status == "pass":
                valid_tables.add(model.name)
            if model.name in valid_tables or not model.table:
                _publish(warehouse, model, tables, staged.get(model.name), mark)
            else:
                warehouse.published(model.table).discard(staged[model.name])

    ordered_results = [
        results.get(model.name, ModelResult(model.name, "skipped")) for model in MODELS
    ]
    return _job_result(warehouse.spark, ordered_results)


def build_without_tests(warehouse: Warehouse) -> None:
    """Build and publish all models without running data tests."""
    tables = warehouse.read_raw_tables()
    for layer in LAYERS:
        staged = _stage_layer(warehouse, layer, tables, {})
        for model in layer:
            _publish(warehouse, model, tables, staged.get(model.name))


def build_with_quarantine(warehouse: Warehouse) -> JobResult:
    """Quarantine the commits and issues that would fail a test, and build from the valid rows.

    Invalid rows are written to ``quarantine_commits`` and ``quarantine_issues`` with a reason. They
    remain in the raw tables, so they reappear in the marts once the cause is fixed.
    """
    valid_tables, invalid_tables = split_invalid_rows(warehouse.read_raw_tables())

    def publish_quarantine(entity):
        return warehouse.publish(f"quarantine_{entity}", invalid_tables[entity]).count()

    counts = run_in_parallel(
        warehouse.spark,
        (partial(publish_quarantine, entity) for entity in invalid_tables),
    )
    quarantined_count = F.lit(0)
    for entity, count in zip(invalid_tables, counts):
        is_entity_model = F.col("model").isin(f"stg_{entity}", f"fact_{entity}")
        quarantined_count = F.when(is_entity_model, count).otherwise(quarantined_count)
    result = build(warehouse, valid_tables, mark=SCREENED_MARKER)
    report = result.report.withColumn("quarantined", quarantined_count.cast("bigint"))
    return JobResult(report, result.failed)


def split_invalid_rows(
    raw: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split the raw tables into valid rows and rows that would fail a test, with a ``reason``."""
    duplicate_names = spool(find_duplicate_names(staging.stg_repos(raw["raw_repos"])))
    ambiguous_reason = F.when(F.isnotnull("matches"), "shared_repo_name")
    reasons = {
        "commits": ambiguous_reason,
        "issues": ambiguous_reason.when(
            ~F.col("state").isin(*ISSUE_STATES), "unaccepted_state"
        ),
    }
    valid_tables, invalid_tables = dict(raw), {}
    for entity, reason in reasons.items():
        joined = lookup(raw[f"raw_{entity}"], duplicate_names, "repo_name")
        flagged = joined.withColumn("reason", reason).drop("matches")
        valid_tables[f"raw_{entity}"] = flagged.filter("reason IS NULL").drop("reason")
        invalid_tables[entity] = flagged.filter("reason IS NOT NULL")
    return valid_tables, invalid_tables


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the raw tables, staging models and published marts as temporary views.

    Marts are read from storage, and are empty if never published. If they were built with
    quarantine enabled, the staging models also exclude invalid rows.
    """
    tables = warehouse.read_raw_tables()
    uses_quarantine = all(
        warehouse.published(model.table).has_mark(SCREENED_MARKER) for model in FACTS
    )
    raw = split_invalid_rows(tables)[0] if uses_quarantine else tables
    for model in MODELS:
        tables[model.name] = (
            warehouse.read(model.table) if model.table else model.derive(raw)
        )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def check_published(warehouse: Warehouse) -> JobResult:
    """Run all data tests against the stored warehouse, without building or modifying anything.

    This detects marts that are corrupt or inconsistent with each other. A mart that was never
    published is tested as an empty table and also fails the job.
    """
    tables = register_views(warehouse)
    check_results = spool(
        count_checks(tables, [*_row_count_checks(MODELS, tables), *CHECKS])
    )
    row_counts = check_results.filter("kind = 'row_count'").selectExpr(
        "table AS model", "found AS row_count"
    )
    report = format_report(check_results.filter("kind <> 'row_count'")).join(
        row_counts, "model"
    )
    failed = {
        row.table
        for row in check_results.filter("kind <> 'row_count' AND found > 0").collect()
    }
    failed |= {spec.name for spec in MARTS if not warehouse.published(spec).exists()}
    if failed:
        log.error("the stored warehouse fails in %s", ", ".join(sorted(failed)))
    columns = ["model", "column_name", "check_name", "row_count", "failures", "status"]
    return JobResult(report.select(*columns), bool(failed))


def describe_published(spark: SparkSession) -> DataFrame:
    """Count the rows and distinct keys of each registered model, and null foreign keys in facts."""

    def describe(model):
        df = spark.table(model.name)
        metrics = [
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("key_count"),
        ]
        if model.refers_to:
            metrics.append(F.count_if(F.isnull("repo_id")).alias("no_repo"))
            metrics.append(F.count_if(F.isnull("date_key")).alias("no_date"))
        materialization = F.lit("table" if model.table else "view").alias(
            "materialization"
        )
        return df.select(F.lit(model.name).alias("model"), materialization, *metrics)

    return union_all(map(describe, MODELS))


def _stage_layer(
    warehouse: Warehouse,
    models: Sequence[Model],
    tables: dict[str, DataFrame],
    recipes: ModelBuilders,
) -> dict[str, str]:
    """Add the models to ``tables``. Marts are staged in parallel and read back from storage."""
    tables |= {
        model.name: recipes.get(model.name, model.derive)(tables) for model in models
    }
    marts = {
        model.name: warehouse.published(model.table) for model in models if model.table
    }
    writes = [partial(table.stage, tables[name]) for name, table in marts.items()]
    staged = dict(zip(marts, run_in_parallel(warehouse.spark, writes)))
    tables |= {name: marts[name].read(version) for name, version in staged.items()}
    return staged


def _row_count_checks(
    models: Sequence[Model], tables: Mapping[str, DataFrame]
) -> list[Check]:
    return [
        Check(model.name, tables[model.name].columns[0], "row_count")
        for model in models
    ]


def _test_layer(
    models: Sequence[Model], tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[str, ModelResult]:
    names = [model.name for model in models]
    if not names:
        return {}
    checks = _row_count_checks(models, tables) + [
        check for check in checks if check.table in names
    ]
    row_counts, failures = {}, dict.fromkeys(names, 0)
    for name, column, kind, count in count_checks(tables, checks).collect():
        if kind == "row_count":
            row_counts[name] = count
        elif count:
            failures[name] += count
            log.warning("%s.%s fails the test %s %d times", name, column, kind, count)
    return {
        name: ModelResult(
            name, "fail" if failures[name] else "pass", row_counts[name], failures[name]
        )
        for name in names
    }


def _publish(
    warehouse: Warehouse,
    model: Model,
    tables: dict[str, DataFrame],
    staged_version: str | None,
    mark: str | None = None,
) -> None:
    if staged_version:
        tables[model.name] = warehouse.published(model.table).publish(
            staged_version, mark
        )
    tables[model.name].createOrReplaceTempView(model.name)


def _job_result(spark: SparkSession, results: Sequence[ModelResult]) -> JobResult:
    failed = [result.model for result in results if result.status == "fail"]
    if failed:
        log.error("the build has failed in %s", ", ".join(failed))
    schema = "model string, status string, row_count bigint, failures bigint"
    return JobResult(
        create_summary_df(spark, list(map(asdict, results)), schema), bool(failed)
    )

"""Command-line interface, run with ``python -m forgemart <command>`` or ``spark-submit``.

Each command prints its report and exits with status 1 if a data test failed, otherwise 0.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgemart.catalog import named_queries
from forgemart.feeds import COMMITS, FEEDS, ISSUES, REPOS, Feed
from forgemart.functions.dates import timestamp_literal
from forgemart.plans import (
    attribution,
    build,
    daily,
    incremental,
    load,
    prepare,
    snapshots,
)
from forgemart.plans.build import JobResult
from forgemart.plans.dashboard import refresh_dashboard
from forgemart.quality.freshness import Freshness, table_freshness
from forgemart.runtime import create_summary_df
from forgemart.schemas import LEGACY_COMMITS, TableSpec
from forgemart.session import build_session
from forgemart.sources.datasets import FORMATS, read_dataset, stream_dataset
from forgemart.sources.landing import Landing
from forgemart.sources.warehouse import Warehouse
from forgemart.streaming import records
from forgemart.streaming.runs import load_new_runs

RECORD_STREAMS = {
    "trending": (records.keep_trending, REPOS),
    "commit-facts": (records.keep_commit_facts, COMMITS),
    "commit-velocity": (records.keep_commit_velocity, COMMITS),
    "issue-closure": (records.keep_issue_closure, ISSUES),
    "issue-changes": (records.keep_issue_changes, ISSUES),
}


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--origin": {"help": "a folder or another warehouse with raw tables to start from"},
    "--landing": {"required": True, "help": "the folder with the pages and fetch_runs"},
    "--input": {"required": True, "help": "the folder with the input tables"},
    "--format": {
        "choices": list(FORMATS),
        "default": "parquet",
        "help": "of the input files",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the clock; by default the current time",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "in place of the records' own",
    },
    "--first-day": {"type": date.fromisoformat, "default": date.min},
    "--last-day": {"type": date.fromisoformat, "default": date.max},
    "--warn-after": {
        "type": hours,
        "default": Freshness.warn_after,
        "metavar": "HOURS",
    },
    "--error-after": {
        "type": hours,
        "default": Freshness.error_after,
        "metavar": "HOURS",
    },
    "--load-only": {"action": "store_true", "help": "stop after the load"},
    "--new-only": {"action": "store_true", "help": "load as the load-new command does"},
    "--language": {
        "default": "python",
        "help": "load the runs that searched for this one",
    },
    "--num-repos": {
        "type": int,
        "default": 50,
        "help": "repositories to track per run",
    },
    "--max-commit-pages": {"type": int, "default": 1, "help": "per repository"},
    "--quarantine": {
        "action": "store_true",
        "help": "set aside rows that would fail a test",
    },
    "--files-per-delivery": {
        "type": int,
        "help": "split a backlog into smaller deliveries",
    },
    "stream": {"choices": [*RECORD_STREAMS, "monitor"]},
    "statement": {"help": "a Spark SQL statement"},
    "name": {
        "choices": list(named_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
}
WAREHOUSE = ("--warehouse", "--origin")
LANDING = ("--landing", "--format")
INPUT = ("--input", "--format")
FRESHNESS = ("--now", "--warn-after", "--error-after")

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


class Arguments(argparse.Namespace):
    """Parsed CLI options, with helpers that build job inputs from them."""

    spark: SparkSession

    def clock(self) -> datetime:
        return self.now or datetime.now(UTC)

    def open_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse, self.origin)

    def open_landing(self) -> Landing:
        return Landing(self.spark, self.landing, self.format)

    def freshness(self) -> Freshness:
        return Freshness(self.clock(), self.warn_after, self.error_after)

    def build_job(self) -> Callable[[Warehouse], JobResult]:
        return build.build_with_quarantine if self.quarantine else build.build

    def read(self, spec: TableSpec) -> DataFrame:
        return read_dataset(self.spark, self.input, spec, self.format)

    def read_records(self) -> dict[Feed, DataFrame]:
        return {feed: self.read(feed.records) for feed in FEEDS}

    def read_stream(self, spec: TableSpec) -> DataFrame:
        return stream_dataset(
            self.spark, self.input, spec, self.format, self.files_per_delivery
        )


def command(name: str, *options: str) -> Callable:
    def register(handler):
        COMMANDS[name] = handler, options
        return handler

    return register


@command(
    "run", *LANDING, *WAREHOUSE, *FRESHNESS, "--load-only", "--new-only", "--quarantine"
)
def _run(args: Arguments) -> JobResult:
    """Load landed pages, build and test the star schema, and check freshness."""
    return daily.load_and_build(
        args.open_landing(),
        args.open_warehouse(),
        args.freshness(),
        transform=not args.load_only,
        load_job=load_new_runs if args.new_only else load.load,
        build_job=args.build_job(),
    )


@command("prepare", *WAREHOUSE, "--now")
def _prepare(args: Arguments) -> DataFrame:
    """Create missing raw tables and add missing columns."""
    prepare.prepare_raw_tables(args.open_warehouse(), args.clock())
    return prepare.describe_raw_tables(args.open_warehouse())


@command("load", *LANDING, *WAREHOUSE)
def _load(args: Arguments) -> DataFrame:
    """Merge all finished fetch runs into the raw tables."""
    return load.load(args.open_landing(), args.open_warehouse())


@command(
    "load-stepwise",
    *LANDING,
    *WAREHOUSE,
    "--language",
    "--num-repos",
    "--max-commit-pages",
)
def _load_until_error(args: Arguments) -> DataFrame:
    """Merge the runs for one language, loading each up to its first validation error."""
    limits = args.language, args.num_repos, args.max_commit_pages
    return load.load_stepwise(args.open_landing(), args.open_warehouse(), *limits)


@command("load-new", *LANDING, *WAREHOUSE, "--files-per-delivery")
def _load_incremental(args: Arguments) -> DataFrame:
    """Incrementally merge new fetch runs and report the status of all runs."""
    runs = load_new_runs(
        args.open_landing(), args.open_warehouse(), args.files_per_delivery
    )
    return runs.orderBy("batch_id", ascending=False)


@command("merge", *INPUT, *WAREHOUSE, "--load-time")
def _merge(args: Arguments) -> JobResult:
    """Merge flat records into the raw tables, then build and test."""
    return daily.merge_and_build(
        args.open_warehouse(), args.read_records(), args.load_time
    )


@command("attribute", *LANDING, *WAREHOUSE)
def _attribute(args: Arguments) -> JobResult:
    """Load pages and build facts, resolving ambiguous names to each record's source repository."""
    return attribution.load_and_attribute(args.open_landing(), args.open_warehouse())


@command("snapshot", *INPUT, *WAREHOUSE, "--first-day", "--last-day")
def _snapshot(args: Arguments) -> DataFrame:
    """Snapshot every repository's metrics for each load date in the flat records."""
    date_range = args.first_day, args.last_day
    return snapshots.snapshot_repos(
        args.open_warehouse(), args.read_records(), *date_range
    )


@command("build", *WAREHOUSE, "--quarantine")
def _build(args: Arguments) -> JobResult:
    """Build the models and publish those that pass their tests."""
    return args.build_job()(args.open_warehouse())


@command("rebuild", *WAREHOUSE)
def _rebuild(args: Arguments) -> DataFrame:
    """Build and publish the models without tests."""
    build.build_without_tests(args.open_warehouse())
    return build.describe_published(args.spark)


@command("test", *WAREHOUSE)
def _test(args: Arguments) -> JobResult:
    """Run all data tests on the staging views and the published marts (read-only)."""
    return build.check_published(args.open_warehouse())


@command("expired", *WAREHOUSE)
def _list_expired(args: Arguments) -> DataFrame:
    """List the directories of expired and orphaned table versions that can be deleted."""
    folders = [
        {"folder": folder} for folder in args.open_warehouse().expired_versions()
    ]
    return create_summary_df(args.spark, folders, "folder string")


@command("freshness", *WAREHOUSE, *FRESHNESS)
def _freshness(args: Arguments) -> DataFrame:
    """Check each raw table against the freshness thresholds."""
    return table_freshness(args.open_warehouse().read_raw_tables(), args.freshness())


@command("dashboard", *WAREHOUSE)
def _dashboard(args: Arguments) -> DataFrame:
    """Run the dashboard queries on the published marts and store the results."""
    return refresh_dashboard(args.open_warehouse())


@command("update-issue-facts", *INPUT, *WAREHOUSE)
def _update_issue_facts(args: Arguments) -> DataFrame:
    """Apply issue records to the stored issue facts."""
    return incremental.update_issue_facts(
        args.open_warehouse(), args.read(ISSUES.records)
    )


@command("backfill", *INPUT, *WAREHOUSE, "--now")
def _backfill(args: Arguments) -> DataFrame:
    """Backfill commits from a legacy warehouse and update the daily counts."""
    commits = args.read(LEGACY_COMMITS).withColumn(
        "fetched_at", timestamp_literal(args.clock())
    )
    return incremental.backfill_commits(args.open_warehouse(), commits)


@command("stream", "stream", *INPUT, *WAREHOUSE, "--files-per-delivery")
def _stream(args: Arguments) -> DataFrame:
    """Run a streaming job on the records that have arrived since its last run."""
    if args.stream in RECORD_STREAMS:
        stream_job, feed = RECORD_STREAMS[args.stream]
        return stream_job(args.read_stream(feed.records), args.open_warehouse())
    streams = {feed: args.read_stream(feed.records) for feed in FEEDS}
    return records.monitor_loads(streams, args.open_warehouse())


@command("sql", "statement", *WAREHOUSE)
def _sql(args: Arguments) -> DataFrame:
    """Run SQL over the raw tables, staging views and published marts."""
    build.register_views(args.open_warehouse())
    return args.spark.sql(args.statement)


@command("query", "name", "--input")
def _query(args: Arguments) -> DataFrame:
    """Run a named query on a directory of Parquet tables or on a warehouse."""
    return named_queries()[args.name](args.spark, args.input)


def parser() -> argparse.ArgumentParser:
    main_parser = argparse.ArgumentParser(prog="forgemart", description=__doc__)
    subparsers = main_parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return main_parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv, Arguments())
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.spark = spark or build_session()
    result = COMMANDS[args.command][0](args)
    if not isinstance(result, JobResult):
        result = JobResult(result, failed=False)
    report = result.report
    if args.output:
        report.write.parquet(args.output)
        report = args.spark.read.parquet(args.output)
    report.show(args.rows, truncate=60)
    return int(result.failed)

"""Track changes not visible after a merge: per-record effects and drift in immutable columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.feeds import Feed
from forgemart.functions.dates import utc_day
from forgemart.operators.joins import KeyFilter
from forgemart.operators.ordering import with_running_totals
from forgemart.operators.skew import find_hot_keys
from forgemart.runtime import checkpoint, union_all

EFFECTS = ("inserted", "updated", "unchanged", "rejected")
VERSIONED_ATTRIBUTES = ("name", "owner", "language", "description")
IMMUTABLE_ATTRIBUTES = (*VERSIONED_ATTRIBUTES, "url")


def merge_effects(feed: Feed, existing: DataFrame, records: DataFrame) -> DataFrame:
    """Replay a feed's records against the existing rows and count merge effects per load day."""
    key = feed.rule.key
    # A change to fetched_at alone does not count as an update.
    tracked_cols = [key, *(name for name in feed.rule.updated if name != "fetched_at")]
    effect = (
        F.when(F.isnull(key), "rejected")
        .when(F.isnull("previous"), "inserted")
        .when(F.col("previous") == F.struct(*tracked_cols), "unchanged")
        .otherwise("updated")
    )
    return (
        _with_previous_values(
            existing,
            records.select(*tracked_cols, "seq", "loaded_at"),
            key,
            tracked_cols,
        )
        .groupBy(
            F.lit(feed.table.name).alias("table_name"),
            utc_day("loaded_at").alias("load_day"),
        )
        .agg(
            F.count("*").alias("submitted"),
            *(F.count_if(effect == name).alias(name) for name in EFFECTS),
        )
    )


def repo_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a repository's attributes."""
    attributes = list(VERSIONED_ATTRIBUTES)
    valid_records = records.filter(F.isnotnull("id")).select(
        "id", "seq", "loaded_at", *attributes
    )
    hot_keys = find_hot_keys(valid_records, ["id"])
    version_starts = checkpoint(
        with_running_totals(
            valid_records.distinct(), ["id"], ["seq"], carry=attributes, hot=hot_keys
        )
        .filter(~F.col("previous").eqNullSafe(F.struct(*attributes)))
        .withColumnsRenamed({"running": "start", "total": "seen"})
        .drop("previous")
    )
    # Sort descending so that the "previous" column holds the next version.
    versions = with_running_totals(
        version_starts, ["id"], [F.desc("seq")], carry=["start", "loaded_at"]
    )
    return versions.select(
        F.col("id").alias("repo_id"),
        (F.col("total") - F.col("running") + 1).cast("int").alias("version_no"),
        *attributes,
        F.col("loaded_at").alias("valid_from"),
        F.col("previous.loaded_at").alias("valid_to"),
        F.isnull("previous").alias("is_current"),
        (F.coalesce("previous.start", F.col("seen") + 1) - F.col("start")).alias(
            "sightings"
        ),
    )


def attribute_drift(raw_repos: DataFrame, records: DataFrame) -> DataFrame:
    """Find immutable columns whose stored value differs from the repository's latest record."""
    latest_record = F.max_by(F.struct("loaded_at", *IMMUTABLE_ATTRIBUTES), "seq").alias(
        "last"
    )
    stack_args = [f"'{name}', {name}, last.{name}" for name in IMMUTABLE_ATTRIBUTES]
    return (
        raw_repos.join(records.groupBy("id").agg(latest_record), "id")
        .selectExpr(
            "id AS repo_id",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, stored_value, latest_value)",
            "last.loaded_at AS seen_at",
        )
        .filter("stored_value IS DISTINCT FROM latest_value")
    )


def closure_changes(raw_issues: DataFrame, records: DataFrame) -> DataFrame:
    """Find records that close or reopen an issue, relative to its previous record or stored row."""
    valid_records = records.filter(F.isnotnull("id"))
    valid_records = valid_records.select(
        "id", "seq", "repo_name", "closed_at", "loaded_at"
    )
    is_closed = F.isnotnull("closed_at")
    return (
        _with_previous_values(raw_issues, valid_records, "id", ["id", "closed_at"])
        .filter(
            F.isnotnull("previous") & (is_closed != F.isnotnull("previous.closed_at"))
        )
        .select(
            F.col("id").alias("issue_id"),
            "seq",
            F.when(is_closed, "closed").otherwise("reopened").alias("change_type"),
            "repo_name",
            F.coalesce("closed_at", "previous.closed_at").alias("closed_at"),
            "loaded_at",
        )
    )


def version_diff(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys that were added, or whose ``columns`` changed, between two table versions."""
    old_values = old_df.select(key, F.struct(*columns).alias("old"))
    return (
        new_df.select(key, F.struct(*columns).alias("new"))
        .join(old_values, key, "left")
        .filter("old IS DISTINCT FROM new")
        .select(
            key,
            F.when(F.isnull("old"), "added").otherwise("changed").alias("change_type"),
            *(F.col("old")[name].alias(f"old_{name}") for name in columns),
            *(F.col("new")[name].alias(f"new_{name}") for name in columns),
        )
    )


def _with_previous_values(
    existing: DataFrame, records: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate records and add a ``previous`` struct with the prior ``tracked_cols`` values.

    Uses the key's preceding record, or else its existing row. ``tracked_cols`` includes the key.
    """
    # Existing rows have a null seq, so they sort first.
    initial_states = KeyFilter(records, [key]).candidates(
        existing.select(*tracked_cols)
    )
    history = union_all([records.distinct(), initial_states])
    hot_keys = find_hot_keys(records, [key])
    return with_running_totals(
        history, [key], ["seq"], carry=tracked_cols, hot=hot_keys
    ).filter(F.isnotnull("seq"))

"""Refresh the materialized query results behind the dashboard."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.analytics import cards
from forgemart.operators.ordering import with_row_number
from forgemart.runtime import run_in_parallel, union_all
from forgemart.schemas import MARTS, TableSpec
from forgemart.sources.tables import conform_to_schema
from forgemart.sources.warehouse import Warehouse

# All cards share one schema: an ordinal, a label, and one or two metrics.
CARD = TableSpec(
    "card",
    "card string, ordinal bigint, label string, amount bigint, second_amount bigint",
)


def _trending_repos(marts: Mapping[str, DataFrame]) -> DataFrame:
    top_repos = cards.trending_repos(marts["dim_repositories"])
    return top_repos.withColumnsRenamed({"repo_name": "label", "stars": "amount"})


def _commit_velocity(marts: Mapping[str, DataFrame]) -> DataFrame:
    daily_counts = with_row_number(
        cards.commits_per_day(marts["fact_commits"]),
        [],
        cards.day_sort_order(),
        "ordinal",
    )
    return daily_counts.withColumnsRenamed(
        {"date_day": "label", "num_commits": "amount"}
    )


def _issue_closure(marts: Mapping[str, DataFrame]) -> DataFrame:
    issue_counts = with_row_number(
        cards.closure_counts(marts["fact_issues"]),
        [],
        cards.closed_issues_sort_order(),
        "ordinal",
    )
    return issue_counts.withColumnsRenamed(
        {
            "repo_name": "label",
            "closed_issues": "amount",
            "open_issues": "second_amount",
        }
    )


CARDS = {
    "trending_repos": _trending_repos,
    "commit_velocity": _commit_velocity,
    "issue_closure_by_repo": _issue_closure,
}


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Compute each card from the published marts and publish it as the table ``card_<name>``."""
    if missing := [
        spec.name for spec in MARTS if not warehouse.published(spec).exists()
    ]:
        raise FileNotFoundError(f"no build has published {', '.join(missing)} yet")
    marts = {spec.name: warehouse.read(spec) for spec in MARTS}

    def publish_card(name):
        card_df = CARDS[name](marts).withColumn("card", F.lit(name))
        return warehouse.publish(f"card_{name}", conform_to_schema(card_df, CARD))

    return union_all(
        run_in_parallel(
            warehouse.spark, (partial(publish_card, name) for name in CARDS)
        )
    )

"""Data quality checks for the staging models and the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgemart.operators.checks import Check, count_checks
from forgemart.schemas import ISSUE_STATES

# The primary key of each model, and the dimension referenced by each fact table foreign key.
PRIMARY_KEYS = {
    "stg_repos": "repo_id",
    "stg_commits": "sha",
    "stg_issues": "issue_id",
    "dim_repositories": "repo_id",
    "fact_commits": "sha",
    "fact_issues": "issue_id",
}
FOREIGN_KEYS = {"repo_id": "dim_repositories", "date_key": "dim_dates"}

CHECKS = (
    *(
        Check(model, column, kind)
        for model, column in PRIMARY_KEYS.items()
        for kind in ("unique", "not_null")
    ),
    Check("stg_issues", "state", "accepted_values", accepted=ISSUE_STATES),
    *(
        Check(model, column, "relationships", parent=parent)
        for model in ("fact_commits", "fact_issues")
        for column, parent in FOREIGN_KEYS.items()
    ),
)


def run_suite(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with its failure count. A failing check does not stop the rest."""
    return format_report(count_checks(models, CHECKS))


def format_report(check_counts: DataFrame) -> DataFrame:
    return check_counts.select(
        F.col("table").alias("model"),
        F.col("column").alias("column_name"),
        F.col("kind").alias("check_name"),
        F.col("found").alias("failures"),
        F.when(F.col("found") == 0, "pass").otherwise("fail").alias("status"),
    )

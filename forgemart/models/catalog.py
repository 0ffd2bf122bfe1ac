"""Catalog of the seven models, grouped by build layer."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forgemart.models import marts, staging
from forgemart.schemas import MARTS, TableSpec


@dataclass(frozen=True)
class Model:
    """A transformation of the ``inputs`` tables, with foreign keys to the ``refers_to`` tables."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    refers_to: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.function.__name__

    @property
    def depends_on(self) -> tuple[str, ...]:
        return self.inputs + self.refers_to

    @property
    def table(self) -> TableSpec | None:
        """The table that stores this model; None for a view."""
        return next((spec for spec in MARTS if spec.name == self.name), None)

    def derive(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return self.function(*(tables[name] for name in self.inputs))


STAGING = (
    Model(staging.stg_repos, ("raw_repos",)),
    Model(staging.stg_commits, ("raw_commits",)),
    Model(staging.stg_issues, ("raw_issues",)),
)
DIMENSIONS = (
    Model(marts.dim_repositories, ("stg_repos",)),
    Model(marts.dim_dates, ("stg_commits", "stg_issues")),
)
FACTS = (
    Model(
        marts.fact_commits,
        ("stg_commits", "dim_repositories"),
        refers_to=("dim_dates",),
    ),
    Model(
        marts.fact_issues, ("stg_issues", "dim_repositories"), refers_to=("dim_dates",)
    ),
)
LAYERS = (STAGING, DIMENSIONS, FACTS)
MODELS = (*STAGING, *DIMENSIONS, *FACTS)


def derive_models(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return all models as lazy DataFrames over the raw tables, without writing anything."""
    tables = dict(raw_tables)
    for model in MODELS:
        tables[model.name] = model.derive(tables)
    return {model.name: tables[model.name] for model in MODELS}

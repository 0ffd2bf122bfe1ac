"""Schemas for all inputs and the core warehouse tables."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its schema as Spark DDL, and its upsert key columns."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def extended(self, ddl: str, name: str | None = None) -> "TableSpec":
        """Return a copy of this spec with columns appended and, optionally, a new name."""
        return replace(self, name=name or self.name, ddl=f"{self.ddl}, {ddl}")


_REPO = (
    "id bigint, name string, owner string, stars int, forks int, "
    "language string, description string, url string"
)
_COMMIT = "sha string, repo_name string, author_name string, message string, committed_at timestamp"
_LEGACY_ISSUE = (
    "id bigint, repo_name string, title string, state string, created_at timestamp"
)
_ISSUE = f"{_LEGACY_ISSUE}, closed_at timestamp"

# Raw tables: the current state of every record ever loaded, one row per key.
RAW_REPOS = TableSpec("raw_repos", f"{_REPO}, fetched_at timestamp", ("id",))
RAW_COMMITS = TableSpec("raw_commits", f"{_COMMIT}, fetched_at timestamp", ("sha",))
RAW_ISSUES = TableSpec("raw_issues", f"{_ISSUE}, fetched_at timestamp", ("id",))
RAW_TABLES = (RAW_REPOS, RAW_COMMITS, RAW_ISSUES)

# Landing area: API responses saved by fetch runs, plus one row per completed run.
PAGE_DDL = "batch_id bigint, owner string, repo string, page int, body string"
REPO_PAGES = TableSpec("repo_pages", "batch_id bigint, page int, body string")
COMMIT_PAGES = TableSpec("commit_pages", PAGE_DDL)
ISSUE_PAGES = TableSpec("issue_pages", PAGE_DDL)
PAGE_TABLES = (REPO_PAGES, COMMIT_PAGES, ISSUE_PAGES)
FETCH_RUNS = TableSpec(
    "fetch_runs",
    "batch_id bigint, loaded_at timestamp, language string, num_repos int, max_commit_pages int",
)
# Maximum number of issue pages a run reads per repository.
MAX_ISSUE_PAGES = 1

# Flattened records to be merged, applied in seq order. Rows with the same seq are duplicates.
REPO_RECORDS = TableSpec("repo_records", f"seq bigint, {_REPO}, loaded_at timestamp")
COMMIT_RECORDS = TableSpec(
    "commit_records", f"seq bigint, {_COMMIT}, loaded_at timestamp"
)
ISSUE_RECORDS = TableSpec("issue_records", f"seq bigint, {_ISSUE}, loaded_at timestamp")

# Legacy warehouse tables, which predate the closed_at and fetched_at columns.
LEGACY_COMMITS = TableSpec("legacy_commits", _COMMIT, ("sha",))
LEGACY_ISSUES = TableSpec("legacy_issues", _LEGACY_ISSUE, ("id",))

# The star schema.
DIM_REPOSITORIES = TableSpec(
    "dim_repositories",
    "repo_id bigint, repo_name string, owner string, stars int, "
    "language string, description string, url string",
    ("repo_id",),
)
DIM_DATES = TableSpec(
    "dim_dates",
    "date_key int, date_day date, year int, month int, day_of_week int, day_name string",
    ("date_day",),
)
FACT_COMMITS = TableSpec(
    "fact_commits",
    "sha string, repo_name string, author_name string, repo_id bigint, "
    "committed_at timestamp, date_day date, date_key int, message_length int",
    ("sha",),
)
FACT_ISSUES = TableSpec(
    "fact_issues",
    "issue_id bigint, repo_name string, repo_id bigint, state string, created_at timestamp, "
    "closed_at timestamp, is_closed boolean, days_to_close double, date_day date, date_key int",
    ("issue_id",),
)
MARTS = (DIM_REPOSITORIES, DIM_DATES, FACT_COMMITS, FACT_ISSUES)

# Accepted values for an issue's state.
ISSUE_STATES = ("open", "closed")

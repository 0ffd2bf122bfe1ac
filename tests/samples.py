"""Builders for small test input tables. All names, texts and malformed pages are synthetic."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forgemart import schemas
from forgemart.schemas import TableSpec

INPUT_TABLES = (
    *schemas.RAW_TABLES,
    *schemas.PAGE_TABLES,
    schemas.FETCH_RUNS,
    schemas.REPO_RECORDS,
    schemas.COMMIT_RECORDS,
    schemas.ISSUE_RECORDS,
    schemas.LEGACY_COMMITS,
    schemas.LEGACY_ISSUES,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
ABSENT = object()


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(spec: TableSpec, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Omitted values are null."""
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in spec.types.items())
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: TableSpec | str, rows: list) -> DataFrame:
    spec = TableSpec("rows", schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(spec, rows))


def add_file(data_dir: str, spec: TableSpec, rows: list) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(data_dir: str, tables: dict[TableSpec, list]) -> str:
    """Write all input tables, leaving any missing from ``tables`` empty."""
    for spec in INPUT_TABLES:
        add_file(data_dir, spec, tables.get(spec, []))
    return str(data_dir)


def drop_absent(**fields) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def repo_json(repo_id, name, login="acme", stars=1, **overrides) -> dict:
    defaults = {
        "id": repo_id,
        "name": name,
        "owner": drop_absent(login=login),
        "stargazers_count": stars,
        "forks_count": 0,
        "language": "Python",
        "description": None,
        "html_url": "https://code.example/repo",
    }
    return drop_absent(**defaults | overrides)


def commit_json(
    sha, message="work", name="dev", date="2024-03-01T10:00:00Z", **overrides
) -> dict:
    defaults = {"message": message, "author": drop_absent(name=name, date=date)}
    return drop_absent(sha=sha, commit=drop_absent(**defaults | overrides))


def issue_json(issue_id, state="open", **overrides) -> dict:
    defaults = {
        "id": issue_id,
        "title": "help",
        "state": state,
        "created_at": "2024-03-01T18:00:00Z",
    }
    return drop_absent(**defaults | overrides)


def search_body(*repos) -> str:
    return json.dumps({"items": repos})


def listing_body(*elements) -> str:
    return json.dumps(elements)

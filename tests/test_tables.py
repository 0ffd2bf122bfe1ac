"""Warehouse tables are written atomically and retain earlier versions."""

import pytest
from pyspark.sql import functions as F

from forgemart.schemas import RAW_REPOS, TableSpec
from forgemart.sources import tables
from forgemart.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.samples import add_file, make_df

SCORES = TableSpec("scores", "name string, score int", ("name",))


@pytest.fixture
def table(warehouse):
    return warehouse.table(SCORES)


@pytest.fixture
def scores(spark):
    return lambda *rows: make_df(spark, SCORES, list(rows))


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("name", "string"), ("score", "int")]
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    "broadcast_bytes", [tables.BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_patch_replaces_all_rows_with_matching_keys(
    table, scores, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(tables, "MAX_PATCHED_SHARE", 1)
    table.replace(scores(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.append(scores(("c", 1)))
    table.patch(scores(("a", 3), ("c", 3), ("c", 4), (None, 3)))
    table.patch(scores(("a", None), ("d", 5)))
    assert_same_rows(
        table.read(), [("a", None), ("b", 1), ("c", 3), ("c", 4), ("d", 5), (None, 3)]
    )


def test_readers_and_earlier_versions_are_unaffected_by_later_writes(table, scores):
    first_version = table.replace(scores(("a", 1)))
    snapshot_df = table.read()
    table.patch(scores(("a", 2)))
    table.replace(scores(("b", 3)))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(first_version.number), [("a", 1)])
    assert_same_rows(table.read(), [("b", 3)])


def test_failed_and_uncommitted_writes_are_not_visible(table, scores):
    table.replace(scores(("a", 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            table.read().withColumn("score", F.raise_error("executor lost").cast("int"))
        )
    table.stage(scores(("a", 2)))
    assert_same_rows(table.read(), [("a", 1)])
    table.append(scores(("b", 3)))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_incremental_versions_are_compacted_into_full_version(
    table, scores, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_INCREMENTS", 2)
    monkeypatch.setattr(tables, "MAX_PATCHED_SHARE", 1)
    for score in range(5):
        table.patch(scores(("a", score), (str(score), 0)))
    assert [version.kind for version in table.versions()] == [
        "full",
        "patch",
        "patch",
        "full",
        "patch",
    ]
    assert_same_rows(table.read(), [("a", 4), *((str(score), 0) for score in range(5))])


def test_only_latest_full_versions_are_retained(table, scores):
    for score in range(4):
        table.replace(scores(("a", score)))
    assert [version.number for version in table.versions()] == [3, 4]


def test_table_is_compacted_only_after_patched_fraction_exceeds_threshold(
    spark, table, scores
):
    large_df = spark.range(5000).selectExpr("sha1(string(id)) AS name", "0 AS score")
    table.replace(large_df)
    for patch_df in (scores(("a", 1)), scores(("a", 2)), large_df, scores(("a", 3))):
        table.patch(patch_df)
    assert [version.kind for version in table.versions()] == [
        "full",
        "patch",
        "patch",
        "patch",
        "full",
    ]
    assert table.read().selectExpr("count(*)", "sum(score)").first() == (5001, 3)


def test_warehouse_is_seeded_from_origin_without_modifying_it(spark, warehouse, inputs):
    add_file(inputs, RAW_REPOS, [(1, "alpha")])
    warehouse.table(RAW_REPOS).append(make_df(spark, RAW_REPOS, [(2, "beta")]))
    assert_same_rows(warehouse.read(RAW_REPOS).select("name"), [("alpha",), ("beta",)])
    assert Warehouse.temporary(spark, inputs).read(RAW_REPOS).count() == 1


def test_origin_can_be_another_warehouse(spark, warehouse):
    for key in (1, 2):
        warehouse.table(RAW_REPOS).append(make_df(spark, RAW_REPOS, [(key,)]))
    branch = Warehouse.temporary(spark, warehouse.root)
    assert branch.written_spec(RAW_REPOS) == RAW_REPOS
    assert_same_rows(branch.read(RAW_REPOS).select("id"), [(1,), (2,)])


def test_missing_origin_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), str(tmp_path / "nowhere"))

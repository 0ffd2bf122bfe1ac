"""Tests that a batch merge is equivalent to applying records sequentially."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from forgemart.operators import joins
from forgemart.operators.merge import MergeRule, compute_changes, merge
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_df

STORED_SCHEMA = "id bigint, name string, stars int"
POSITIONED_SCHEMA = f"{STORED_SCHEMA}, first_seq bigint, last_seq bigint"
RECORDS_SCHEMA = f"seq bigint, {STORED_SCHEMA}"
UPSERT = MergeRule("id", ("stars",))
INSERT_ONLY = MergeRule("id")

keys = st.integers(0, 5)
values = st.tuples(
    st.sampled_from([None, "", "a", "A"]), st.none() | st.integers(-1, 2)
)
tables = st.dictionaries(keys, values)
deliveries = st.dictionaries(
    st.integers(-50, 50), st.tuples(st.none() | keys, values), min_size=4
)


def merge_sequentially(table: dict, records: dict, rule: MergeRule) -> list[tuple]:
    table = dict(table)
    for _, (key, (name, stars)) in sorted(records.items()):
        if key is not None and key not in table:
            table[key] = name, stars
        elif key is not None and rule.updated:
            table[key] = table[key][0], stars
    return stored_rows(table)


def stored_rows(table: dict) -> list[tuple]:
    return [(key, *row) for key, row in table.items()]


def record_rows(records: dict) -> list[tuple]:
    return [(seq, key, *row) for seq, (key, row) in records.items()]


@pytest.mark.parametrize("rule", [UPSERT, INSERT_ONLY], ids=["upsert", "insert only"])
@given(table=tables, records=deliveries)
@example(table={}, records={})
@example(table={1: (None, 2)}, records={2: (1, ("a", None)), 1: (1, ("A", 1))})
def test_merge_applies_records_in_order(spark, rule, table, records):
    duplicated = make_df(spark, RECORDS_SCHEMA, record_rows(records) * 2)
    merged = merge(
        make_df(spark, STORED_SCHEMA, stored_rows(table)), duplicated, rule, "seq"
    )
    assert_same_rows(merged, merge_sequentially(table, records, rule))


@given(table=tables, records=deliveries)
def test_merge_is_idempotent(spark, table, records):
    merged = make_df(spark, STORED_SCHEMA, merge_sequentially(table, records, UPSERT))
    assert compute_changes(
        merged, make_df(spark, RECORDS_SCHEMA, record_rows(records)), UPSERT, "seq"
    ).isEmpty()


@given(table=tables, records=deliveries, data=st.data())
def test_merge_with_sequence_columns_handles_out_of_order_records(
    spark, table, records, data
):
    shuffled_rows = data.draw(st.permutations(record_rows(records)))
    midpoint = len(shuffled_rows) // 2
    target_rows = stored_rows(table)
    for batch in (
        shuffled_rows[:midpoint],
        shuffled_rows[midpoint:] + shuffled_rows[:1],
    ):
        target = make_df(spark, POSITIONED_SCHEMA, target_rows)
        source = make_df(spark, RECORDS_SCHEMA, batch)
        target_rows = collect_rows(merge(target, source, UPSERT, "seq"))
    assert_same_rows(
        [row[:3] for row in target_rows], merge_sequentially(table, records, UPSERT)
    )


def test_compute_changes_returns_inserts_and_updates_with_before_images(large):
    target = make_df(
        large, STORED_SCHEMA, [(1, "same", 1), (2, "altered", 1), (3, "untouched", 1)]
    )
    records = [(1, 1, "x", 9), (2, 1, "x", 1), (3, 2, "x", None), (4, 4, "new", 4)]
    assert_same_rows(
        compute_changes(
            target,
            make_df(large, RECORDS_SCHEMA, records),
            UPSERT,
            "seq",
            before=["name", "stars"],
        ),
        [
            (2, "altered", None, {"id": 2, "name": "altered", "stars": 1}),
            (4, "new", 4, None),
        ],
    )


@pytest.mark.parametrize("rule", [UPSERT, INSERT_ONLY], ids=["upsert", "insert only"])
def test_merge_handles_batch_exceeding_max_filter_keys(large, monkeypatch, rule):
    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", 0)
    table = {1: ("a", 1), 2: ("b", 1)}
    records = {5: (2, ("x", None)), 6: (3, ("c", 2))}
    target = make_df(large, STORED_SCHEMA, stored_rows(table))
    merged = merge(
        target, make_df(large, RECORDS_SCHEMA, record_rows(records)), rule, "seq"
    )
    assert_same_rows(merged, merge_sequentially(table, records, rule))

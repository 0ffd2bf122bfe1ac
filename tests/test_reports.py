"""Check reports against hand-computed results, covering ties, nulls and boundary values.

All names are synthetic.
"""

from datetime import date, timedelta

import pytest

from forgemart.catalog import named_queries
from forgemart.clocks import BEFORE_LOADS as CLOCK
from forgemart.clocks import MID_LOADS
from forgemart.schemas import (
    COMMIT_RECORDS,
    ISSUE_RECORDS,
    RAW_COMMITS,
    RAW_ISSUES,
    RAW_REPOS,
    REPO_RECORDS,
)
from tests.comparing import assert_same_rows
from tests.samples import at, write_inputs

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
# Repositories 1 and 2 share a name; the languages of 1 and 3 differ only in case.
REPOS = [
    {"id": 1, "name": "twin", "language": "Go"},
    {"id": 2, "name": "twin", "language": None},
    {"id": 3, "name": "solo", "language": "GO"},
]


def make_january_date(day: int) -> date:
    return date(2024, 1, 1) + (day - 1) * DAY


def make_midnight_timestamp(day: int):
    return at(str(make_january_date(day)))


def commits(*rows) -> list:
    """Build commit rows from (repo, author, timestamp[, message]) tuples."""
    columns = ("repo_name", "author_name", "committed_at", "message")
    return [
        {"sha": str(key), **dict(zip(columns, row))} for key, row in enumerate(rows)
    ]


def issues(*rows) -> list:
    """Build issue rows from (repo, created_at, closed_at); state always contradicts closed_at."""
    return [
        (key, repo, "", "open" if closed_at else "closed", created_at, closed_at)
        for key, (repo, created_at, closed_at) in enumerate(rows)
    ]


def sightings(columns: str, *rows) -> list:
    """Build feed records from (seq, load day, *column values) tuples, duplicating the first."""
    return [
        {
            "seq": seq,
            "loaded_at": make_midnight_timestamp(day),
            **dict(zip(columns.split(), values)),
        }
        for seq, day, *values in (rows[0], *rows)
    ]


@pytest.fixture
def ask(spark, inputs):
    return lambda query_name, tables: named_queries()[query_name](
        spark, write_inputs(inputs, tables)
    )


def test_star_growth_orders_by_seq_and_ranks_ties_equally(ask):
    records = sightings(
        "id name stars",
        *((1, 1, 1, "old", 10), (2, 3, 1, "new", 15), (3, 4, 1, "unrated", None)),
        *((4, 5, 2, "late", 0), (5, 2, 2, None, 5)),
        *((6, 1, 3, "once", 7), (7, 1, None, "keyless", 9)),
        *((8, 1, 4, "fallen", 2**31 - 1), (9, 2, 4, "fallen", -2)),
    )
    expected = [
        (1, "new", 10, 15, 5, 2.5, 1),
        (2, None, 0, 5, 5, None, 1),
        (3, "once", 7, 7, 0, None, 3),
        (4, "fallen", 2**31 - 1, -2, -(2**31) - 1, -(2.0**31) - 1, 4),
    ]
    assert_same_rows(ask("star_growth", {REPO_RECORDS: records}), expected)


def test_issue_survival_censors_open_issues_at_as_of_time(ask):
    rows = issues(
        (None, CLOCK - DAY, CLOCK - 3 * DAY),
        (None, CLOCK, None),
        (None, CLOCK - 2 * DAY + TICK, CLOCK),
        (None, CLOCK - DAY, CLOCK + TICK),
        (None, CLOCK - 9 * DAY, CLOCK - 7 * DAY),
        (None, CLOCK + TICK, CLOCK),
        (None, None, CLOCK),
        (None, at("2025-01-01") - TICK, None),
    )
    expected = [
        (2025, 0, 5, 1, 4 / 5),
        (2025, 1, 3, 1, 4 / 5 * 2 / 3),
        (2025, 2, 1, 1, 0.0),
    ]
    assert_same_rows(ask("issue_survival", {RAW_ISSUES: rows}), expected)


def test_issue_backlog_clamps_close_date_to_open_date(ask):
    rows = issues(
        ("a", make_midnight_timestamp(2) - TICK, make_midnight_timestamp(5)),
        ("a", make_midnight_timestamp(2), None),
        ("a", make_midnight_timestamp(2), make_midnight_timestamp(1)),
        ("A", make_midnight_timestamp(1), None),
        ("a", None, make_midnight_timestamp(3)),
        (None, make_midnight_timestamp(1), None),
    )
    expected = [
        ("a", 1, 1, 0, 1),
        ("a", 2, 2, 1, 2),
        ("a", 5, 0, 1, 1),
        ("A", 1, 1, 0, 1),
    ]
    result_df = ask("issue_backlog", {RAW_ISSUES: rows})
    assert_same_rows(
        result_df,
        [(name, make_january_date(day), *counts) for name, day, *counts in expected],
    )


def test_issue_aging_assigns_boundary_ages_to_upper_bucket(ask):
    rows = issues(
        ("a", CLOCK, None),
        ("a", CLOCK - 30 * DAY + TICK, None),
        ("a", CLOCK - 30 * DAY, CLOCK + TICK),
        ("a", CLOCK - 365 * DAY, None),
        ("a", CLOCK - 365 * DAY, None),
        ("a", CLOCK - 999 * DAY, CLOCK),
        ("b", CLOCK + TICK, None),
        ("b", None, None),
        (None, CLOCK - DAY / 2, None),
    )
    expected = [("a", 5, 2, 1, 2, 3, 365.0), (None, 1, 1, 0, 0, 8, 0.5)]
    assert_same_rows(ask("open_issue_aging", {RAW_ISSUES: rows}), expected)


def test_closure_rates_interpolate_percentiles_and_fan_out_on_duplicate_repo_names(ask):
    start = make_midnight_timestamp(10)
    rows = issues(
        ("solo", start, start - DAY),
        ("solo", start, start + 2 * DAY),
        ("twin", start, start + 12 * DAY),
        ("solo", make_midnight_timestamp(32) - TICK, None),
        ("gone", make_midnight_timestamp(32), None),
        ("solo", None, start),
    )
    expected = [
        ("go", make_january_date(1), 4, 3, 0.75, 13 / 3, 2.0, 10.0),
        (None, make_january_date(1), 1, 1, 1.0, 12.0, 12.0, 12.0),
        (None, make_january_date(32), 1, 0, 0.0, None, None, None),
    ]
    assert_same_rows(
        ask("issue_closure_rates", {RAW_REPOS: REPOS, RAW_ISSUES: rows}), expected
    )


def test_core_author_threshold_is_met_at_exactly_half_of_commits(ask):
    authors = {
        "half": ["b", "b", "a", "c", None, "", "unknown", "x[bot]"],
        "tied": ["a", "Z", "Unknown"],
        "bots": ["x[bot]"],
        None: ["a"],
    }
    rows = commits(
        *((repo, author, None) for repo in authors for author in authors[repo])
    )
    expected = [("half", 4, 3, "b", 0.5, 1), ("tied", 3, 3, "Unknown", 1 / 3, 2)]
    assert_same_rows(ask("author_concentration", {RAW_COMMITS: rows}), expected)


def test_retention_counts_calendar_months(ask):
    rows = commits(
        *(
            (None, "a", make_midnight_timestamp(32) - TICK),
            ("r", "a", make_midnight_timestamp(32)),
            ("s", "a", make_midnight_timestamp(33)),
        ),
        *(("r", "A", make_midnight_timestamp(1)), ("r", "A", at("2036-02-01"))),
        *(
            ("r", "undated", None),
            ("r", "x[bot]", make_midnight_timestamp(1)),
            ("r", "", make_midnight_timestamp(1)),
        ),
    )
    expected = [
        (make_january_date(1), 0, 2, 2, 1.0),
        (make_january_date(1), 1, 1, 2, 0.5),
        (make_january_date(1), 145, 1, 2, 0.5),
    ]
    assert_same_rows(ask("author_retention", {RAW_COMMITS: rows}), expected)


def test_rollup_distinguishes_subtotals_from_null_groups(ask):
    tables = {
        RAW_REPOS: REPOS,
        RAW_COMMITS: commits(
            ("twin", None, make_midnight_timestamp(1)), (None, None, None)
        ),
        RAW_ISSUES: issues(
            ("solo", make_midnight_timestamp(1) - TICK, make_midnight_timestamp(2)),
            ("solo", make_midnight_timestamp(1), None),
        ),
    }
    expected = [
        ("month", "go", 2024, 1, 1, 1, 0),
        ("month", "go", 2023, 12, 0, 1, 1),
        ("month", None, 2024, 1, 1, 0, 0),
        ("month", None, None, None, 1, 0, 0),
        ("year", "go", 2024, None, 1, 1, 0),
        ("year", "go", 2023, None, 0, 1, 1),
        ("year", None, 2024, None, 1, 0, 0),
        ("year", None, None, None, 1, 0, 0),
        ("language", "go", None, None, 1, 2, 1),
        ("language", None, None, None, 2, 0, 0),
        ("total", None, None, None, 3, 2, 1),
    ]
    assert_same_rows(ask("activity_rollup", tables), expected)


def test_weekday_activity_starts_on_sunday_and_excludes_nulls_from_message_length(ask):
    sunday = make_midnight_timestamp(7)
    rows = commits(
        ("solo", None, sunday, "\U0001f600ab"),
        ("solo", None, sunday, ""),
        ("twin", None, sunday),
        ("solo", None, sunday - TICK, "x"),
        ("solo", None, None, "undated"),
    )
    expected = [
        ("go", 0, 0, 3, 0.75, 1.5),
        ("go", 6, 23, 1, 0.25, 1.0),
        (None, 0, 0, 1, 1.0, None),
    ]
    assert_same_rows(
        ask("weekday_activity", {RAW_REPOS: REPOS, RAW_COMMITS: rows}), expected
    )


def test_rolling_windows_span_exactly_7_and_28_days(ask):
    dated_rows = [
        ("a", None, make_midnight_timestamp(day)) for day in (1, 1, 7, 8, 28, 29)
    ]
    rows = commits(
        *dated_rows, ("a", None, None), (None, None, make_midnight_timestamp(1))
    )
    expected = [(1, 2, 2, 2, None), (7, 1, 3, 3, 5), (8, 1, 2, 4, 0)]
    expected += [(28, 1, 1, 5, 19), (29, 1, 2, 4, 0)]
    result_df = ask("rolling_commit_velocity", {RAW_COMMITS: rows})
    assert_same_rows(
        result_df, [("a", make_january_date(day), *counts) for day, *counts in expected]
    )


def test_merge_audit_replays_in_seq_order_and_groups_by_load_date(ask):
    tables = {
        RAW_REPOS: [{"id": 1, "name": "a", "stars": None}],
        REPO_RECORDS: sightings(
            "id name stars",
            *(
                (1, 2, 1, "renamed", None),
                (2, 2, 1, "a", 5),
                (3, 1, 1, "a", 5),
                (4, 1, 2),
            ),
        ),
        COMMIT_RECORDS: sightings(
            "sha message", (1, 1, "c", "a"), (2, 1, "c", "b"), (3, 1, None)
        ),
        ISSUE_RECORDS: sightings(
            "id state", (1, 1, 7, "open"), (2, 1, 7, "Open"), (3, 1, 7, None)
        ),
    }
    expected = [
        ("raw_repos", make_january_date(1), 2, 1, 0, 1, 0),
        ("raw_repos", make_january_date(2), 2, 0, 1, 1, 0),
        ("raw_commits", make_january_date(1), 3, 1, 0, 1, 1),
        ("raw_issues", make_january_date(1), 3, 1, 2, 0, 0),
    ]
    assert_same_rows(ask("merge_audit", tables), expected)


def test_repo_history_creates_new_version_when_values_revert(ask):
    records = sightings(
        "id name stars",
        *(
            (1, 3, 1, "a", 1),
            (2, 4, 1, "a", 2),
            (3, 2, 1, None),
            (4, 2, 1, "a"),
            (5, 1),
        ),
    )
    expected = [
        (
            1,
            1,
            "a",
            None,
            None,
            None,
            make_midnight_timestamp(3),
            make_midnight_timestamp(2),
            False,
            2,
        ),
        (
            1,
            2,
            None,
            None,
            None,
            None,
            make_midnight_timestamp(2),
            make_midnight_timestamp(2),
            False,
            1,
        ),
        (1, 3, "a", None, None, None, make_midnight_timestamp(2), None, True, 1),
    ]
    assert_same_rows(ask("repo_history", {REPO_RECORDS: records}), expected)


def test_attribute_drift_compares_exact_values_against_latest_record_only(ask):
    tables = {
        RAW_REPOS: [
            {"id": 1, "name": "a", "owner": "o", "url": "u"},
            {"id": 2, "name": "unseen"},
        ],
        REPO_RECORDS: sightings(
            "id name owner description",
            *((2, 1, 1, "A", "o", ""), (1, 9, 1, "a", "x"), (3, 1, 3, "new")),
        ),
    }
    expected = [("name", "a", "A"), ("description", None, ""), ("url", "u", None)]
    result_df = ask("repo_attribute_drift", tables)
    assert_same_rows(
        result_df, [(1, *change, make_midnight_timestamp(1)) for change in expected]
    )


def test_version_diff_ignores_late_records_and_reverted_changes(ask):
    early, late = MID_LOADS - TICK, MID_LOADS
    changes = [
        (1, "closed", late),
        (1, "open", late),
        (2, "stale", late),
        (2, "closed", early),
    ]
    changes += [
        (3, None, late),
        (4, None, late),
        (5, "open", early),
        (None, "open", late),
    ]
    records = [
        {"seq": seq, "id": key, "state": state, "loaded_at": loaded_at}
        for seq, (key, state, loaded_at) in enumerate(changes)
    ]
    existing_rows = [{"id": key, "state": "open"} for key in (1, 2, 3)]
    expected = [
        (3, "changed", "open", None, None, None),
        (4, "added", None, None, None, None),
    ]
    result_df = ask(
        "issue_version_diff", {RAW_ISSUES: existing_rows, ISSUE_RECORDS: records * 2}
    )
    assert_same_rows(result_df, expected)


def test_volume_alerts_treat_half_and_double_baseline_as_normal(ask):
    volumes = [4, 4, 4, 4, 4, 4, 4, 2, 8, 0, 9]
    timestamps = [
        make_midnight_timestamp(day)
        for day, volume in enumerate(volumes, 1)
        for _ in range(volume)
    ]
    rows = [
        {"sha": str(key), "fetched_at": ts}
        for key, ts in enumerate([*timestamps, None])
    ]
    statuses = [(None, "no_baseline")] * 7 + [
        (4, "normal"),
        (4, "normal"),
        (4, "low"),
        (4, "high"),
    ]
    expected = [
        ("raw_commits", make_january_date(i + 1), volumes[i], *statuses[i])
        for i in range(len(volumes))
    ]
    assert_same_rows(ask("load_volume_alerts", {RAW_COMMITS: rows}), expected)


def test_load_lag_rounds_down_to_whole_days(ask):
    fetched_at = make_midnight_timestamp(20)
    lags = [-TICK, DAY - TICK, DAY, 400 * DAY]
    timestamps = [*(fetched_at - lag for lag in lags), None]
    rows = [
        {"id": key, "created_at": ts, "fetched_at": fetched_at}
        for key, ts in enumerate(timestamps)
    ]
    expected = [("raw_issues", make_january_date(1), 4, 1, 1, 0, 400, 400)]
    assert_same_rows(ask("load_lag", {RAW_ISSUES: rows}), expected)


def test_column_profile_uses_code_point_lengths_and_exact_distinct_counts(ask):
    names = ["a", "a", "A", "", None, "\U0001f600\U0001f600"]
    result_rows = ask("column_profile", {RAW_REPOS: list(enumerate(names))}).collect()
    profile = {row[:2]: row[2:] for row in result_rows}
    assert len(result_rows) == 22
    assert profile["raw_repos", "name"] == (6, 1, 4, 1, 0, 2)
    assert profile["raw_repos", "owner"] == (6, 6, 0, 0, None, None)
    assert profile["raw_repos", "id"] == (6, 0, 6, None, None, None)
    assert profile["raw_commits", "sha"] == (0, 0, 0, 0, None, None)


def test_late_record_only_affects_snapshots_from_its_load_date_onward(ask):
    tables = {
        RAW_REPOS: [(1, "a", None, 1), (2, None, None, 2)],
        RAW_COMMITS: commits(("a", None, None), (None, None, None)),
        RAW_ISSUES: issues(("a", None, None)),
        REPO_RECORDS: sightings(
            "id name stars", (5, 1, 1, "x", 7), (1, 2, 1, "y", 3), (6, 2, 3, "a")
        ),
        COMMIT_RECORDS: sightings(
            "sha repo_name", (5, 1, "new", "a"), (1, 2, "new", "elsewhere")
        ),
        ISSUE_RECORDS: sightings(
            "id repo_name closed_at", (1, 2, 0, "moved", make_midnight_timestamp(2))
        ),
    }
    expected = [
        (make_january_date(1), 1, "a", 7, None, 2, 0, 1),
        (make_january_date(1), 2, None, 2, None, 0, 0, 0),
        (make_january_date(2), 1, "a", 7, None, 1, 1, 0),
        (make_january_date(2), 2, None, 2, None, 0, 0, 0),
        (make_january_date(2), 3, "a", None, None, 1, 1, 0),
    ]
    assert_same_rows(ask("daily_repo_snapshots", tables), expected)

"""Tests for parsing and validating response bodies and elements. Invalid pages are synthetic."""

import json

import pytest

from forgemart.schemas import COMMIT_PAGES, ISSUE_PAGES, PAGE_TABLES, REPO_PAGES
from forgemart.sources import pages
from forgemart.sources.landing import Landing
from forgemart.sources.pages import BAD_BODY, BAD_KEY, BAD_VALUE, MISSING_FIELD
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    ABSENT,
    at,
    commit_json,
    make_df,
    issue_json,
    listing_body,
    repo_json,
    search_body,
)

PARSERS = {
    REPO_PAGES: pages.repo_entries,
    COMMIT_PAGES: pages.commit_entries,
    ISSUE_PAGES: pages.issue_entries,
}

# (element, expected fault) pairs for each page table.
ELEMENTS = {
    REPO_PAGES: [
        (repo_json(2**63 - 1, None, login=None, stars=-(2**31), extra=[1]), None),
        (repo_json(2**63, "a"), BAD_KEY),
        (repo_json("7", "a"), BAD_KEY),
        (repo_json(7.0, "a"), BAD_KEY),
        (repo_json(True, "a"), BAD_KEY),
        (repo_json(None, ABSENT), BAD_KEY),
        (repo_json(ABSENT, "a", ID=1), BAD_KEY),
        (repo_json(1, "a", description=ABSENT), MISSING_FIELD),
        (repo_json(1, 5, login=ABSENT), MISSING_FIELD),
        (repo_json(1, "a", owner=None), MISSING_FIELD),
        (repo_json(1, "a", owner="acme"), MISSING_FIELD),
        (repo_json(1, "a", stars=2**31), BAD_VALUE),
        (repo_json(1, "a", stars="3"), BAD_VALUE),
        (repo_json(1, 5), BAD_VALUE),
    ],
    COMMIT_PAGES: [
        (commit_json("", author=None), None),
        (commit_json("a", name=None, date=None), None),
        (None, BAD_KEY),
        ("a", BAD_KEY),
        ([commit_json("a")], BAD_KEY),
        (commit_json(7), BAD_KEY),
        ({"sha": "a"}, MISSING_FIELD),
        ({"sha": "a", "commit": []}, MISSING_FIELD),
        (commit_json("a", message=ABSENT, date="soon"), MISSING_FIELD),
        (commit_json("a", message=None), BAD_VALUE),
        (commit_json("a", author="dev"), BAD_VALUE),
        (commit_json("a", name=False), BAD_VALUE),
        (commit_json("a", date=1709287200), BAD_VALUE),
    ],
    ISSUE_PAGES: [
        (issue_json(-1, state=None, title=None, created_at=None), None),
        (issue_json(1, state="merged", closed_at=None), None),
        ({}, BAD_KEY),
        (issue_json(1, created_at=ABSENT), MISSING_FIELD),
        (issue_json(1, title={}), BAD_VALUE),
        (issue_json(1, closed_at=""), BAD_VALUE),
    ],
}

# Each case is (body, expected element count, expected fault).
LISTING_BODIES = [
    (None, None, None),
    (" [ ]\n", 0, None),
    ("", None, BAD_BODY),
    ("null", None, BAD_BODY),
    ("<html>Bad gateway</html>", None, BAD_BODY),
    ('{"message": "Not Found"}', None, BAD_BODY),
    ('[{"sha": "cut', None, BAD_BODY),
    ("[] trailing", None, BAD_BODY),
    ("[],[]", None, BAD_BODY),
    ("[]]", None, BAD_BODY),
    ("[{'sha': 'a'}]", None, BAD_BODY),
    ("[NaN]", None, BAD_BODY),
    ('[]], "other": [', None, BAD_BODY),
]
SEARCH_BODIES = [
    (None, None, None),
    ('{"message": "rate limit"}', 0, None),
    ('{"items": null}', 0, None),
    ('{"items": {}}', None, BAD_BODY),
    ('{"items": "[]"}', None, BAD_BODY),
    ("[]", None, BAD_BODY),
    ("null", None, BAD_BODY),
    ('""', None, BAD_BODY),
    ('{"items": ""}', None, BAD_BODY),
    ('{"items": [{"owner": {"login": NaN}}]}', None, BAD_BODY),
    ('{}], "content": [{}', None, BAD_BODY),
]

TIMES = {
    "2024-02-29T23:30:00-02:00": at("2024-03-01 01:30:00"),
    "2024-03-01T00:00:00.000001+05:30": at("2024-02-29 18:30:00.000001"),
    "1969-12-31T23:59:59.5Z": at("1969-12-31 23:59:59.5"),
    "2023-02-29T00:00:00Z": None,
    "2024-03-01T24:00:00Z": None,
    "2024-03-01T10:00:60Z": None,
    "2024-03-01T10:00:00+25:00": None,
    "2024-03-01T10:00:00.1234567Z": None,
    "2024-03-01T10:00:00": None,
    "2024-03-01 10:00:00Z": None,
    "2024-03-01T10:00:00Z\n": None,
    "2024-3-1T10:00:00Z": None,
}


def parse_bodies(spark, spec, bodies, *columns) -> list[tuple]:
    """Parse the bodies and return the selected columns, ordered by page and element position."""
    page_rows = [
        {"batch_id": 1, "owner": "acme", "repo": "alpha", "page": page, "body": body}
        for page, body in enumerate(bodies)
    ]
    entries = PARSERS[spec](make_df(spark, spec, page_rows))
    return collect_rows(entries.orderBy("page", "pos").select(*columns))


@pytest.mark.parametrize("spec", PAGE_TABLES, ids=lambda spec: spec.name)
def test_reports_first_applicable_fault_per_element(spark, spec):
    elements, faults = zip(*ELEMENTS[spec])
    body = (search_body if spec is REPO_PAGES else listing_body)(*elements)
    assert parse_bodies(spark, spec, [body], "pos", "fault") == list(enumerate(faults))


@pytest.mark.parametrize("spec", PAGE_TABLES, ids=lambda spec: spec.name)
def test_distinguishes_failed_empty_and_malformed_responses(spark, spec):
    cases = SEARCH_BODIES if spec is REPO_PAGES else LISTING_BODIES
    actual = parse_bodies(spark, spec, [case[0] for case in cases], "elements", "fault")
    assert actual == [case[1:] for case in cases]


def test_accepts_only_valid_timestamps_in_expected_format(spark):
    body = listing_body(*(commit_json("a", date=text) for text in TIMES))
    expected = [(ts, None if ts else BAD_VALUE) for ts in TIMES.values()]
    assert (
        parse_bodies(spark, COMMIT_PAGES, [body], "committed_at", "fault") == expected
    )


def test_missing_author_defaults_to_unknown_and_null_name_is_preserved(spark):
    authors = [
        {"name": ABSENT},
        {"author": ABSENT},
        {"author": None},
        {"name": None},
        {"name": ""},
    ]
    body = listing_body(*(commit_json("a", **author) for author in authors))
    names = [
        name for (name,) in parse_bodies(spark, COMMIT_PAGES, [body], "author_name")
    ]
    assert names == ["unknown", "unknown", "unknown", None, ""]


def test_extracts_full_first_line_of_commit_message(spark):
    lines = {"fix\n\nbody": "fix", "a😀\r\nb": "a😀\r", "\nb": "", 'a\\n"b"': 'a\\n"b"'}
    lines["x" * 100_000] = "x" * 100_000
    body = listing_body(*(commit_json("a", message) for message in lines))
    assert parse_bodies(spark, COMMIT_PAGES, [body], "message") == [
        (line,) for line in lines.values()
    ]


def with_extra_field(element: dict, value: str) -> str:
    return f'{{"extra": {value}, {json.dumps(element)[1:]}'


def test_long_strings_long_numbers_and_deep_nesting_do_not_drop_elements(spark):
    values = [json.dumps("x" * 20_100_000), "9" * 1100, "[" * 1900 + "]" * 1900]
    bodies = [f"[{with_extra_field(commit_json('a'), value)}, 7]" for value in values]
    assert (
        parse_bodies(spark, COMMIT_PAGES, bodies, "sha", "fault")
        == [("a", None), (None, BAD_KEY)] * 3
    )


def test_deeply_nested_ignored_field_does_not_overflow_stack(spark):
    nested_json = "[" * 200_000 + "]" * 200_000
    commit = with_extra_field(commit_json("a"), nested_json)
    repo = with_extra_field(repo_json(1, "a"), nested_json)
    bodies = [f"[{commit}]", f"[{commit}] trailing", f"[{commit}],[]", f"[{commit}"]
    actual = parse_bodies(spark, COMMIT_PAGES, bodies, "sha", "fault")
    assert actual == [("a", None)] + [(None, BAD_BODY)] * 3
    actual = parse_bodies(
        spark, REPO_PAGES, [f'{{"items": [{repo}]}}', repo], "elements", "name", "fault"
    )
    assert actual == [(1, "a", None), (0, None, None)]


def test_duplicate_json_key_uses_last_value(spark):
    body = '[{"id": 1, "id": 2, "title": "a", "state": "open", "created_at": null}]'
    assert parse_bodies(spark, ISSUE_PAGES, [body], "id", "fault") == [(2, None)]


def test_pull_requests_are_flagged(spark):
    body = listing_body(
        *(issue_json(1, pull_request=value) for value in (ABSENT, None, {}))
    )
    assert parse_bodies(spark, ISSUE_PAGES, [body], "is_pull_request") == [
        (False,),
        (False,),
        (True,),
    ]


def test_bodies_round_trip_through_json_lines(spark, tmp_path):
    bodies = [case[0] for case in LISTING_BODIES] + [json.dumps('"\\'), "a\r\nb 😀\0"]
    page_rows = [(1, "acme", "", page, body) for page, body in enumerate(bodies)]
    landing = Landing(spark, str(tmp_path), "json")
    landing.add(COMMIT_PAGES, make_df(spark, COMMIT_PAGES, page_rows))
    assert_same_rows(landing.read(COMMIT_PAGES), page_rows)


def test_landing_read_raises_on_malformed_json_line(spark, tmp_path):
    (tmp_path / "commit_pages.json").write_text('{"batch_id": 1, "body": "cut off')
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        Landing(spark, str(tmp_path), "json").read(COMMIT_PAGES).collect()

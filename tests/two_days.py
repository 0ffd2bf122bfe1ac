"""Synthetic landing data for two days of API pages, small enough to verify by hand."""

from forgemart.schemas import COMMIT_PAGES, FETCH_RUNS, ISSUE_PAGES, REPO_PAGES
from tests.samples import (
    ABSENT,
    at,
    commit_json,
    issue_json,
    listing_body,
    repo_json,
    search_body,
)

MONDAY = at("2024-03-04 06:00:00")
WEDNESDAY = at("2024-03-06 06:00:00")

# On Monday, alpha is listed twice. By Wednesday, beta has been renamed.
_MONDAY_SEARCH = search_body(
    repo_json(1, "alpha", stars=100, forks_count=10, description="first"),
    repo_json(2, "beta", stars=50, forks_count=5),
    repo_json(1, "alpha", stars=110, forks_count=11, description="changed"),
)
_WEDNESDAY_SEARCH = search_body(
    repo_json(2, "beta2", stars=110, forks_count=6, description="now set"),
    repo_json(5_000_000_000, "gamma", login="zed", stars=None, description=""),
    repo_json(9, "beyond the limit"),
)

_COMMIT_1 = commit_json("c1", "fix\n\nbody", "dev-a", "2024-02-29T23:30:00-02:00")
_COMMIT_2 = commit_json("c2", "x" * 250, ABSENT, "2024-03-01T10:00:00Z")
_COMMIT_3 = commit_json("c3", "a😀\r\nb", None, "2024-03-03T00:00:00Z")
_COMMIT_4 = commit_json("c4", "", author=ABSENT)
_COMMIT_5 = commit_json("c5", "rename", "dev-b", "2024-03-05T12:00:00Z")

# By Wednesday, issue 10 has been retitled and closed, and issue 11 reopened.
_ISSUE_10 = issue_json(10, title="a")
_ISSUE_11 = issue_json(11, title="b", created_at="2024-02-28T00:00:00Z")
_ISSUE_12 = issue_json(12, "closed", title="c", created_at="2024-03-03T08:00:00Z")
_ISSUE_10_CLOSED = _ISSUE_10 | {
    "title": "edited",
    "state": "closed",
    "closed_at": "2024-03-06T00:00:00Z",
}
_ISSUE_11_CLOSED = _ISSUE_11 | {"state": "closed", "closed_at": "2024-03-02T00:00:00Z"}

TWO_DAY_LANDING_ROWS = {
    FETCH_RUNS: [(2, WEDNESDAY, "python", 2, 1), (1, MONDAY, "python", 3, 1)],
    REPO_PAGES: [(2, 1, _WEDNESDAY_SEARCH), (1, 1, _MONDAY_SEARCH)],
    COMMIT_PAGES: [
        (2, "acme", "beta2", 1, listing_body(_COMMIT_3, _COMMIT_5)),
        (1, "acme", "alpha", 1, listing_body(_COMMIT_1, _COMMIT_2)),
        (1, "acme", "beta", 1, listing_body(_COMMIT_3, _COMMIT_4)),
        (1, "acme", "beta", 1, listing_body(_COMMIT_3, _COMMIT_4)),
        (1, "acme", "beta", 2, "damaged, but beyond the page limit"),
        (1, "other", "beta", 1, listing_body(commit_json("of another owner"))),
    ],
    ISSUE_PAGES: [
        (1, "acme", "alpha", 1, listing_body(_ISSUE_10, _ISSUE_11_CLOSED)),
        (1, "acme", "beta", 1, listing_body(_ISSUE_12)),
        (2, "acme", "beta2", 1, listing_body(_ISSUE_10_CLOSED, _ISSUE_11)),
        (2, "zed", "gamma", 1, None),
    ],
}

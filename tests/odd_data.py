"""Small synthetic input tables that exercise edge cases.

Only the input guarantees hold: stored keys are unique, and rows with the same ``seq`` or the same
page are exact duplicates. Everything else may be null, tied, duplicated, negative or malformed.
"""

import random
from datetime import timedelta

from forgemart import schemas
from tests.samples import (
    ABSENT,
    at,
    commit_json,
    issue_json,
    listing_body,
    repo_json,
    search_body,
)

NAMES = ["hot"] * 5 + ["a", "A", "a ", "", "é", "é", "～", "\U0001f600", "z", None]
AUTHORS = ["busy"] * 4 + ["ann", "Ann", "bo", "cy", "di", "\U0001f600", "～", " "]
AUTHORS += ["", "unknown", "tidy[bot]", None]
TEXTS = [
    "crash on start",
    "Crash in parser",
    "docs",
    "",
    " ",
    "x" * 250,
    "\U0001f600" * 201,
    "a\r",
]
TEXTS += ['say "hi" \\', None]
STATES = ["open"] * 4 + ["closed"] * 4 + [None]
EDGE_CASE_STATES = [*STATES, "merged", "Closed", "open ", ""]
LANGUAGES = ["Python", "python", "PYTHON", "python ", "Go", "", None]
COUNTS = [0, 1, 1, 7, 7, 500, -3, 2**31 - 1, -(2**31), None]
IDS = [-5, 0, 2**63 - 1, -(2**63), 5_000_000_000, *range(1, 40)]
SHAS = ["", "ABC", "abc", "abc ", *(f"c{i}" for i in range(150))]
EDGE_TIMES = [
    None,
    at("1969-12-31 23:59:59.999999"),
    at("1970-01-01 00:00:00"),
    at("2024-02-29 23:59:59.500000"),
    at("2024-03-02 06:00:00"),
    at("2025-01-31 06:00:00"),
    at("2025-03-02 06:00:00"),
    at("2025-03-02 06:00:00.000001"),
    at("2036-02-29 12:00:00"),
]
LOAD_TIMES = [
    at(f"2025-02-{day} 06:00:00") for day in (10, 11, 11, 13, 18, 19, 20, 21, 27)
]
LOAD_TIMES += [at("2025-03-01 06:00:00"), at("2025-03-01 05:59:59.9"), None]

GOOD_TIMES = ["2025-03-01T23:30:00-02:00", "2025-03-02T01:02:03.000004+05:30", None]
BAD_VALUES = [
    ABSENT,
    None,
    7,
    1.5,
    True,
    "7",
    2**63,
    [],
    {},
    "2025-02-30T00:00:00Z",
    "2025-03-01",
]
EDGE_CASE_BODIES = [
    None,
    "[]",
    " [ ] ",
    "{}",
    '{"items": null}',
    '{"items": 3}',
    "",
    "null",
    "<html>",
]
EDGE_CASE_BODIES += ['[{"sha": "cut', "[] []", "[null, 3, []]"]


def make_edge_case_tables(seed: int, unique_names: bool = False) -> dict:
    """Generate rows for each input table. ``unique_names`` makes repo names unique so a build passes."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        recent = at("2024-05-01 00:00:00") + timedelta(hours=7 * rng.randrange(900))
        return pick(EDGE_TIMES) if rng.random() < 0.25 else recent

    def make_repo_name(repo_id):
        distinct_names = list(dict.fromkeys(NAMES))
        if not unique_names:
            return pick(NAMES[3:-2] + [None])
        return (
            distinct_names[repo_id]
            if repo_id in range(len(distinct_names))
            else f"r{repo_id}"
        )

    def make_repo(key):
        counts = pick(COUNTS), pick(COUNTS)
        return (
            key,
            make_repo_name(key),
            pick(["o", "o", None]),
            *counts,
            pick(LANGUAGES),
            *random_texts(2),
        )

    def random_texts(count):
        return [pick(TEXTS) for _ in range(count)]

    def make_commit(key):
        return key, pick(NAMES), pick(AUTHORS), pick(TEXTS), random_timestamp()

    def make_issue(key, states=STATES):
        return (
            key,
            pick(NAMES),
            pick(TEXTS),
            pick(states),
            random_timestamp(),
            pick([None, random_timestamp()]),
        )

    def make_records(make_row, keys):
        rows, latest = [], {}
        for seq in [-(2**63), *sorted(rng.sample(range(-50, 10**6), 90)), 2**63 - 1]:
            key = pick([keys[5], pick(keys), pick([*keys, None, None, None])])
            latest[key] = (
                latest[key] if key in latest and rng.random() < 0.4 else make_row(key)
            )
            loaded_at = at("2025-03-14 00:00:00") + timedelta(
                hours=12 * rng.randrange(8)
            )
            rows.append((seq, *latest[key], loaded_at))
        return add_duplicates(rows)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        return rows

    def maybe_corrupt(make_element, fields):
        return make_element(
            **({pick(fields): pick(BAD_VALUES)} if rng.random() < 0.03 else {})
        )

    def make_repo_json(**overrides):
        key = pick(IDS[:16])
        defaults = {
            "repo_id": key,
            "name": make_repo_name(key),
            "login": pick(["o", "o", "p", None]),
        }
        return repo_json(**defaults | {"stars": pick(COUNTS)} | overrides)

    def make_commit_json(**overrides):
        defaults = {
            "sha": pick(SHAS),
            "message": f"{pick(TEXTS)}\nmore",
            "date": pick(GOOD_TIMES),
        }
        return commit_json(**defaults | {"name": pick([*AUTHORS, ABSENT])} | overrides)

    def make_issue_json(**overrides):
        defaults = {"issue_id": pick(IDS), "state": pick(STATES), "title": pick(TEXTS)}
        defaults["closed_at"] = pick([*GOOD_TIMES, ABSENT])
        defaults["pull_request"] = pick([ABSENT, None, {}, False])
        return issue_json(**defaults | overrides)

    def make_body(serialize, make_element, fields, page_size):
        if rng.random() < 0.1:
            return pick(EDGE_CASE_BODIES)
        size = page_size if rng.random() < 0.03 else rng.randint(1, 3)
        return serialize(*(maybe_corrupt(make_element, fields) for _ in range(size)))

    def make_listing_pages(make_element, fields, page_size):
        return add_duplicates(
            [
                (
                    run_id,
                    owner,
                    name,
                    page,
                    make_body(listing_body, make_element, fields, page_size),
                )
                for run_id in run_ids
                for owner in "op"
                for name in dict.fromkeys(NAMES[:9])
                for page in range(4)
                if rng.random() < 0.85
            ]
        )

    run_ids = [-1, 2**40, *range(24)]
    repo_fields = [
        "repo_id",
        "name",
        "login",
        "owner",
        "stars",
        "forks_count",
        "html_url",
    ]
    return {
        schemas.RAW_REPOS: [(*make_repo(key), pick(LOAD_TIMES)) for key in IDS[1:14]],
        schemas.RAW_COMMITS: [
            (*make_commit(key), pick(LOAD_TIMES)) for key in SHAS[2:120]
        ],
        schemas.RAW_ISSUES: [(*make_issue(key), pick(LOAD_TIMES)) for key in IDS[2:36]],
        schemas.LEGACY_COMMITS: [make_commit(key) for key in SHAS[100:]],
        schemas.LEGACY_ISSUES: [
            make_issue(key, EDGE_CASE_STATES)[:5] for key in IDS[::2]
        ],
        schemas.REPO_RECORDS: make_records(make_repo, IDS[:20]),
        schemas.COMMIT_RECORDS: make_records(make_commit, SHAS[:4] + SHAS[112:140]),
        schemas.ISSUE_RECORDS: make_records(
            lambda key: make_issue(key, EDGE_CASE_STATES), IDS
        ),
        schemas.FETCH_RUNS: [
            (
                run_id,
                at("2025-03-25 06:00:00") + timedelta(days=rng.randrange(5)),
                pick(["python", "python", "Python"]),
                pick([-1, 0, 1, 2, 3, 4, 5, 2**31 - 1]),
                pick([0, 1, 1, 2, 3, 2**31 - 1]),
            )
            for run_id in run_ids[:-2]
        ],
        schemas.REPO_PAGES: add_duplicates(
            [
                (run_id, page, make_body(search_body, make_repo_json, repo_fields, 5))
                for run_id in run_ids
                for page in range(-1, 4)
                if rng.random() < 0.9
            ]
        ),
        schemas.COMMIT_PAGES: make_listing_pages(
            make_commit_json, ["sha", "message", "author", "date"], 100
        ),
        schemas.ISSUE_PAGES: make_listing_pages(
            make_issue_json, ["issue_id", "title", "created_at"], 50
        ),
    }

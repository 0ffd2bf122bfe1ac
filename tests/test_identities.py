"""Entity resolution tests for author name variants and renamed repos. All names are fictional."""

from forgemart.quality.identities import (
    find_author_name_variants,
    resolve_renamed_repos,
)
from tests.comparing import assert_same_rows
from tests.samples import make_df

COMPOSED, DECOMPOSED = "René", "René"


def test_name_matching_normalizes_case_whitespace_and_unicode_form_but_not_accents_or_script(
    large,
):
    names = [
        DECOMPOSED,
        DECOMPOSED,
        COMPOSED,
        f"{COMPOSED.upper()} ",
        "Rene",
        "bo",
        "Bo",
        "cy",
    ]
    names += [None, None, "", " ", "unknown", "Unknown", "tidy[bot]", "Tidy[bot]"]
    names += ["さとう", "サトウ", "ｃｙ"]
    assert_same_rows(
        find_author_name_variants(
            make_df(large, "author_name string", [(name,) for name in names])
        ),
        [
            (DECOMPOSED, 2, DECOMPOSED, 3, 4),
            (COMPOSED, 1, DECOMPOSED, 3, 4),
            (f"{COMPOSED.upper()} ", 1, DECOMPOSED, 3, 4),
            ("Bo", 1, "Bo", 2, 2),
            ("bo", 1, "Bo", 2, 2),
        ],
    )


def test_orphaned_activity_resolves_to_latest_repo_with_matching_name(spark):
    repos_df = make_df(
        spark, "repo_id bigint, repo_name string", [(1, "old"), (2, "kept")]
    )
    commits_df = make_df(
        spark, "repo_name string", [("new",), ("new",), ("kept",), ("gone",), (None,)]
    )
    issues_df = make_df(spark, "repo_name string", [("new",), ("unstored",)])
    repo_records = [
        (1, 2, "new"),
        (2, 1, "new"),
        (2, 1, "new"),
        (3, None, "new"),
        (4, 7, "unstored"),
    ]
    repo_records_df = make_df(spark, "seq bigint, id bigint, name string", repo_records)
    assert_same_rows(
        resolve_renamed_repos(repos_df, commits_df, issues_df, repo_records_df),
        [
            ("new", 2, 1, 2, 1, "old"),
            ("unstored", 0, 1, 1, 7, None),
            ("gone", 1, 0, 0, None, None),
            (None, 1, 0, 0, None, None),
        ],
    )

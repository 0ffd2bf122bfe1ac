import pytest
from pyspark.sql import functions as F

from forgemart.llm.urls import UrlRule, canonical_url, evaluate_urls, probe_bloom_filter
from tests.comparing import assert_same_rows
from tests.sessions import get_plan

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "com", "/de/"),
]
LONG_PATH = "/x" * 50_000
# Each case is a synthetic URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/es/1?q#f",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/es", "example.org", "/es", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org?x=/es/", "example.org", "", None, "allow"),
    ("https://example.com/DE/", "example.com", "/DE/", None, "allow"),
    (
        "x://\xc4.example.com/de/://y\nz",
        "\xc4.example.com",
        "/de/://y\nz",
        "com/de/",
        "block",
    ),
    ("http://bad.example.org/listed", "bad.example.org", "/listed", "org/", "allow"),
    ("http://m.bad.example/a/?utm_source=x", "m.bad.example", "/a/", None, "block"),
    ("http://m.bad.example/a/?utm_source=x", "m.bad.example", "/a/", None, "block"),
    ("http://bad.example/a?page=2", "bad.example", "/a", None, "allow"),
    (f"http://bad.example{LONG_PATH}", "bad.example", LONG_PATH, None, "allow"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
BLOCKLIST = [*["https://bad.example/a"] * 2, "http://bad.example.org/listed", "", None]


def make_urls_df(spark, urls):
    rows = [(i or None, url) for i, url in enumerate(urls)]
    df = spark.createDataFrame(rows, "i long, u string")
    return df.selectExpr(
        "i AS page_id", "u AS url", "0 AS host", "0 AS block", "0 AS listed"
    )


@pytest.mark.parametrize("urls_per_block", [1, 10**6])
def test_rules_take_precedence_and_blocklist_is_exact_at_any_filter_size(
    large, urls_per_block
):
    filler = [f"http://filler.example/{i}" for i in range(2000)]
    pages_df = make_urls_df(large, [case[0] for case in CASES])
    blocklist_df = make_urls_df(large, BLOCKLIST + filler)
    result_df = evaluate_urls(pages_df, blocklist_df, RULES, urls_per_block)
    assert_same_rows(
        result_df.drop("listed"),
        [(i or None, *case[1:]) for i, case in enumerate(CASES)],
    )
    assert "Python" not in get_plan(result_df) and "ShuffledHashJoin" in get_plan(
        result_df
    )


def test_handles_empty_tables(spark):
    urls_df = make_urls_df(spark, BLOCKLIST)
    empty_df = make_urls_df(spark, [])
    assert {row.verdict for row in evaluate_urls(urls_df, empty_df).collect()} == {
        "allow"
    }
    assert evaluate_urls(empty_df, urls_df, RULES).count() == 0


def test_url_variants_share_one_canonical_url(spark):
    variants = [
        "http://shop.example/a/b?x=1&y=2",
        " HTTPS://user@WWW.Shop.Example.:443//a//b/?y=2&gclid=7&&x=1#top ",
    ]
    result_df = make_urls_df(spark, variants).select(canonical_url(F.col("url")))
    assert_same_rows(result_df, [("shop.example/a/b?x=1&y=2",)] * 2)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(40_000).selectExpr(
        "id < 10000 AS is_entry", "string(id) AS canonical"
    )
    hits_df = probe_bloom_filter(df, df.filter("is_entry"), 32).filter("possible_hit")
    hit_counts = dict(hits_df.groupBy("is_entry").count().collect())
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 100

"""Parse the JSON bodies of landed pages into validated rows.

Parsing needs no shuffle, and bodies are dropped before any later shuffle. The result is a table of
*entries*: one row per page element, or a single row with a null ``pos`` if the page has none.
In addition to the page columns and the element's fields, each entry has

* ``elements``: the page's element count; null if its body is null or malformed;
* ``pos``: the element's zero-based position;
* ``fault``: the validation error that would abort a load, or null.

Duplicate pages produce duplicate entries.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.functions import json_values as json
from forgemart.functions.text import first_line
from forgemart.runtime import repartition_small_scan

BAD_BODY = "bad_body"
BAD_KEY = "bad_key"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

# The fields read from each element type. Values remain variants until they are validated.
REPO_ELEMENT = (
    "struct<id: variant, name: variant, owner: struct<login: variant>, stargazers_count: variant,"
    " forks_count: variant, language: variant, description: variant, html_url: variant>"
)
COMMIT_ELEMENT = (
    "struct<sha: variant, commit: struct<message: variant, author: variant>>"
)
COMMIT_AUTHOR = "struct<name: variant, date: variant>"
ISSUE_ELEMENT = (
    "struct<id: variant, title: variant, state: variant, created_at: variant, closed_at: variant,"
    " pull_request: variant>"
)
ANY_ELEMENT = "struct<>"

# JSON compresses well, so even this little on-disk input justifies a separate task.
BYTES_PER_TASK = 128 * 1024

# Key columns that identify a page.
SEARCH_PAGE_KEY = ("batch_id", "page")
LISTING_PAGE_KEY = ("batch_id", "owner", "repo", "page")


def parse_search_pages(pages: DataFrame, element_type: str = ANY_ELEMENT) -> DataFrame:
    """Parse the ``items`` array of each search page. An object without one is an empty page."""
    result = json.cast_document(F.col("document"), "struct<items: variant>")
    items = F.col("result.items")
    array_type = f"array<{element_type}>"
    empty = F.array().cast(array_type)
    parsed = F.when(json.is_missing_or_null(items), empty).otherwise(
        items.try_cast(array_type)
    )
    oversized = json.read_oversized(
        F.col("body"),
        f"struct<items: {array_type}>",
        lambda doc: F.coalesce(doc["items"], empty),
    )
    items = F.when(F.isnotnull("result"), parsed).otherwise(oversized).alias("items")
    return (
        _parse_pages(pages)
        .withColumn("result", result)
        .select(*SEARCH_PAGE_KEY, "failed", items)
    )


def parse_listing_pages(pages: DataFrame, element_type: str = ANY_ELEMENT) -> DataFrame:
    """Parse the JSON array body of each commit or issue page into ``items``."""
    array_type = f"array<{element_type}>"
    parsed = json.cast_document(F.col("document"), array_type)
    items = F.coalesce(
        parsed, json.read_oversized(F.col("body"), array_type, lambda doc: doc)
    )
    return _parse_pages(pages).select(*LISTING_PAGE_KEY, "failed", items.alias("items"))


def page_sizes(items: DataFrame) -> DataFrame:
    """Return one row per page with its ``elements`` count and ``malformed`` flag."""
    return _with_page_stats(items).drop("items").distinct()


def explode_items(items: DataFrame) -> DataFrame:
    """Explode pages into one row per ``item``. A page with no items gets one null ``item``."""
    return _with_page_stats(items).select(
        "*", F.posexplode_outer("items").alias("pos", "item")
    )


def repo_entries(pages: DataFrame) -> DataFrame:
    item = F.col("item")
    login = item["owner"]["login"]
    texts = [
        item["name"],
        login,
        item["language"],
        item["description"],
        item["html_url"],
    ]
    counts = [item["stargazers_count"], item["forks_count"]]
    fault = _fault_reason(
        has_key=json.is_long(item["id"]),
        required=texts + counts,
        has_good_values=_all_blank_or_valid(json.is_text, texts)
        & _all_blank_or_valid(json.is_int, counts),
    )
    return explode_items(parse_search_pages(pages, REPO_ELEMENT)).select(
        *SEARCH_PAGE_KEY,
        "elements",
        "pos",
        fault,
        item["id"].try_cast("bigint").alias("id"),
        json.as_text(item["name"]).alias("name"),
        json.as_text(login).alias("owner"),
        item["stargazers_count"].try_cast("int").alias("stars"),
        item["forks_count"].try_cast("int").alias("forks"),
        json.as_text(item["language"]).alias("language"),
        json.as_text(item["description"]).alias("description"),
        json.as_text(item["html_url"]).alias("url"),
    )


def commit_entries(pages: DataFrame) -> DataFrame:
    """Parse commits, keeping the first message line and using the author date as commit time."""
    sha = F.col("item.sha")
    message = F.col("item.commit.message")
    raw_author = F.col("item.commit.author")
    author_name = F.col("author.name")
    author_date = F.col("author.date")
    fault = _fault_reason(
        has_key=json.is_text(sha),
        required=[message],
        has_good_values=json.is_text(message)
        & (json.is_missing_or_null(raw_author) | F.isnotnull("author"))
        & _all_blank_or_valid(json.is_text, [author_name])
        & (F.isnotnull("committed_at") | json.is_missing_or_null(author_date)),
    )
    return (
        explode_items(parse_listing_pages(pages, COMMIT_ELEMENT))
        .withColumn("author", raw_author.try_cast(COMMIT_AUTHOR))
        .withColumn("committed_at", json.as_timestamp(author_date))
        .select(
            *LISTING_PAGE_KEY,
            "elements",
            "pos",
            fault,
            json.as_text(sha).alias("sha"),
            json.author_or_unknown(author_name).alias("author_name"),
            first_line(json.as_text(message)).alias("message"),
            "committed_at",
        )
    )


def issue_entries(pages: DataFrame) -> DataFrame:
    """Parse issues. The listing includes pull requests, which are flagged and loaded as issues."""
    item = F.col("item")
    texts = [item["title"], item["state"]]
    timestamps = {
        name: json.as_timestamp(item[name]) for name in ("created_at", "closed_at")
    }
    ts_checks = (
        F.isnotnull(name) | json.is_missing_or_null(item[name]) for name in timestamps
    )
    fault = _fault_reason(
        has_key=json.is_long(item["id"]),
        required=[*texts, item["created_at"]],
        has_good_values=reduce(
            and_, ts_checks, _all_blank_or_valid(json.is_text, texts)
        ),
    )
    elements = explode_items(parse_listing_pages(pages, ISSUE_ELEMENT))
    return elements.withColumns(timestamps).select(
        *LISTING_PAGE_KEY,
        "elements",
        "pos",
        fault,
        item["id"].try_cast("bigint").alias("id"),
        json.as_text(item["title"]).alias("title"),
        json.as_text(item["state"]).alias("state"),
        *timestamps,
        (~json.is_missing_or_null(item["pull_request"])).alias("is_pull_request"),
    )


def is_record() -> Column:
    """Return whether an entry holds an element that passed validation."""
    return F.isnotnull("pos") & F.isnull("fault")


def select_valid_records(entries: DataFrame) -> DataFrame:
    """Select valid records. Commits and issues take their repository name from the request."""
    valid_entries = entries.filter(is_record()).drop("elements", "fault")
    return valid_entries.withColumnRenamed("repo", "repo_name")


def select_faults(entries: DataFrame, table_name: str | Column) -> DataFrame:
    """Select each fault's location and reason. ``owner`` and ``repo`` are null for search pages."""
    if "repo" not in entries.columns:
        entries = entries.withColumns(
            dict.fromkeys(("owner", "repo"), F.lit(None).cast("string"))
        )
    return entries.filter(F.isnotnull("fault")).select(
        F.lit(table_name).alias("table_name"),
        *LISTING_PAGE_KEY,
        "pos",
        F.col("fault").alias("reason"),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    # JSON allows duplicate keys (the last value wins), but Spark rejects them by default.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    parsed_cols = {"failed": body.isNull(), "document": json.parse_document(body)}
    return repartition_small_scan(pages, BYTES_PER_TASK).withColumns(parsed_cols)


def _with_page_stats(items: DataFrame) -> DataFrame:
    is_malformed = ~F.col("failed") & F.isnull("items")
    stats = {"elements": F.array_size("items"), "malformed": is_malformed}
    return items.withColumns(stats).drop("failed")


def _all_blank_or_valid(
    is_valid: Callable[[Column], Column], values: Sequence[Column]
) -> Column:
    return reduce(
        and_, (json.is_missing_or_null(value) | is_valid(value) for value in values)
    )


def _fault_reason(
    has_key: Column, required: Sequence[Column], has_good_values: Column
) -> Column:
    """Return an entry's first validation error, or null if it has none."""
    return (
        F.when(F.isnull("pos"), F.when(F.col("malformed"), BAD_BODY))
        .when(~has_key, BAD_KEY)
        .when(reduce(or_, (value.isNull() for value in required)), MISSING_FIELD)
        .when(~has_good_values, BAD_VALUE)
        .alias("fault")
    )

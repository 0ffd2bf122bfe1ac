"""Allow or block pages by URL, applying rules first and then a blocklist of any size.

The blocklist is hashed into a blocked Bloom filter. Pages that the filter rules out skip the
blocklist join. Only possible hits are shuffled to an exact hash join that removes false positives.
The implementation uses only built-in Spark functions.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.llm.expressions import ascii_lower
from forgemart.operators.joins import lookup
from forgemart.runtime import spool

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word.
WORDS_PER_BLOCK = 8
# Equivalent to 64 MB. Larger filters are joined on block id without a broadcast hint.
MAX_BROADCAST_BLOCKS = 1_000_000


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    urls_per_block: int = 32,
) -> DataFrame:
    """Evaluate each page's ``url`` against the rules and the blocklist.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``. The longest
    matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked
    when its canonical URL matches that of a ``url`` in ``blocklist``.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. Such URLs are
    ignored in the blocklist. Long URLs are compared in full. Produces one row per page row, even
    with null ids, duplicate pages or duplicate blocklist entries. Empty input produces empty
    output, and an empty blocklist blocks nothing. Other input columns are ignored.

    ``urls_per_block`` trades Bloom filter size against the false positives that reach the join
    (about 0.1% of unlisted rows by default). It never affects the result.
    """
    entries = blocklist.select(canonical_url(F.col("url")).alias("canonical"))
    entries = spool(entries.dropna().distinct())
    parsed = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract("url", URL_PARTS_PATTERN, 1)).alias("host"),
        F.regexp_extract("url", URL_PARTS_PATTERN, 2).alias("path"),
        canonical_url(F.col("url")).alias("canonical"),
    ).fillna("", ["host", "path"])

    probed = probe_bloom_filter(parsed, entries, urls_per_block)
    blocklist_lookup = entries.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    joined_candidates = lookup(
        probed.filter("possible_hit"), blocklist_lookup, "canonical"
    )
    checked_pages = probed.filter("NOT possible_hit").unionByName(
        joined_candidates, allowMissingColumns=True
    )

    rule = _longest_matching_rule(rules)
    is_listed = F.col("listed").isNotNull()
    blocklist_verdict = F.when(is_listed, "block").otherwise("allow")
    return checked_pages.select(
        *("page_id", "host", "path"),
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], blocklist_verdict).alias("verdict"),
        is_listed.alias("listed"),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, credentials, default ports, a leading ``www.`` or ``m.``, duplicate and
    trailing slashes, tracking parameters and the fragment, then sorts the remaining parameters.
    """
    authority, path, query = (
        F.regexp_extract(F.trim(url), URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.lower(F.substring_index(authority, "@", -1))
    host = F.regexp_replace(host, r"^(www|m)\.(?=.*\.)|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(path, r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(authority != "", F.concat_ws("?", F.concat(host, path), query))


def probe_bloom_filter(
    df: DataFrame, entries: DataFrame, urls_per_block: int
) -> DataFrame:
    """Add ``possible_hit`` by probing ``canonical`` against a Bloom filter built from ``entries``.

    False positives are possible, but false negatives are not.
    """
    n_blocks = entries.count() // urls_per_block + 1
    block_id = F.pmod(F.xxhash64(F.lit("block"), "canonical"), F.lit(n_blocks))
    hash_cols = {"block": block_id, "digest": F.xxhash64("canonical")}
    bit_masks = {
        f"word_{i}": F.expr(f"1L << int((digest >> {6 * i}) & 63)")
        for i in range(WORDS_PER_BLOCK)
    }
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    blocks = entries.withColumns(hash_cols).groupBy("block").agg(*word_aggs)
    if n_blocks <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    is_set = (mask.bitwiseAND(F.col(word)) != 0 for word, mask in bit_masks.items())
    all_set = reduce(operator.and_, is_set)
    probed = lookup(df.withColumns(hash_cols), blocks, "block")
    return probed.select(
        *df.columns, F.coalesce(all_set, F.lit(False)).alias("possible_hit")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
        return F.when(matches_host & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_rule)

"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, its other documents are rejected too. Each host's
failure rate is first shrunk towards the mean across hosts using a fitted beta prior, so that small
hosts are not rejected because of sampling noise. Only Spark built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.llm.expressions import let, sanitize_text
from forgemart.llm.joins import anti_join_keys
from forgemart.operators.joins import lookup
from forgemart.runtime import spool

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
# Captures the host from a URL or bare host name, excluding a leading "www.".
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Minimum and maximum prior strength, as pseudo-counts of documents.
PRIOR_STRENGTHS = (2.0, 500.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; any failure counts against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5
    # To be rejected, a host's rate must exceed the limit by this many posterior standard deviations.
    host_confidence: float = 1.645


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the quality metrics, failed rules and host verdict for each input row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than
    once). A document is ``kept`` unless it is too short or too repetitive (``base_failed``) or its
    host is rejected. ``host_col`` names a column of host names or URLs.

    Null texts are treated as empty and fail as too short; long texts are not truncated. Documents
    with a null or empty host skip the host check. Duplicate rows and rows with a null id are each
    counted. Empty input yields empty output. Values exactly at a threshold pass. Other columns are
    ignored.
    """
    return _compute_verdicts(documents, rules, host_col).drop("row_key")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    rejected_keys = (
        _compute_verdicts(documents, rules, host_col)
        .filter("NOT kept")
        .select("row_key")
    )
    return anti_join_keys(documents, _row_key(host_col), rejected_keys.distinct())


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` into a smoothed failure rate and a rejection flag per ``host``.

    A host is rejected if the lower credible bound of its rate exceeds both the threshold and the
    mean across hosts.
    """
    host_counts = spool(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    mean, strength = _fit_beta_prior(host_counts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n") + strength)
    stddev = F.sqrt(F.abs(rate * (1 - rate)) / (F.col("n") + strength + 1))
    is_rejected = rate - rules.host_confidence * stddev > max(
        rules.max_host_failure_rate, mean
    )
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host rates by the method of moments."""
    mean, variance, mean_inverse_n = host_counts.selectExpr(
        "avg(n_failed / n)", "var_pop(n_failed / n)", "avg(1 / n)"
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if mean in (None, 0, 1) or mean_inverse_n == 1:
        return mean or 0.0, max_strength
    # Overdispersion: the between-host variation not explained by sampling noise.
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def _compute_verdicts(
    documents: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    metrics = spool(_compute_metrics(documents, rules, host_col))
    host_verdicts = evaluate_hosts(metrics, rules).drop("n", "n_failed")
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return lookup(metrics, host_verdicts, "host").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~F.col("base_failed") & ~host_rejected).alias("kept"),
        *("failed_rules", "host", "host_failure_rate"),
        host_rejected.alias("host_rejected"),
        "row_key",
    )


def _row_key(host_col: str) -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids by content hash."""
    return F.struct("doc_id", F.xxhash64("text", host_col).alias("content"))


def _compute_metrics(
    documents: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    metrics = documents.select(
        "doc_id",
        _row_key(host_col).alias("row_key"),
        F.nullif(F.regexp_extract(F.lower(host_col), HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
        let(sanitize_text(), _text_counts).alias("counts"),
    ).select("doc_id", "row_key", "host", "counts.*")
    n_words, (min_length, max_length) = F.col("n_words"), rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    base_failed = violations["too_short"] | violations["repetitive"]
    return metrics.withColumns(
        {"base_failed": base_failed, "failed_rules": failed_rules}
    )


def _text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as integers, with the hash in the high bits and the position in the low
    bits. Those with equal hashes are then compared by their words to rule out collisions.
    """

    def encode_trigram(third_word: Column, i: Column) -> Column:
        return F.shiftleft(F.xxhash64(words[i], words[i + 1], third_word), 32) + i

    def decode_trigram(code: Column) -> Column:
        i = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, i + 1, 3)).alias("words"), i.alias("at")
        )

    codes = F.transform(F.slice(words, 3, F.size(words)), encode_trigram)
    candidates = _filter_duplicate_entries(codes, lambda code: F.shiftright(code, 32))
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    word_positions = F.transform(duplicates["at"], lambda i: F.array(i, i + 1, i + 2))
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries with a duplicate ``key``. Sorting the entries must also order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)

"""Extract recurring topics from issue titles.

Titles are too short for mixture models such as LDA to separate topics, so words are clustered
instead. Spark counts co-occurrences in titles, and words that co-occur more often than expected
form a topic, regardless of a title's first word. The number of topics is inferred from the data.
"""

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgemart.functions.text import words
from forgemart.ml.themes import coherence, cluster_words
from forgemart.operators.ordering import quantile, rank_values, top_per_group
from forgemart.runtime import spool, repartition_small_scan, create_summary_df

NO_TOPIC = "(other)"
# Maximum number of terms shown per topic, and their minimum frequency relative to its top term.
NUM_TOP_TERMS = 5
MIN_TERM_SHARE = 0.2
# Long titles add spurious pairs, so they are down-weighted to count like a title of this many words.
FOCUSED_WORDS = 8
METRIC_COLUMNS = ("issue_id", "is_closed", "days_to_close")


def title_topics(issues: DataFrame, vocabulary_size: int = 1000) -> DataFrame:
    """Return the top terms, coherence, volume and closure metrics per topic of the staged issues.

    Topics are built from the ``vocabulary_size`` most salient words and named after their most
    salient word. Each issue is assigned to the single topic with the most words in its title. Ties
    go to the topic with the more salient word, and unmatched issues are assigned to ``(other)``.
    """
    tokens = repartition_small_scan(issues).withColumn(
        "tokens", F.array_distinct(words("title"))
    )
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", caseSensitive=True)
    tokenized = spool(remover.transform(tokens).select("words", *METRIC_COLUMNS))
    n_issues = tokenized.count()
    vocabulary = _build_vocabulary(tokenized, vocabulary_size)
    vocab_col = F.split(F.lit(" ".join(vocabulary)), " ")
    word_ids = F.transform(
        "words", lambda word: F.array_position(vocab_col, word).cast("int") - 1
    )
    indexed = spool(
        tokenized.withColumn("numbers", F.sort_array(F.array_remove(word_ids, -1)))
    )

    cooccurrence, n_titles = _cooccurrence_matrix(indexed, len(vocabulary))
    labels = cluster_words(cooccurrence, n_titles)
    with_themes = indexed.withColumn("themes", _lookup_themes(labels))
    topic_name = F.coalesce(
        F.get(vocab_col, _most_common_theme(F.col("themes"))), F.lit(NO_TOPIC)
    )
    # Materialize the topics; otherwise a filter on them recomputes a title's themes for every word.
    assignments = spool(
        with_themes.select(topic_name.alias("topic"), "words", *METRIC_COLUMNS)
    )
    topic_masks = {vocabulary[label]: labels == label for label in np.unique(labels)}
    score_rows = [
        {
            "topic": topic,
            "coherence": coherence(cooccurrence[np.ix_(mask, mask)], n_titles),
        }
        for topic, mask in topic_masks.items()
    ]
    scores = create_summary_df(
        issues.sparkSession, score_rows, "topic string, coherence double"
    )

    metrics = (
        rank_values(
            assignments.select("topic", *METRIC_COLUMNS),
            ["topic"],
            "days_to_close",
            ["issue_id"],
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("issues"),
            (F.count("*") / max(n_issues, 1)).alias("issue_share"),
            F.count_if("is_closed").alias("closed_issues"),
            (F.count_if("is_closed") / F.count("*")).alias("closure_rate"),
            quantile("days_to_close", 0.5).alias("median_days_to_close"),
            quantile("days_to_close", 0.9).alias("p90_days_to_close"),
        )
    )
    summary = _top_terms(assignments).join(metrics, "topic", "right")
    return summary.join(F.broadcast(scores), "topic", "left")


def _build_vocabulary(tokenized: DataFrame, size: int) -> list[str]:
    """Return up to ``size`` words that appear in at least two titles, most salient first.

    The nth word of a title adds 1/n to that word's salience.
    """
    top_words = (
        tokenized.select(F.posexplode("words").alias("place", "word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("titles"),
            F.expr("sum(1000000 DIV (place + 1)) AS salience"),
        )
        .filter("titles > 1")
        .orderBy(F.desc("salience"), "word")
        .take(size)
    )
    return [row.word for row in top_words]


def _cooccurrence_matrix(indexed: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """Return the weighted co-occurrence matrix of ``size`` words and the total title weight."""
    weight = F.pow(
        FOCUSED_WORDS / F.greatest(F.size("numbers"), F.lit(FOCUSED_WORDS)), 2
    )
    # Use decimals so that sums do not depend on aggregation order.
    weighted = indexed.select("numbers", weight.cast("decimal(8, 7)").alias("weight"))
    total_weight = F.sum("weight").cast("double")
    pairs = weighted.withColumn("a", F.explode("numbers")).withColumn(
        "b", F.explode("numbers")
    )
    a, b, pair_weights = (
        pairs.filter("a <= b").groupBy("a", "b").agg(total_weight).toArrow().columns
    )
    cooccurrence = np.zeros((size, size))
    cooccurrence[a, b] = cooccurrence[b, a] = pair_weights
    return cooccurrence, weighted.select(total_weight).first()[0] or 0.0


def _lookup_themes(labels: np.ndarray) -> Column:
    labels_col = F.from_json(F.lit(str(labels.tolist())), "array<int>")
    return F.transform("numbers", lambda word_id: labels_col[word_id])


def _most_common_theme(themes: Column) -> Column:
    def score_theme(theme: Column, index: Column) -> Column:
        n_words = F.size(themes) - F.size(F.array_remove(themes, theme))
        return F.struct(
            n_words.alias("words"), (-index).alias("salience"), theme.alias("theme")
        )

    return F.array_max(F.transform(themes, score_theme))["theme"]


def _top_terms(assignments: DataFrame) -> DataFrame:
    counts = (
        assignments.withColumn("word", F.explode("words"))
        .groupBy("topic", "word")
        .count()
    )
    top_words = top_per_group(
        counts, ["topic"], [F.desc("count"), "word"], NUM_TOP_TERMS, "place"
    )
    share = F.col("count") / F.max("count").over(Window.partitionBy("topic"))
    frequent_words = top_words.withColumn("share", share).filter(
        F.col("share") >= MIN_TERM_SHARE
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return frequent_words.groupBy("topic").agg(
        F.array_join(sorted_words, ", ").alias("top_terms")
    )

"""Predict whether and when an issue closes, from its title and its repository.

Both models combine a linear model on title words with a per-repository offset. The offset is
estimated from the repository's residuals and shrunk towards 0 when it has few issues. Offsets are
joined from a lookup table, so model size does not grow with the number of repositories.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgemart.functions.dates import timestamp_literal
from forgemart.functions.text import words
from forgemart.operators.joins import lookup
from forgemart.runtime import checkpoint, repartition_small_scan

HORIZON_DAYS = 30

WORD_BUCKETS = 1 << 15
TRAINING_PARAMS = {"regParam": 0.02, "tol": 1e-6}
# Training normally stops at the tolerance. This limit only guards against non-convergence.
MAX_ITERATIONS = 1000
# Shrinkage prior: each repository's offset includes this many pseudo-issues with zero residual.
PRIOR_ISSUES = 5
# Distributed floating-point sums vary slightly between runs; round for reproducible results.
DECIMALS = 6


def predict_closure_probabilities(
    issues: DataFrame,
    start: datetime,
    end: datetime,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the 30-day closure probability of staged issues created in ``[start, end)``.

    Trains on issues whose 30-day horizon ended before ``start``.
    """
    created_at = F.col("created_at")
    closed_in_horizon = (F.col("days_to_close") <= HORIZON_DAYS).eqNullSafe(True)
    is_train = created_at < timestamp_literal(start - timedelta(days=HORIZON_DAYS))
    is_holdout = (created_at >= timestamp_literal(start)) & (
        created_at < timestamp_literal(end)
    )
    train = _training_set(issues.filter(is_train), closed_in_horizon.cast("double"))
    holdout = _with_features(issues.filter(is_holdout))

    n_total, n_closed = train.select(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < n_closed < n_total:
        model = LogisticRegression(
            family="binomial", maxIter=max_iterations, **TRAINING_PARAMS
        ).fit(train)
        predicted = vector_to_array("probability")[1]
        # One Newton step on the log odds; an issue with p = 0.5 has Fisher information 1/4.
        information = F.sum(predicted * (1 - predicted)) + PRIOR_ISSUES / 4
        offset = F.sum(F.col("label") - predicted) / information
        holdout = _with_offsets(
            model.transform(holdout), model.transform(train), offset
        )
        probability = 1 / (
            1 + F.exp(-vector_to_array("rawPrediction")[1] - F.col("offset"))
        )
    else:
        probability = F.lit((n_closed + 1) / (n_total + 2))
    return holdout.select(
        "issue_id",
        closed_in_horizon.alias(f"closed_in_{HORIZON_DAYS}d"),
        F.round(probability, DECIMALS).alias("probability"),
    )


def predict_closing_times(
    issues: DataFrame, start: datetime, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Predict days to close for staged issues created at or after ``start``.

    Trains on ln(1 + days) for issues closed before ``start``, so predictions reflect a typical
    duration rather than a mean dominated by a few long-running issues.
    """
    days = F.col("days_to_close")
    is_train = (F.col("closed_at") < timestamp_literal(start)) & (days >= 0)
    train = _training_set(issues.filter(is_train), F.log1p(days))
    holdout = _with_features(
        issues.filter(F.col("created_at") >= timestamp_literal(start))
    )

    min_label, max_label = train.select(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        model = LinearRegression(
            solver="l-bfgs", maxIter=max_iterations, **TRAINING_PARAMS
        ).fit(train)
        offset = F.sum(F.col("label") - F.col("prediction")) / (
            F.count("*") + PRIOR_ISSUES
        )
        holdout = _with_offsets(
            model.transform(holdout), model.transform(train), offset
        )
        predicted = F.greatest(
            F.expm1(F.col("prediction") + F.col("offset")), F.lit(0.0)
        )
    else:
        predicted = F.expm1(F.lit(min_label or 0.0))
    return holdout.select(
        "issue_id",
        days.alias("actual_days"),
        F.round(predicted, DECIMALS).alias("predicted_days"),
    )


def _with_features(issues: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        repartition_small_scan(issues).withColumn("words", words("title"))
    )


def _training_set(issues: DataFrame, label: Column) -> DataFrame:
    """Build the training set, checkpointed so that repeated passes tokenize titles only once."""
    return checkpoint(
        _with_features(issues).select("repo_name", "features", label.alias("label"))
    )


def _with_offsets(holdout: DataFrame, train: DataFrame, offset: Column) -> DataFrame:
    offsets = train.groupBy("repo_name").agg(offset.alias("offset"))
    return lookup(holdout, offsets, "repo_name").fillna(0.0, ["offset"])

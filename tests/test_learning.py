"""Tests that ML models beat baselines on holdout data, avoid leakage, and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forgemart.clocks import FORECAST_START, HOLDOUT_END, HOLDOUT_START
from forgemart.ml import queries
from forgemart.runtime import union_all
from forgemart.schemas import RAW_COMMITS, RAW_ISSUES, RAW_REPOS
from forgemart.statements import statement
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.odd_data import make_edge_case_tables
from tests.samples import at, write_inputs
from tests.sessions import get_plan

EDGE_CASE_TABLES = make_edge_case_tables(seed=7)


@pytest.fixture(scope="module")
def usual(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


def run_statement(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement(name), data_dir).to_pandas()


def repos_by_author(commits: pd.DataFrame) -> dict[str, set]:
    return (
        commits.dropna(subset="repo_name")
        .groupby("author_name")
        .repo_name.agg(set)
        .to_dict()
    )


def collect_recommendations(spark, data_dir: str) -> dict[str, list]:
    recommendations = defaultdict(list)
    for author, rank, repo in sorted(
        collect_rows(queries.recommend_repos(spark, data_dir))
    ):
        recommendations[author].append(repo)
        assert rank == len(recommendations[author])
    return recommendations


def test_closure_model_meets_auc_threshold(spark, usual):
    scored = queries.predict_issue_closure(spark, usual).toArrow().to_pandas()
    num_closed = scored.closed_in_30d.sum()
    num_issues = len(scored)
    mean_rank = scored.probability.rank()[scored.closed_in_30d].mean()
    auc = (mean_rank - (num_closed + 1) / 2) / (num_issues - num_closed)
    assert auc >= 0.7


def test_closure_model_does_not_leak_holdout_labels(spark, odd, inputs):
    def is_holdout(issue):
        return issue[4] is not None and HOLDOUT_START <= issue[4] < HOLDOUT_END

    issues = EDGE_CASE_TABLES[RAW_ISSUES]
    all_closed = [
        (*row[:3], "closed", row[4], row[4]) if is_holdout(row) else row
        for row in issues
    ]
    write_inputs(inputs, {RAW_ISSUES: all_closed})
    predictions = collect_rows(queries.predict_issue_closure(spark, odd))
    assert_same_rows(
        queries.predict_issue_closure(spark, inputs),
        [(row[0], True, row[2]) for row in predictions],
    )
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    labels = [
        (
            issue_id,
            closed_at is not None and closed_at - created_at <= timedelta(days=30),
        )
        for issue_id, _, _, _, created_at, closed_at, _ in filter(is_holdout, issues)
    ]
    assert_same_rows([row[:2] for row in predictions], labels)


def test_days_to_close_model_beats_median_baseline(spark, usual):
    issues = run_statement("stg_issues", usual)
    train_days = issues.days_to_close[issues.closed_at < HOLDOUT_START]
    median = train_days[train_days >= 0].median()
    scored = queries.predict_days_to_close(spark, usual).toArrow().to_pandas()
    scored = scored[scored.actual_days >= 0]

    def log_mae(predicted):
        return (np.log1p(predicted) - np.log1p(scored.actual_days)).abs().mean()

    assert log_mae(scored.predicted_days) <= 0.9 * log_mae(median)


def test_issue_models_use_both_title_and_repo_features(spark, inputs):
    created_at = at("2023-01-01")
    history = [
        ("keen", "typo", 1),
        ("keen", "idea", 20),
        ("idle", "typo", 20),
        ("idle", "idea", 300),
    ]
    issues = [
        (issue_id, repo, title, "closed", created_at, created_at + timedelta(days))
        for issue_id, (repo, title, days) in enumerate(history * 20, start=10)
    ]
    holdout = [
        ("keen", "Typo!"),
        ("unseen", "typo"),
        (None, None),
        (None, "idea"),
        ("idle", "idea"),
    ]
    issues += [
        (issue_id, *issue, "open", HOLDOUT_START)
        for issue_id, issue in enumerate(holdout)
    ]
    write_inputs(inputs, {RAW_ISSUES: issues})

    probabilities = [
        row[2]
        for row in sorted(collect_rows(queries.predict_issue_closure(spark, inputs)))
    ]
    days = [
        row[2]
        for row in sorted(collect_rows(queries.predict_days_to_close(spark, inputs)))
    ]
    assert len(probabilities) == len(days) == len(holdout)
    assert (np.diff(probabilities) < 0).all() and (np.diff(days) > 0).all()


def test_predicts_finite_days_to_close_for_every_new_issue(large, odd):
    predictions = collect_rows(queries.predict_days_to_close(large, odd))
    new_ids = [
        row[0]
        for row in EDGE_CASE_TABLES[RAW_ISSUES]
        if row[4] is not None and row[4] >= HOLDOUT_START
    ]
    assert sorted(row[0] for row in predictions) == sorted(new_ids)
    assert all(math.isfinite(days) and days >= 0 for _, _, days in predictions)


def test_forecast_beats_four_week_mean_baseline(spark, usual):
    daily_counts = (
        run_statement("stg_commits", usual)
        .committed_at.dt.tz_convert("UTC")
        .dt.date.value_counts()
    )
    counts = [
        daily_counts.get(FORECAST_START + timedelta(days), 0) for days in range(-28, 28)
    ]
    _, actual, forecast = zip(
        *sorted(collect_rows(queries.forecast_commit_velocity(spark, usual)))
    )
    assert list(actual) == counts[28:]

    def mae(predicted):
        return np.abs(np.array(actual) - predicted).mean()

    assert mae(forecast) <= 0.7 * mae(np.mean(counts[:28]))


def test_forecast_reproduces_weekly_seasonality(spark, inputs):
    weekly_pattern = [5, 4, 3, 0, 0, 1, 2]
    start = at(f"{FORECAST_START} 23:59:59")
    timestamps = [
        start + timedelta(day)
        for day in range(-140, 0)
        for _ in range(weekly_pattern[day % 7])
    ]
    timestamps += [None, at("1970-01-01"), at("2036-01-01")]
    write_inputs(inputs, {RAW_COMMITS: [{"committed_at": ts} for ts in timestamps]})
    forecast = [
        row[2]
        for row in sorted(collect_rows(queries.forecast_commit_velocity(spark, inputs)))
    ]
    assert forecast == pytest.approx(weekly_pattern * 4, abs=0.01)


def test_forecast_and_recommendations_do_not_leak_future_data(spark, odd, inputs):
    future_commits = [
        (f"later {day}", "z", "busy", "", at(f"2025-01-0{day}")) for day in range(1, 9)
    ]
    write_inputs(inputs, {RAW_COMMITS: EDGE_CASE_TABLES[RAW_COMMITS] + future_commits})
    forecasts = (
        queries.forecast_commit_velocity(spark, data_dir) for data_dir in (odd, inputs)
    )
    assert_same_rows(*(forecast.drop("actual_commits") for forecast in forecasts))
    assert collect_recommendations(spark, odd) == collect_recommendations(spark, inputs)


def test_recommendations_meet_hit_rate_threshold(spark, usual):
    commits = run_statement("named_commits", usual)
    train = repos_by_author(commits[commits.committed_at < HOLDOUT_START])
    holdout = repos_by_author(commits[commits.committed_at >= HOLDOUT_START])
    known_repos = set().union(*train.values())
    recommendations = collect_recommendations(spark, usual)
    relevant = {
        author: (holdout.get(author, set()) - seen) & known_repos
        for author, seen in train.items()
    }
    hits = [
        not repos.isdisjoint(recommendations[author])
        for author, repos in relevant.items()
        if repos
    ]
    assert np.mean(hits) >= 0.35


def test_recommends_up_to_five_unseen_repos_per_author(large, odd):
    commits = run_statement("named_commits", odd)
    train = repos_by_author(commits[commits.committed_at < HOLDOUT_START])
    known_repos = set().union(*train.values())
    recommendations = collect_recommendations(large, odd)
    assert set(recommendations) <= set(train)
    for author, seen in train.items():
        assert len(set(recommendations[author]) & (known_repos - seen)) == len(
            recommendations[author]
        )
        assert len(recommendations[author]) == min(5, len(known_repos - seen))


def test_recommendations_match_brute_force_scoring(large, inputs):
    rng = random.Random(9)
    repos = [f"r{i}" for i in range(60)]
    histories = {
        f"a{i}": rng.sample(repos, rng.choice([1, 2, 9, 30, 58])) for i in range(50)
    }
    commits = [
        (f"{author} {repo}", repo, author, "", at("2024-01-01") + timedelta(day))
        for author, history in histories.items()
        for day, repo in enumerate(history)
    ]
    author_counts = Counter(repo for history in histories.values() for repo in history)
    transitions = Counter(
        frozenset(pair) for history in histories.values() for pair in pairwise(history)
    )

    def recommend_brute_force(history):
        def sort_key(repo):
            affinity = max(
                transitions[frozenset((seen, repo))] / author_counts[seen]
                for seen in history
            )
            return -affinity, -author_counts[repo], repo

        return sorted(set(author_counts) - set(history), key=sort_key)[:5]

    recommendations = collect_recommendations(
        large, write_inputs(inputs, {RAW_COMMITS: commits})
    )
    assert recommendations == {
        author: recommend_brute_force(history) for author, history in histories.items()
    }


def test_clusters_are_compact_and_deterministic(spark, large, usual):
    clusters = queries.cluster_repos(spark, usual).toArrow()
    assert_same_rows(queries.cluster_repos(large, usual), clusters)

    metrics = run_statement("repo_scorecard", usual).set_index("repo_id").sort_index()
    metrics["issues"] = metrics.closed_issues + metrics.open_issues
    metrics = metrics[["commits", "authors", "issues", "closure_rate", "stars"]].fillna(
        0
    )
    repos = clusters.to_pandas().set_index("repo_id").sort_index()
    assert np.allclose(repos.drop(columns="cluster_id"), metrics.drop(columns="stars"))

    features = np.log1p(metrics.clip(lower=0)).assign(closure_rate=metrics.closure_rate)
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(repos.cluster_id).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == repos.cluster_id).mean() >= 0.95
    inertia = distances[np.arange(len(repos)), repos.cluster_id].sum()
    assert inertia <= 0.5 * (scaled.to_numpy() ** 2).sum()


def test_repos_with_identical_features_form_one_cluster(spark, inputs):
    write_inputs(inputs, {RAW_REPOS: [(1, "a"), (2, None, None, -4)]})
    expected = [(repo_id, 0, 0, 0, 0.0, 0) for repo_id in (1, 2)]
    assert_same_rows(queries.cluster_repos(spark, inputs), expected)


def test_topic_model_recovers_synthetic_topics(spark, inputs):
    created_at = at("2024-01-01")
    titles = [(f"Crash in the part{i}", 1) for i in range(5)]
    titles += [(f"The DOCS of page{i}", 10 * i) for i in range(5)]
    titles += [(None, None), ("", None), ("unheard of", 3)]
    issues = [
        (
            issue_id,
            "a",
            title,
            "open",
            created_at,
            None if days is None else created_at + timedelta(days),
        )
        for issue_id, (title, days) in enumerate(titles)
    ]
    topics = queries.issue_topics(spark, write_inputs(inputs, {RAW_ISSUES: issues}))
    assert_same_rows(
        topics.select("topic", "issues", "closed_issues", "median_days_to_close"),
        [("crash", 5, 5, 1.0), ("docs", 5, 5, 20.0), ("(other)", 3, 1, 3.0)],
    )


def test_related_titles_share_topic_regardless_of_first_word_or_frequency(
    spark, inputs
):
    rng = random.Random(3)
    titles = [
        f"{rng.choice(['Crash', 'Error', 'Regression'])} in parser" for _ in range(180)
    ]
    for vocabulary in (
        "typo docs guide readme wording",
        "slow memory latency cpu profile",
    ):
        titles += [" ".join(rng.sample(vocabulary.split(), 3)) for _ in range(60)]
    issues = [
        (issue_id, "a", f"{title} please") for issue_id, title in enumerate(titles)
    ]
    topics = queries.issue_topics(
        spark, write_inputs(inputs, {RAW_ISSUES: issues})
    ).collect()
    assert sorted(topic.issues for topic in topics) == [60, 60, 180]
    assert "parser" in {topic.topic for topic in topics}
    assert all(topic.coherence > 0.25 for topic in topics)


def test_forecast_uses_full_commit_history(spark, inputs):
    old_timestamp = at(f"{FORECAST_START}") - timedelta(weeks=300)
    write_inputs(inputs, {RAW_COMMITS: [{"committed_at": old_timestamp}]})
    forecast = [
        row[2]
        for row in sorted(collect_rows(queries.forecast_commit_velocity(spark, inputs)))
    ]
    assert [day for day, commits in enumerate(forecast) if commits > 0] == [
        0,
        7,
        14,
        21,
    ]


def test_long_title_outliers_do_not_merge_topics(spark, usual):
    topics = queries.issue_topics(spark, usual).collect()
    assert max(topic.issue_share for topic in topics) < 0.2
    assert {"feature, request", "please, support"} <= {
        topic.top_terms for topic in topics
    }


def test_recommends_unseen_repos_when_author_has_seen_top_candidates(spark, inputs):
    interactions = [(f"solo-{i}", i) for i in range(60)]
    interactions += [("busy", i) for i in range(50)]
    commits = [
        (f"{author}-{i}", f"r{i:02}", author, "", HOLDOUT_START - timedelta(99), None)
        for author, i in interactions
    ]
    write_inputs(inputs, {RAW_COMMITS: commits})
    recommendations = collect_recommendations(spark, inputs)
    assert recommendations["busy"] == ["r50", "r51", "r52", "r53", "r54"]
    assert recommendations["solo-20"] == ["r19", "r21", "r00", "r01", "r02"]


def test_candidate_generation_avoids_partition_skew_on_hot_repo(
    large, inputs, monkeypatch
):
    interactions = [(f"fan-{i}", "hub") for i in range(1000)]
    interactions += [(f"fan-{i}", f"r{i:02}") for i in range(12)]
    commits = [
        (f"{author} {repo}", repo, author, "", at("2024-01-01"))
        for author, repo in interactions
    ]
    partition_sizes = []

    def union_all_spy(dfs):
        for candidates in dfs:
            if "place" in candidates.columns:
                sizes = candidates.groupBy(F.spark_partition_id()).count()
                partition_sizes.extend(size for _, size in sizes.collect())
        return union_all(dfs)

    monkeypatch.setattr("forgemart.operators.joins.JOINED_ROWS_PER_TASK", 1000)
    monkeypatch.setattr("forgemart.ml.recommend.union_all", union_all_spy)
    recommendations = collect_recommendations(
        large, write_inputs(inputs, {RAW_COMMITS: commits})
    )
    assert sum(partition_sizes) > 20_000 and max(partition_sizes) < 2500
    assert len(recommendations) == 1000 and recommendations["fan-1"] == [
        "r00",
        "r02",
        "r03",
        "r04",
        "r05",
    ]


def test_hot_topic_metrics_do_not_recompute_topic_assignments(spark, large, inputs):
    created_at = at("2024-01-01")
    titles = ["Crash in parser"] * 41 + ["Typo in docs"] * 11 + [None]
    issues = [
        (issue_id, "a", title, "closed", created_at, created_at + timedelta(issue_id))
        for issue_id, title in enumerate(titles)
    ]
    topics = queries.issue_topics(large, write_inputs(inputs, {RAW_ISSUES: issues}))
    assert "lambdafunction" not in get_plan(topics)
    assert_same_rows(
        topics.select("topic", "issues", "median_days_to_close"),
        [("crash", 41, 20.0), ("typo", 11, 46.0), ("(other)", 1, 52.0)],
    )
    assert_same_rows(topics, queries.issue_topics(spark, inputs))

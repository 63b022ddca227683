"""Invariant and brute-force checks for reports that depend on model training, randomness or sketches."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, connect, run_reference_query
from tests.samples import AS_OF, days_ago, make_watch_report, collect_sorted_tuples
from topicloom import AlsSettings, statements
from topicloom.config import ALS, RECENCY, TFIDF
from topicloom.day import Day
from topicloom.functions.days import landing_cutoff
from topicloom.plans import (
    REPORTS,
    audiences,
    audits,
    profiles,
    publishing,
    serving,
    viewing,
)


def collect_sets_by_key(arrow_table, key_col: str, value_col: str) -> dict[str, set]:
    values_by_key = defaultdict(set)
    for row in arrow_table.to_pylist():
        values_by_key[row[key_col]].add(row[value_col])
    return values_by_key


def assert_topics_match_preferences(
    topics,
    data_dir: str,
    history_filter: str = f"watch_day BETWEEN '{days_ago(89)}' AND '{AS_OF}'",
) -> None:
    """Assert that ALS topics satisfy the model's invariants for the filtered history and reflect user preferences."""
    picks_by_user = collect_sets_by_key(topics.toArrow(), "user_id", "tag_name")
    user_titles_sql = f"SELECT DISTINCT user_id, unnest(title_ids) FROM watch_history WHERE user_id NOT NULL AND {history_filter}"
    active_users = (
        connect(data_dir)
        .sql(
            f"SELECT user_id FROM ({user_titles_sql}) GROUP BY user_id HAVING count(*) >= 3"
        )
        .fetchall()
    )
    assert picks_by_user.keys() == {user for (user,) in active_users}
    assert max(map(len, picks_by_user.values())) <= 10
    assert topics.where(
        "NOT tag_score BETWEEN 0 AND 1e6 OR model <> 'ALS' OR tag_id IS NULL"
    ).isEmpty()
    watched_tags = collect_sets_by_key(
        run_reference_query(data_dir, "user_tag_scores"), "user_id", "tag"
    )
    users = sorted(picks_by_user)
    same_user_overlap = sum(
        len(picks_by_user[user] & watched_tags[user]) for user in users
    )
    assert same_user_overlap > 1.3 * sum(
        len(picks_by_user[user] & watched_tags[other])
        for user, other in zip(users, users[1:] + users[:1])
    )


def test_daily_dump_contains_all_three_models(spark, medium_data):
    topics_df = publishing.daily_topic_dump(spark, medium_data)
    assert collect_sorted_tuples(topics_df.select("model", "day").distinct()) == [
        (ALS, AS_OF),
        (RECENCY, AS_OF),
        (TFIDF, AS_OF),
    ]
    for model, query_name in ((TFIDF, "tfidf_topics"), (RECENCY, "recency_topics")):
        assert_same_rows(
            topics_df.where(F.col("model") == model).drop("day"),
            run_reference_query(medium_data, query_name),
        )
    assert_topics_match_preferences(topics_df.where(F.col("model") == ALS), medium_data)


def test_nightly_publish_respects_landing_cutoff(spark, sample_data, monkeypatch):
    monkeypatch.setattr(
        publishing,
        "run_night",
        partial(publishing.run_night, als=AlsSettings(iterations=1)),
    )
    topics_df = publishing.nightly_load_and_publish(spark, sample_data)
    for run_date in (days_ago(1), AS_OF, days_ago(-1)):
        pipeline = Day(
            spark,
            sample_data,
            run_date,
            als=AlsSettings(iterations=1),
            landed_before=landing_cutoff(run_date),
        )
        for model in (TFIDF, RECENCY, ALS) if run_date == AS_OF else (TFIDF,):
            assert_same_rows(
                topics_df.where(f"day = '{run_date}' AND model = '{model}'").drop(
                    "day"
                ),
                pipeline.published(model),
            )


def test_segments_converge_and_centroids_match_final_assignments(
    spark, medium_data, tmp_path
):
    rows = sorted(
        profiles.user_taste_segments(spark, medium_data, output=str(tmp_path)).collect()
    )
    served = collect_sets_by_key(
        run_reference_query(medium_data, "min_title_users"), "user_id", "user_id"
    )
    scores = (
        run_reference_query(medium_data, "user_tag_scores")
        .to_pandas()
        .query("score != 0 and user_id in @served.keys()")
    )
    score_matrix = scores.pivot(index="user_id", columns="tag", values="score").fillna(
        0
    )
    assert [row.user_id for row in rows] == list(score_matrix.index)

    vectors = score_matrix.to_numpy() / np.linalg.norm(
        score_matrix, axis=1, keepdims=True
    )
    segments, assignments = np.unique(
        [row.segment for row in rows], return_inverse=True
    )
    centroids = np.array(
        [vectors[assignments == index].mean(axis=0) for index in range(len(segments))]
    )
    squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert 10 <= len(segments) and set(segments) <= set(range(20))
    assert np.allclose(
        [row.squared_distance for row in rows],
        squared_distances[np.arange(len(rows)), assignments],
    )
    assert [row.segment_tag for row in rows] == list(
        score_matrix.columns[centroids.argmax(axis=1)[assignments]]
    )
    assert [row.tags for row in rows] == list((vectors != 0).sum(axis=1))
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert spark.read.parquet(str(tmp_path)).count() == np.count_nonzero(centroids)


def test_jitter_is_uniform_and_deterministic_per_seed(spark, medium_data):
    first_run, same_seed_run, other_seed_run = (
        collect_sorted_tuples(serving.topic_score_jitter(spark, medium_data, seed=seed))
        for seed in (1, 1, 2)
    )
    assert (
        first_run == same_seed_run != other_seed_run
        and len(first_run) == run_reference_query(medium_data, "tfidf_picks").num_rows
    )
    jitter = np.array([jittered - score for *_, score, jittered in first_run])
    assert 0.01 - 1e-9 <= jitter.min() and jitter.max() <= 0.10 + 1e-9
    assert abs(jitter.mean() - 0.055) < 0.13 / math.sqrt(len(jitter))
    bin_fractions = np.histogram(jitter, 3, (0.01, 0.1))[0] / len(jitter)
    assert np.abs(bin_fractions - 1 / 3).max() < 2.5 / math.sqrt(len(jitter))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    long_tail_reports = [
        make_watch_report(f"u{n}", [f"t{n}", None, ["", "hit", f"x{n}"][n % 3]], n % 80)
        for n in range(60_000)
    ]
    heavy_user_reports = [
        make_watch_report("", [f"s{n}" for n in range(300)], 1),
        make_watch_report("nearly", ["hit"] * 100, 2),
    ]
    history = (
        long_tail_reports
        + heavy_user_reports
        + [
            make_watch_report("old", ["hit"] * 999, 90),
            make_watch_report(None, ["hit"], 3),
        ]
    )
    rows = collect_sorted_tuples(
        viewing.approx_heavy_hitters(
            spark, samples.write(tmp_path, watch_history=history)
        )
    )
    exact_counts = {("title", ""): 20_000, ("title", "hit"): 20_100, ("user", ""): 300}
    assert [row[:2] for row in rows] == sorted(exact_counts)
    assert all(
        total == 120_400 and abs(plays - exact_counts[kind, name]) <= 120
        for kind, name, plays, total in rows
    )


@pytest.mark.parametrize("data", ["medium_data", "sample_data"])
def test_reach_estimates_are_close_to_exact_distinct_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reach_sql = f"""
        SELECT kind, name, unnest([15, 90]),
               unnest([count(DISTINCT user_id) FILTER (is_recent), count(DISTINCT user_id)])
        FROM ({statements.build_statement("user_titles")}) JOIN ({statements.build_statement("title_topics")}) USING (title_id)
        GROUP BY kind, name"""
    exact_counts = {
        tuple(key): count
        for *key, count in connect(data_dir).sql(reach_sql).fetchall()
        if count
    }
    estimates = {
        tuple(key): count
        for *key, count in audiences.approx_topic_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= 0.05 * count
        for key, count in exact_counts.items()
    )


def test_hash_collisions_are_found_within_each_kind(spark, tmp_path):
    ids_df = spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    ids_by_hash_df = ids_df.groupBy(F.hash("id")).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    hash_value, (a, b) = ids_by_hash_df.where("size(ids) = 2").first()
    history = [
        make_watch_report(a, [a, "x", "y"], 1),
        make_watch_report(b, ["x", "y", "z", "w"], 1),
        make_watch_report("short", [b], 1),
    ]
    data_dir = samples.write(tmp_path, watch_history=history)
    assert collect_sorted_tuples(audits.hashed_id_collisions(spark, data_dir)) == [
        ("user", a, hash_value, 2, 3),
        ("user", b, hash_value, 2, 4),
    ]
    assert collect_sorted_tuples(
        Day(spark, data_dir, AS_OF).interactions.users, "user_id", "user_index"
    ) == [(a, 0), (b, 1)]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("approx_heavy_hitters", 0),
        ("approx_topic_reach", 0),
        ("user_taste_segments", 0),
    ],
)
def test_reports_handle_empty_history_window(spark, sample_data, name, rows):
    assert REPORTS[name](spark, sample_data, as_of=days_ago(500)).count() == rows

"""Tests that aggregating only candidate topics yields the same picks as aggregating full profiles."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import create_df
from topicloom import Rules
from topicloom.operators import picks, profiles
from topicloom.operators.index import TopicIndex
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING, Lookup
from topicloom.sources.scratch import materialize

TOPICS_TYPE = "array<struct<topic: bigint, pairings: bigint>>"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def index(spark) -> TopicIndex:
    rng = random.Random(0)

    def sample_topics(start_id: int) -> list[tuple]:
        return [
            (topic, rng.randint(1, 4))
            for topic in rng.sample(range(start_id, start_id + 100), 5)
        ]

    titles = [
        (f"t{number}", sample_topics(0), sample_topics(100)) for number in range(60)
    ]
    names = [
        (topic, "tag" if topic < 100 else "person", f"n{topic * 7 % 200}")
        for topic in range(200)
    ]
    return TopicIndex(
        Lookup.of(
            create_df(
                spark,
                titles,
                f"title_id string, tag {TOPICS_TYPE}, person {TOPICS_TYPE}",
            )
        ),
        materialize(create_df(spark, names, "topic bigint, kind string, name string")),
    )


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(1)
    title_counts = {f"u{number}": 20 for number in range(30)} | {
        "": 2,
        "one": 1,
        "giant": 64,
    }
    rows = [
        (user, f"t{n}", rng.random() < 0.2)
        for user, count in title_counts.items()
        for n in rng.sample(range(64), count)
    ]
    return materialize(
        create_df(spark, rows, "user_id string, title_id string, is_recent boolean")
    )


@pytest.fixture(scope="module")
def weights(index):
    tags_df = index.names.filter(F.col("topic") < 90)
    return tags_df.select(
        F.col("name").alias("tag"), (F.col("topic") % 5 / 2 - 0.5).alias("idf")
    )


@pytest.mark.parametrize(
    ("is_small", "pairs_per_task"), [(True, 1000), (True, 40), (False, 40)]
)
def test_candidate_profile_prunes_rows_and_retains_top_topics(
    configure, monkeypatch, index, pairs, weights, is_small, pairs_per_task
):
    rules = Rules()
    full_profile_df = profiles.with_scores(
        profiles.term_frequencies(pairs, index, 1, rules.min_titles), index, weights
    )
    configure(ARROW_BATCH_SIZE_KEY, 7)
    monkeypatch.setattr(profiles, "PAIRS_PER_TASK", pairs_per_task)
    index = replace(index, titles=replace(index.titles, is_small=is_small))
    candidates_df = materialize(
        profiles.build_candidate_profile(pairs, index, weights, rules, 1)
    )
    assert_same_rows(
        picks.leaders(candidates_df, rules), picks.leaders(full_profile_df, rules)
    )
    assert candidates_df.count() < full_profile_df.count() / 4


def test_roll_up_lists_deduplicates_title_ids_per_page(
    configure, monkeypatch, index, pairs
):
    configure(ARROW_BATCH_SIZE_KEY, 3)
    monkeypatch.setattr(profiles, "LISTED_PER_TASK", 50)
    materialized_dfs = []
    monkeypatch.setattr(
        profiles,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    scores_df = pairs.select(
        "user_id",
        "title_id",
        (F.pmod(F.hash("user_id", "title_id"), 9) / 4).alias("score"),
    )
    lists_df = scores_df.groupBy("user_id").agg(
        F.collect_list(F.struct("title_id", "score")).alias("titles")
    )
    assert_same_rows(
        picks.roll_up_lists(lists_df, index, Rules(), 1),
        picks.roll_up_title_scores(scores_df, index, Rules(), 1),
    )
    page_title_ids = [page.title_ids for page in materialized_dfs[0].collect()]
    assert 8 < len(page_title_ids) < lists_df.count() / 2 and all(
        len(ids) == len(set(ids)) for ids in page_title_ids
    )


def test_roll_up_prunes_before_ranking_without_changing_picks(
    configure, monkeypatch, index, pairs
):
    configure(ARROW_BATCH_SIZE_KEY, 7)
    bucket = F.pmod(F.hash("user_id", "title_id"), 40)
    rank_sums = picks._best_distinct_sums
    rank_inputs = []
    score = F.when(bucket == 0, float("nan")).when(
        (bucket > 1) & (F.col("user_id") != ""), bucket / 4 - 2
    )
    scores_df = pairs.select("user_id", "title_id", score.alias("score"))
    all_sums_df = index.named(
        profiles.aggregate_topics(scores_df, index, {"score": F.sum("score")}, 1)
    )
    monkeypatch.setattr(
        picks,
        "_best_distinct_sums",
        lambda sums_df, rules: rank_inputs.append(sums_df) or rank_sums(sums_df, rules),
    )
    results = picks.roll_up_title_scores(scores_df, index, Rules(), 1), rank_sums(
        all_sums_df, Rules()
    )
    assert_same_rows(*(df.replace(float("nan"), 1e9) for df in results))
    assert rank_inputs[0].count() < all_sums_df.count() / 4


@pytest.mark.parametrize(
    ("broadcast_limit", "pairs_per_task"), [(1 << 30, 1000), (1 << 30, 40), (-1, 1000)]
)
def test_top_topics_from_viewing_match_full_profile_ranking(
    configure,
    monkeypatch,
    capsys,
    index,
    pairs,
    weights,
    broadcast_limit,
    pairs_per_task,
):
    rules = Rules()
    full_profile_df = profiles.with_scores(
        profiles.term_frequencies(pairs, index, 1, rules.min_titles), index, weights
    )
    configure(ARROW_BATCH_SIZE_KEY, 50)
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    monkeypatch.setattr(profiles, "PAIRS_PER_TASK", pairs_per_task)
    actual_df = picks.top_topics_from_viewing(pairs, index, weights, rules, 1)
    actual_df.explain()
    assert_same_rows(actual_df, picks.leaders(full_profile_df, rules))
    has_single_shuffle = capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert has_single_shuffle == (
        broadcast_limit > 0 and pairs_per_task > index.titles.count
    )

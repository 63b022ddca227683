"""Tests for the models' topic selection rules, using data small enough to verify by hand."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_reference_query
from tests.samples import AS_OF, create_df, collect_sorted_tuples
from topicloom import Rules
from topicloom.config import RECENCY, TFIDF
from topicloom.day import Day
from topicloom.operators import layout, picks, profiles
from topicloom.operators.index import TopicIndex
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="module")
def day(spark, sample_data) -> Day:
    return Day(spark, sample_data, AS_OF)


def collect_picks_by_user(pipeline: Day, model: str) -> dict[str, list[tuple]]:
    return {
        row.user_id: list(map(tuple, row.picks))
        for row in picks.collect_pick_lists(pipeline.picks(model)).collect()
    }


def test_tfidf_counts_pairings_and_requires_two_usable_titles(day):
    assert collect_picks_by_user(day, TFIDF) == {
        "ann": [
            ("Heist", 4.0),
            ("Noir", 1.0),
            ("Unweighted", 0.0),
            ("Bo", 1.0),
            ("Ada", 1.0),
        ],
        "bob": [("Heist", 4.0), ("Noir", 3.0001), ("Cy", 1.0), ("Ada", 1.0)],
        "": [
            ("Heist", 4.0),
            ("Noir", 1.0),
            *[(f"T{n}", 0.5) for n in range(1, 7)],
            ("Cy", 1.0),
            ("Bo", 1.0),
        ],
    }


def test_recency_ranks_recent_tags_first_without_padding(day):
    assert collect_picks_by_user(day, RECENCY) == {
        "ann": [
            ("Heist", 4.0),
            ("Noir", 1.0),
            ("Unweighted", 0.0),
            ("Bo", 3.0),
            ("Ada", 1.0),
        ],
        "": [
            ("Heist", 4.0),
            ("Noir", 1.0),
            *[(f"T{n}", 0.5) for n in range(1, 5)],
            ("Cy", 10.0),
            ("Bo", 3.0),
        ],
    }


def test_recency_includes_idle_viewers_when_enabled(spark, sample_data):
    actual = collect_picks_by_user(
        Day(spark, sample_data, AS_OF, Rules(keep_idle_viewers=True)), RECENCY
    )
    assert actual["bob"] == [
        ("Heist", 4.0),
        ("Noir", 3.0001),
        ("Cy", 3.0),
        ("Ada", 1.0),
    ]


def test_counting_by_title_with_null_credits_as_empty(spark, sample_data):
    actual = collect_picks_by_user(
        Day(
            spark,
            sample_data,
            AS_OF,
            Rules(count_by_title=True, null_credits_as_empty=True),
        ),
        TFIDF,
    )
    assert actual["bob"] == [("Heist", 2.0), ("Noir", 1.0), ("Ada", 1.0), ("Bo", 1.0)]
    assert actual["dan"] == [
        ("Heist", 2.0),
        ("Noir", 1.0),
        ("Unweighted", 0.0),
        ("Ada", 1.0),
        ("Bo", 1.0),
    ]


def test_weights_can_be_looked_up_by_position(spark, sample_data):
    actual = collect_picks_by_user(
        Day(spark, sample_data, AS_OF, Rules(weights_by_position=True)), TFIDF
    )
    assert actual["ann"][:3] == [("Heist", 18.0), ("Unweighted", 2.0), ("Noir", 1.0)]


@pytest.mark.parametrize(
    ("by_type", "tag_ids"), [(False, "1 2 3 5 6 7 9"), (True, "1 2 3 5 6 7")]
)
def test_pick_is_published_for_every_topic_with_matching_name(
    spark, sample_data, by_type, tag_ids
):
    published_df = Day(
        spark, sample_data, AS_OF, Rules(match_topic_type=by_type)
    ).published(TFIDF)
    assert [
        tag_id
        for (tag_id,) in collect_sorted_tuples(
            published_df.filter("user_id = 'ann'"), "tag_id"
        )
    ] == tag_ids.split()


def test_published_scores_round_half_up(spark):
    scores_df = create_df(spark, [(0.00005,), (1.23445,), (-0.00005,)], "score double")
    assert collect_sorted_tuples(scores_df.select(picks.round_score("score"))) == [
        (-0.0001,),
        (0.0001,),
        (1.2345,),
    ]


def test_roll_up_deduplicates_topics_with_tied_scores(spark, day):
    scores_df = create_df(
        spark,
        [
            ("u", "duo", 0.3),
            ("u", "solo", 0.1),
            ("u", "twice", 0.2),
            ("u", "wide", 0.05),
            ("u", "unlisted", 9.0),
        ],
        "user_id string, title_id string, score double",
    )
    assert collect_sorted_tuples(
        picks.roll_up_title_scores(scores_df, day.index, day.rules, size=5),
        "kind",
        "rank",
        "name",
        "tag_score",
    ) == [
        ("person", 1, "Bo", 0.4),
        ("person", 2, "Ada", 0.3),
        ("tag", 1, "Heist", 0.3),
        ("tag", 2, "Unweighted", 0.1),
        ("tag", 3, "T0", 0.05),
    ]


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("model", [TFIDF, RECENCY])
def test_small_catalog_avoids_shuffling_topic_rows(day, model):
    plan = get_final_plan(day.published(model))
    assert re.findall(r"Exchange hashpartitioning\(user_id#\d+, ([a-z_]*)", plan) == [
        "",
        "title_id",
    ]
    assert (
        "hashpartitioning(topic" not in plan
        and "WindowGroupLimit" in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    ("model", "statement"), [(TFIDF, "tfidf_topics"), (RECENCY, "recency_topics")]
)
def test_large_catalog_with_title_and_account_skew_handling_matches_reference(
    spark, configure, monkeypatch, small_data, model, statement
):
    monkeypatch.setattr(profiles, "PAIRS_PER_TASK", 8)
    monkeypatch.setattr(layout, "MAX_SIZED_PARTITIONS", 8)
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 4096)
    title_counts = run_reference_query(small_data, "min_title_users")[
        "usable_titles"
    ].to_pylist()
    assert min(title_counts) <= 8 < max(title_counts)
    assert_same_rows(
        Day(spark, small_data, AS_OF).published(model),
        run_reference_query(small_data, statement),
    )


def test_popular_title_triggers_skew_join_with_large_index(
    spark, configure, medium_data
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 4096)
    # AQE splits skewed partitions by map task, so this small input must not be coalesced into one task.
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    pipeline = Day(spark, medium_data, AS_OF)
    assert "SortMergeJoin(skew=true) [title_id" in get_final_plan(
        pipeline.pairs.join(pipeline.index.side, "title_id")
    )


def test_plan_has_no_broadcast_above_size_limits(spark, configure, sample_data):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_final_plan(
        Day(spark, sample_data, AS_OF).published(TFIDF)
    )


def test_output_is_unchanged_by_duplicated_and_reordered_history(spark, small_data):
    baseline = Day(spark, small_data, AS_OF)
    reordered = Day(spark, small_data, AS_OF)
    reordered.history = baseline.history.union(
        baseline.history.withColumn("title_ids", F.reverse("title_ids"))
    ).repartition(5)
    assert_same_rows(reordered.published(RECENCY), baseline.published(RECENCY))


def test_skewed_account_is_aggregated_across_tasks_with_broadcast_index(
    spark, monkeypatch, small_data
):
    pipeline = Day(spark, small_data, AS_OF)
    pairs_df = pipeline.index.titles.rows.select(
        F.lit("giant").alias("user_id"), "title_id"
    ).repartition(4, "title_id")
    expected = collect_sorted_tuples(
        profiles.aggregate_topics(
            pairs_df, pipeline.index, {"tf": F.sum("pairings")}, 1
        )
    )

    monkeypatch.setattr(profiles, "PAIRS_PER_TASK", 8)
    original_totals = profiles._totals
    task_columns = {"task": F.spark_partition_id()}
    monkeypatch.setattr(
        profiles,
        "_totals",
        lambda df, aggregations: original_totals(
            df.withColumns(task_columns), aggregations
        ),
    )
    actual = collect_sorted_tuples(
        profiles.aggregate_topics(
            pairs_df,
            pipeline.index,
            {"tf": F.sum("pairings"), "tasks": F.collect_set("task")},
            1,
        )
    )
    assert (
        pipeline.index.is_small
        and [row[:3] for row in actual] == expected
        and max(len(row[3]) for row in actual) > 1
    )


@pytest.mark.parametrize(("key", "key_type"), [(int, "bigint"), (str, "string")])
def test_list_aggregation_emits_only_top_scoring_topics(spark, key, key_type):
    topics_type = f"array<struct<topic: {key_type}, pairings: bigint>>"
    titles = [
        (f"t{n}", [(key(n), 1), (key(n + 20), 1), (key(40), 1)], [(key(50 + n % 5), 1)])
        for n in range(20)
    ]
    names = [(key(n), "tag" if n < 50 else "person", f"name {n}") for n in range(55)]
    index = TopicIndex(
        layout.Lookup.of(
            create_df(
                spark,
                titles,
                f"title_id string, tag {topics_type}, person {topics_type}",
            )
        ),
        create_df(spark, names, f"topic {key_type}, kind string, name string"),
    )
    rows = [
        ("a", [(f"t{n}", n / 8) for n in range(22)]),
        ("b", [("unknown", 1.0)]),
        ("c", []),
    ]
    lists_df = create_df(
        spark,
        rows,
        "user_id string, titles array<struct<title_id: string, score: double>>",
    )
    sums_df = profiles.aggregate_topics_from_lists(
        lists_df, index, {"tag": 2, "person": 1}, 23
    )
    assert collect_sorted_tuples(sums_df) == [
        ("a", key(n), numerator / 8)
        for n, numerator in ((19, 19), (39, 19), (40, 190), (54, 46))
    ]
    scores_df = lists_df.select("user_id", F.inline("titles"))
    assert_same_rows(
        picks.roll_up_lists(lists_df, index, Rules(), 23),
        picks.roll_up_title_scores(scores_df, index, Rules(), 23),
    )

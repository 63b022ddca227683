"""Publishing plans for the three daily models, their variants, and the output topic table.

Published rows have ``tag_id, user_id, tag_name, tag_score, type, category, parent_id, model,
version``, with one row per pick and topic matching its name. Functions that accept ``output`` run the
production job, write to that path (a scratch directory by default), and return the rows read back.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import ALS, DAILY_MODELS, POPULAR, RECENCY, TFIDF, Rules
from topicloom.day import DataLocation, Day
from topicloom.functions.days import (
    DayRange,
    get_default_as_of_date,
    landing_cutoff,
    timestamp_ntz_literal,
)
from topicloom.jobs.daily import backfill, publish_day
from topicloom.jobs.export import export_sorted
from topicloom.jobs.nightly import run_night
from topicloom.operators import picks, viewing
from topicloom.sources.scratch import scratch_path
from topicloom.sources.topic_table import TopicTable


def _publish_model(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None,
    output: str | None,
    model: str,
) -> DataFrame:
    as_of = as_of or get_default_as_of_date()
    output = output or scratch_path(spark, "topics")
    publish_day(spark, data, output, as_of, [model])
    return (
        TopicTable(spark, output)
        .read(DayRange.only(as_of))
        .filter(F.col("model") == model)
        .drop("day")
    )


def tfidf_topics(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish each user's top eight tags by TF-IDF and two most frequent people over a 90-day window.

    Term frequency counts the tag-person pairs in a user's distinct titles. Users need at least
    two titles with such pairs. People are published with a score of 1.
    """
    return _publish_model(spark, data, as_of, output, TFIDF)


def recency_topics(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish each recently active user's top three 15-day tags, five more 90-day tags and two people.

    The leading tags adapt quickly to changing preferences and keep their 15-day scores. People are
    scored by term frequency. Users with no usable titles in the last 15 days are excluded.
    """
    return _publish_model(spark, data, as_of, output, RECENCY)


def als_topics(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish eight tags and two people from each user's top 100 ALS title recommendations.

    A topic's score is the sum of the scores of the recommended titles with that topic. Unlike TF-IDF,
    this can recommend topics that appear only in similar users' watch histories.
    """
    return _publish_model(spark, data, as_of, output, ALS)


def tfidf_topics_by_title(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return TF-IDF topics corrected for catalog biases.

    Each topic counts once per title, so a large cast adds no weight. Titles with null credits are
    retained. Tags match only tag topics, and people match only person topics.
    """
    rules = Rules(
        count_by_title=True, null_credits_as_empty=True, match_topic_type=True
    )
    return Day(spark, data, as_of, rules).published(TFIDF)


def tfidf_topics_by_position(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return TF-IDF topics with IDF weights looked up by vector position instead of tag name.

    This matches an unlabeled weight vector; ``idf_alignment_audit`` reports where the two lookups differ.
    """
    return Day(spark, data, as_of, Rules(weights_by_position=True)).published(TFIDF)


def recency_topics_fallback(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return recency topics; inactive users fall back to five tags and two people from the 90-day window."""
    return Day(spark, data, as_of, Rules(keep_idle_viewers=True)).published(RECENCY)


def cold_start_topics(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return recently popular topics for users with too few usable titles for personalization.

    Every user in the window who is ineligible for TF-IDF gets the same eight tags and two
    people, scored by distinct viewer count over the last 15 days.
    """
    pipeline = Day(spark, data, as_of).keep_viewing()
    cold_start_users = viewing.seen_users(pipeline.history).join(
        pipeline.served_users, "user_id", "left_anti"
    )
    popular_topics = picks.popular_topics(
        pipeline.recent_pairs,
        pipeline.index,
        pipeline.rules,
        pipeline.size_of(len(pipeline.recent)),
    )
    return picks.publish(
        picks.cross_join_small(cold_start_users, popular_topics),
        pipeline.topics,
        POPULAR,
        pipeline.rules,
    )


def daily_topic_dump(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish all three models to one table: run the first model, then resume to publish the rest."""
    as_of = as_of or get_default_as_of_date()
    output = output or scratch_path(spark, "topics")
    publish_day(spark, data, output, as_of, DAILY_MODELS[:1])
    publish_day(spark, data, output, as_of, DAILY_MODELS, resume=True)
    return TopicTable(spark, output).read()


def topic_dump_backfill(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill both TF-IDF models from the day before ``as_of`` through the day after.

    Each day uses only its own windows, catalog snapshot and weights.
    """
    as_of = as_of or get_default_as_of_date()
    output = output or scratch_path(spark, "topics")
    backfill(spark, data, output, as_of - timedelta(days=1), as_of + timedelta(days=1))
    return TopicTable(spark, output).read()


def topic_dump_late_rerun(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish both TF-IDF models as of the nightly cutoff, then rerun the base model with late-arriving rows.

    The rerun overwrites only the base model's rows and leaves the recency model's rows unchanged.
    """
    as_of = as_of or get_default_as_of_date()
    output = output or scratch_path(spark, "topics")
    publish_day(
        spark,
        data,
        output,
        as_of,
        [TFIDF, RECENCY],
        landed_before=landing_cutoff(as_of),
    )
    publish_day(spark, data, output, as_of, [TFIDF])
    return TopicTable(spark, output).read()


def topic_dump_sorted_export(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the day's TF-IDF topics as numbered lines, globally sorted by user and score across files."""
    pipeline = Day(spark, data, as_of)
    return export_sorted(
        pipeline.published(TFIDF),
        output or scratch_path(spark, "export"),
        pipeline.as_of,
    )


def nightly_load_and_publish(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load reports and publish all three models for ``as_of`` and the nights before and after.

    Each nightly batch contains the reports that landed between the previous cutoff and the current one.
    """
    pipeline = Day(spark, data, as_of)
    output = output or scratch_path(spark, "nights")
    table_paths = {
        "history": f"{output}/history",
        "quarantine": f"{output}/quarantine",
        "output": f"{output}/topics",
    }
    pending_reports = pipeline.history_of(None)
    for run_date in DayRange.ending(pipeline.as_of + timedelta(days=1), 3):
        is_before_cutoff = F.col("landed_at") < timestamp_ntz_literal(
            landing_cutoff(run_date)
        )
        run_night(
            pending_reports.filter(is_before_cutoff), data, run_date, **table_paths
        )
        pending_reports = pending_reports.filter(~is_before_cutoff)
    return TopicTable(spark, table_paths["output"]).read()

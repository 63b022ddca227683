"""Reports on topic audiences: size, top viewers, trends and related tags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import TAG, TFIDF, Rules
from topicloom.day import DataLocation, Day
from topicloom.operators import audiences, profiles, sketches, viewing
from topicloom.operators.ranking import number_rows
from topicloom.sources import tables
from topicloom.sources.scratch import scratch_path

TOP_VIEWERS_PER_TOPIC = 100
RELATED_TAGS = 10
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def topic_audiences(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the served viewer count and the top 100 viewers by term frequency for each tag and person."""
    pipeline = Day(spark, data, as_of)
    top_viewers = audiences.top_viewers_per_topic(
        pipeline.frequencies(served_only=True), TOP_VIEWERS_PER_TOPIC
    )
    return pipeline.index.named(top_viewers).select(
        "kind", "name", "user_rank", "user_id", "tf", "audience"
    )


def trending_tags(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Rank tags by audience growth in the last 15 days compared with the preceding 15 days.

    ``growth`` is the ratio of distinct viewers, with add-one smoothing so that it is defined for tags
    without earlier viewers. ``new_viewers`` counts those who watched the tag only in the recent period.
    """
    pipeline = Day(spark, data, as_of, Rules(window_days=2 * Rules.recent_days))
    measures = {"recent": F.bool_or("is_recent"), "earlier": F.bool_or("is_earlier")}
    counts = (
        profiles.aggregate_topics(
            pipeline.pairs_by_period, pipeline.index.only(TAG), measures, pipeline.size
        )
        .groupBy("topic")
        .agg(
            F.count_if("recent").alias("recent_viewers"),
            F.count_if("earlier").alias("earlier_viewers"),
            F.count_if(~F.col("earlier")).alias("new_viewers"),
        )
        .withColumn(
            "growth", (F.col("recent_viewers") + 1) / (F.col("earlier_viewers") + 1)
        )
    )
    tags = pipeline.index.named(counts).select(
        F.col("name").alias("tag"), *counts.drop("topic").columns
    )
    ranked = number_rows(
        tags, [F.desc("growth"), F.desc("recent_viewers"), "tag"], "trend_rank", start=1
    )
    return ranked.withColumn("trend_rank", F.col("trend_rank").cast("int"))


def related_tags(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the ten tags that most often co-occur with each tag in viewers' TF-IDF picks.

    ``overlap`` is the Jaccard similarity of the two tags' audiences.
    """
    return audiences.top_cooccurring_tags(
        Day(spark, data, as_of, Rules(people=0)).picks(TFIDF), RELATED_TAGS
    )


def approx_topic_reach(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct viewers per topic over 15 and 90 days from stored daily sketches.

    Daily distinct counts are not additive, but sketches are mergeable, so any date range can be
    estimated from ``output`` alone, with a standard error of 1.6%.
    """
    pipeline = Day(spark, data, as_of)
    output = output or scratch_path(spark, "reach")
    daily_sketches = sketches.daily_viewer_sketches(
        viewing.plays(pipeline.history), pipeline.index
    )
    tables.replace_partitions(daily_sketches, output, "watch_day")
    stored_sketches = tables.read_day_partitions(
        spark, output, daily_sketches.schema, "watch_day", pipeline.window
    )
    return sketches.estimate_window_viewers(
        stored_sketches, [pipeline.recent, pipeline.window]
    )


def approx_tag_score_quantiles(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles, and the maximum viewer score for each tag.

    Raw scores are not comparable across tags; percentiles provide comparable thresholds.
    """
    scores = (
        Day(spark, data, as_of).profile(TAG).select(F.col("name").alias("tag"), "score")
    )
    return audiences.score_quantiles(scores, QUANTILES)

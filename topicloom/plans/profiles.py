"""Reports on viewer taste profiles: intermediate TF-IDF results and other profile analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import PERSON, TAG, TIE_DECIMALS, Rules
from topicloom.day import DataLocation, Day
from topicloom.functions.columns import is_tag
from topicloom.operators import picks, profiles, segments, topics
from topicloom.operators.layout import Lookup
from topicloom.operators.ranking import rank_within, top_k
from topicloom.sources.scratch import scratch_path
from topicloom.sources.tables import store_day

TAG_POOL = 15
HALF_LIFE_DAYS = 15
SEGMENTS = 20


def user_content(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Join each viewer's titles to their tag-person pairs, producing the rows that term frequency counts.

    The models never build these rows; they are for tracing a score back to the catalog.
    """
    pipeline = Day(spark, data, as_of)
    matches = pipeline.user_titles.join(Lookup.of(pipeline.pairings).side, "title_id")
    return matches.select(
        "user_id",
        "title_id",
        "title",
        "tag",
        "person",
        "first_day",
        "last_day",
        "is_recent",
    )


def user_tag_scores(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return term frequency and TF-IDF per viewer and tag, over the last 90 and 15 days.

    Scores are not rounded and no top-k limit is applied. A tag without a finite weight scores 0.
    """
    tags = Day(spark, data, as_of).profile(TAG).withColumnRenamed("name", "tag")
    rank = rank_within(["user_id"], [F.desc("score"), "tag"])
    return tags.select(
        "user_id",
        "tag",
        "tf",
        "recent_tf",
        "idf",
        "score",
        "recent_score",
        rank.alias("tag_rank"),
    )


def user_people_scores(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Rank each viewer's actors and directors by their frequency in the watched titles."""
    pipeline = Day(spark, data, as_of)
    people = pipeline.index.named(pipeline.frequencies(PERSON)).withColumnRenamed(
        "name", "person"
    )
    rank = rank_within(["user_id"], [F.desc("tf"), "person"])
    return people.select("user_id", "person", "tf", "titles", rank.alias("person_rank"))


def user_top_tags(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each viewer's top 15 tags over 90 days: the picks, plus fallbacks for downstream filtering."""
    return picks.select_top_tags(Day(spark, data, as_of).profile(TAG), TAG_POOL)


def user_recent_tags(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each viewer's top three tags over the last 15 days, without reading earlier days."""
    rules = Rules(window_days=Rules.recent_days)
    return picks.select_top_tags(
        Day(spark, data, as_of, rules).profile(TAG), rules.recent_tags
    )


def user_top_people(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each viewer's two most frequent people, including for viewers with only one usable title."""
    return user_people_scores(spark, data, as_of).filter(
        F.col("person_rank") <= Rules.people
    )


def decayed_tag_scores(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each viewer's top eight tags, decaying title weights with a 15-day half-life since the last watch.

    This favours recent viewing without an abrupt score change when a title leaves the recent window.
    """
    pipeline = Day(spark, data, as_of)
    age_days = F.datediff(F.lit(pipeline.as_of), "last_day")
    weighted_titles = pipeline.user_titles.select(
        "user_id", "title_id", F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("weight")
    )
    measures = {"tf": F.sum(F.col("weight") * F.col("pairings"))}
    decayed_tf = profiles.aggregate_topics(
        weighted_titles,
        pipeline.index.only(TAG),
        measures,
        pipeline.size,
        pipeline.rules.min_titles,
    )
    scored = profiles.with_idf(
        decayed_tf, pipeline.index, pipeline.tag_weights
    ).withColumn("score", F.col("tf") * F.col("idf"))
    top_tags = top_k(
        scored,
        ["user_id"],
        [F.round("score", TIE_DECIMALS).desc(), "name"],
        pipeline.rules.tags,
        "tag_rank",
    )
    return top_tags.select("user_id", "tag_rank", F.col("name").alias("tag"), "score")


def user_taste_drift(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Compare each viewer's tag scores in the last 15 days with those in the preceding 75 days.

    ``similarity`` is the cosine similarity of the score vectors, or null if either is all zeros. Lower
    values mean the recency model has more effect. Only viewers with a tag in both periods are included.
    """
    pipeline = Day(spark, data, as_of)
    measures = {
        period: profiles.tf_where(F.col(f"is_{period}"))
        for period in ("recent", "earlier")
    }
    counts = profiles.aggregate_topics(
        pipeline.pairs_by_period, pipeline.index.only(TAG), measures, pipeline.size
    )

    def score(period: str) -> Column:
        return F.col(period) * F.col("idf")

    def l2_norm(period: str) -> Column:
        return F.sqrt(F.sum(score(period) * score(period)))

    def top_tag(period: str) -> Column:
        return F.min_by(
            "name", F.when(F.col(period) > 0, F.struct(-score(period), "name"))
        ).alias(f"{period}_top_tag")

    cosine = F.try_divide(
        F.sum(score("recent") * score("earlier")),
        l2_norm("recent") * l2_norm("earlier"),
    )
    new_tag_count = F.count_if(F.col("earlier") == 0)
    return (
        profiles.with_idf(counts, pipeline.index, pipeline.tag_weights)
        .groupBy("user_id")
        .agg(
            cosine.alias("similarity"),
            top_tag("recent"),
            top_tag("earlier"),
            new_tag_count.alias("new_tags"),
        )
        .dropna(subset=["recent_top_tag", "earlier_top_tag"])
    )


def topic_ancestor_affinity(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Roll up each viewer's tag counts to all ancestor topics, at any depth.

    Each tag counts once per ancestor, even if the hierarchy has multiple paths or cycles.
    """
    pipeline = Day(spark, data, as_of)
    tag_topics = pipeline.topics.filter(
        topics.is_publishable_tag(pipeline.rules)
    ).select("topic_id", "topic_name")
    indexed_tags = tag_topics.join(
        pipeline.index.names.filter(is_tag()), F.col("topic_name") == F.col("name")
    )
    ancestors = Lookup.of(
        indexed_tags.join(topics.find_ancestors(pipeline.topics), "topic_id")
        .select("topic", "ancestor_id")
        .distinct()
    )
    labels = pipeline.topics.select(
        *[
            F.col(f"topic_{suffix}").alias(f"ancestor_{suffix}")
            for suffix in ("id", "name", "type")
        ]
    )
    return (
        pipeline.frequencies(TAG)
        .join(ancestors.side, "topic")
        .groupBy("user_id", "ancestor_id")
        .agg(F.count("*").alias("tags"), F.sum("tf").alias("tf"))
        .join(labels, "ancestor_id")
        .select("user_id", *labels.columns, "tags", "tf")
    )


def user_taste_segments(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Assign each served viewer to one of twenty taste segments, each labelled with its top tag.

    Segments are k-means clusters of the tag scores. Their centroids are written to ``output``.
    """
    pipeline = Day(spark, data, as_of)
    scores = pipeline.profile(TAG, served_only=True).select(
        "user_id", F.col("name").alias("tag"), "score"
    )
    clusters = segments.segment(
        scores,
        topics.tag_names(pipeline.topics, pipeline.rules).distinct(),
        SEGMENTS,
        seed,
    )
    store_day(clusters.means, output or scratch_path(spark, "segments"), pipeline.as_of)
    return clusters.members

"""Serving datasets derived from topic picks: lists, change feeds, blended rankings, shelves and explanations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import ALS, RECENCY, TAG, TFIDF, Rules
from topicloom.day import DataLocation, Day
from topicloom.functions.columns import coalesce_zero, stable_uniform
from topicloom.functions.days import DayRange
from topicloom.operators import content, picks, profiles, shelves, viewing
from topicloom.operators.evaluation import stack_models
from topicloom.operators.layout import Lookup
from topicloom.operators.picks import PICK_KEY
from topicloom.operators.ranking import rank_within, top_k

TAGS_PER_FAMILY = 2
SHELF_TITLES = 5
TITLES_PER_EXPLANATION = 3
TRENDING_TITLES = 50
TRENDING_TITLES_SHOWN = 10
CONTENT_TITLES = 100
JITTER_RANGE = (0.01, 0.10)


def user_topic_lists(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return one ordered list of picks per user and TF-IDF model for key-value lookups."""
    pipeline = Day(spark, data, as_of).keep_leaders()
    pick_lists = stack_models(
        {
            model: picks.collect_pick_lists(pipeline.picks(model))
            for model in (TFIDF, RECENCY)
        }
    )
    return pick_lists.select("user_id", "model", "picks")


def topic_change_feed(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the inserts, deletes and rank changes in TF-IDF picks since the previous day.

    A serving store can apply these instead of a full reload. Score-only changes are ignored.
    """
    pipeline = Day(spark, data, as_of)
    previous, current = pipeline.each_of(DayRange.ending(pipeline.as_of, 2))
    ranks = picks.pivot_ranks(
        {"old_rank": previous.picks(TFIDF), "new_rank": current.picks(TFIDF)}
    )
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    change_type = (
        F.when(old_rank.isNull(), "insert")
        .when(new_rank.isNull(), "delete")
        .otherwise("move")
    )
    return ranks.filter(~old_rank.eqNullSafe(new_rank)).select(
        *PICK_KEY, change_type.alias("change"), old_rank, new_rank
    )


def blended_topics(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Blend the three models' picks into one ranking by Borda count, since their scores aren't comparable.

    Within each kind, a model's top pick gets eight points, its second gets seven, and so on.
    """
    pipeline = Day(spark, data, as_of).keep_viewing().keep_leaders()
    picks_by_rank_column = {
        "tfidf_rank": pipeline.picks(TFIDF),
        "recency_rank": pipeline.picks(RECENCY),
        "als_rank": pipeline.picks(ALS),
    }
    points = sum(
        coalesce_zero(pipeline.rules.tags + 1 - F.col(column))
        for column in picks_by_rank_column
    )
    return (
        picks.pivot_ranks(picks_by_rank_column)
        .withColumn("points", points)
        .withColumn(
            "blended_rank",
            rank_within(picks.VIEWER_KIND_KEY, [F.desc("points"), "name"]),
        )
    )


def diverse_tag_picks(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each eligible user's top eight tags by TF-IDF, with at most two per parent topic.

    Sibling tags tend to produce shelves with the same titles. A tag with no parent is grouped by its own ID.
    """
    pipeline = Day(spark, data, as_of)
    topic_families = pipeline.topics.select(
        F.col("topic_id").alias("topic"),
        F.coalesce("parent_id", "topic_id").alias("family"),
    )
    user_tags = pipeline.profile(TAG, served_only=True).join(topic_families, "topic")
    diversified_tags = top_k(
        user_tags,
        ["user_id", "family"],
        [F.desc("score"), "name"],
        TAGS_PER_FAMILY,
        "family_rank",
    )
    return picks.select_top_tags(diversified_tags, pipeline.rules.tags)


def topic_score_jitter(
    spark: SparkSession, data: DataLocation, as_of: date | None = None, seed: int = 42
) -> DataFrame:
    """Add random jitter to TF-IDF pick scores so that the order of near-ties varies by seed.

    The jitter is a hash of the seed and the pick key, so it is deterministic across task retries.
    """
    low, high = JITTER_RANGE
    jittered_score = (
        F.col("tag_score") + low + (high - low) * stable_uniform(seed, *PICK_KEY)
    ).alias("jittered_score")
    tfidf_picks = Day(spark, data, as_of).picks(TFIDF)
    return tfidf_picks.select(
        "user_id", "kind", F.col("name").alias("tag_name"), "tag_score", jittered_score
    )


def topic_title_shelves(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """For each TF-IDF pick, return the topic's five most popular titles that the user hasn't watched.

    A shelf has fewer than five only when the topic has no more unwatched titles, regardless of history size.
    """
    pipeline = Day(spark, data, as_of).keep_viewing()
    candidate_titles = pipeline.index.title_topics.join(
        viewing.count_title_viewers(pipeline.pairs), "title_id", "left"
    ).select("topic", "title_id", coalesce_zero("viewers").alias("viewers"))
    user_topics = pipeline.picks(TFIDF).select(
        "user_id", "topic", F.col("titles").alias("seen")
    )
    shelf_titles = shelves.popular_unwatched(
        user_topics, candidate_titles, "topic", pipeline.pairs, SHELF_TITLES
    )
    return pipeline.index.named(shelf_titles).select(
        *PICK_KEY, "title_rank", "title_id", "viewers"
    )


def topic_explanations(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the three watched titles contributing most to each TF-IDF pick, with their term frequency shares."""
    pipeline = Day(spark, data, as_of).keep_viewing()
    contributing_titles = shelves.top_contributing_titles(
        pipeline.picks(TFIDF),
        pipeline.user_titles,
        pipeline.index,
        TITLES_PER_EXPLANATION,
    )
    title_names = (
        pipeline.pairings.select("title_id", "title")
        .distinct()
        .groupBy("title_id")
        .agg(F.min("title").alias("title"))
    )
    explanations = pipeline.index.named(contributing_titles).join(
        Lookup.of(title_names).side, "title_id"
    )
    return explanations.select(
        *PICK_KEY, "title_rank", "title_id", "title", "contribution", "share"
    )


def trending_titles_reranked(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Rerank the top 50 titles by recent viewer count using each user's recency tags, and return the top ten.

    ``affinity`` is the sum of the scores of the user's tag picks that match the title.
    """
    pipeline = Day(spark, data, as_of, Rules(people=0)).keep_viewing()
    trending_titles = shelves.build_popular_shelf(
        viewing.count_title_viewers(pipeline.index.usable(pipeline.recent_pairs)),
        TRENDING_TITLES,
    )
    max_picks = pipeline.rules.recent_tags + pipeline.rules.further_tags
    return shelves.rerank(
        trending_titles,
        pipeline.picks(RECENCY),
        pipeline.index,
        max_picks,
        TRENDING_TITLES_SHOWN,
    )


def content_title_recommend(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Recommend the 100 unwatched titles most similar to each eligible user's tag profile, including new titles.

    ``similarity`` is the cosine similarity between the user's TF-IDF scores and the title's tag weights.
    """
    pipeline = Day(spark, data, as_of).keep_viewing()
    user_tags = pipeline.profile(TAG, served_only=True).withColumnRenamed(
        "score", "weight"
    )
    title_tags = profiles.with_idf(
        pipeline.index.only(TAG).title_topics, pipeline.index, pipeline.tag_weights
    )
    return content.recommend_by_content(
        user_tags,
        title_tags.withColumnRenamed("idf", "weight"),
        pipeline.pairs,
        CONTENT_TITLES,
    )

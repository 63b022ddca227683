"""Title and user similarity by watch history or topics, with derived recommendations, groups and tags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.day import DataLocation, Day
from topicloom.operators import cowatch, graphs, picks, similar_sets
from topicloom.sources.scratch import materialize

NEIGHBORS = 10
MIN_SHARED_VIEWERS = 3
RECOMMENDED_TITLES = 20
MIN_GROUP_OVERLAP = 0.2
MIN_VOTES = 3
INFERRED_TAGS = 3
NEAR_DUPLICATE_SIMILARITY = 0.5
NEAR_DUPLICATE_MIN_TITLES = 5


def cowatched_titles(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each title's ten nearest neighbors by audience overlap.

    ``overlap`` is the Jaccard similarity of the two viewer sets. At least three shared viewers are required.
    """
    return cowatch.find_neighbors(
        materialize(Day(spark, data, as_of).pairs), NEIGHBORS, MIN_SHARED_VIEWERS
    )


def cowatch_recommend(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Recommend each user's top 20 unwatched titles from the neighbors of their watched titles.

    A candidate's score is the sum of its overlaps with those titles. This requires no training, is
    deterministic, and works for users with only one watched title.
    """
    user_title_pairs = materialize(Day(spark, data, as_of).pairs)
    return cowatch.recommend(
        user_title_pairs,
        cowatch.find_neighbors(user_title_pairs, NEIGHBORS, MIN_SHARED_VIEWERS),
        RECOMMENDED_TITLES,
    )


def cowatch_topics(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Aggregate ``cowatch_recommend`` scores into eight tags and two people per user, as the ALS model does."""
    pipeline = Day(spark, data, as_of)
    title_scores = materialize(cowatch_recommend(spark, data, as_of).drop("title_rank"))
    top_topics = picks.roll_up_title_scores(
        title_scores, pipeline.index, pipeline.rules, title_scores.count()
    )
    return top_topics.select(
        "user_id", "kind", F.col("rank").alias("topic_rank"), "name", "score"
    )


def cowatch_title_groups(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Group titles, such as franchises and dubs, into connected components by audience overlap.

    An edge requires at least three shared viewers and a Jaccard similarity of at least 0.2.
    The group ID is the component's smallest title ID; an isolated title forms its own group.
    """
    user_title_pairs = materialize(Day(spark, data, as_of).pairs)
    edges = cowatch.links(user_title_pairs, MIN_SHARED_VIEWERS, MIN_GROUP_OVERLAP)
    non_root_titles = graphs.connected_components(
        edges, "title_id", "neighbor_id"
    ).toDF("title_id", "group_id")
    group_sizes = materialize(
        non_root_titles.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    )
    return (
        user_title_pairs.select("title_id")
        .distinct()
        .join(non_root_titles, "title_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "title_id"))
        .join(group_sizes, "group_id", "left")
        .select(
            "title_id",
            "group_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def inferred_title_tags(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Infer tags for watched titles without usable metadata by label propagation from co-watched titles.

    A title gets up to three tags shared by at least three of its ten neighbors. Inferred tags
    propagate in later iterations (``round_no``) until no more titles are tagged.
    """
    pipeline = Day(spark, data, as_of)
    user_title_pairs = materialize(pipeline.pairs)
    untagged_titles = materialize(
        user_title_pairs.select("title_id")
        .distinct()
        .join(pipeline.index.side, "title_id", "left_anti")
    )
    neighbors = cowatch.find_neighbors(
        user_title_pairs, NEIGHBORS, MIN_SHARED_VIEWERS, around=untagged_titles
    )
    return graphs.propagate_tags(
        neighbors, pipeline.index.title_tags, MIN_VOTES, INFERRED_TAGS
    )


def approx_similar_titles(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Find title pairs that share at least half of their tags and people, with no false negatives.

    Near-duplicates such as dubs and sequels overcount a single interest in a user's profile.
    """
    title_tokens = (
        Day(spark, data, as_of)
        .index.title_topics.select("title_id", "topic")
        .toDF("id", "token")
    )
    pairs = similar_sets.similar_pairs(title_tokens, NEAR_DUPLICATE_SIMILARITY)
    return pairs.withColumnsRenamed({"id_a": "title_a", "id_b": "title_b"})


def approx_similar_users(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Find pairs of users with five or more titles who share at least half of them, with no false negatives."""
    user_tokens = materialize(Day(spark, data, as_of).pairs.toDF("id", "token"))
    pairs = similar_sets.similar_pairs(
        user_tokens, NEAR_DUPLICATE_SIMILARITY, NEAR_DUPLICATE_MIN_TITLES
    )
    return pairs.withColumnsRenamed({"id_a": "user_a", "id_b": "user_b"})

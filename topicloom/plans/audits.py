"""Data quality reports on where a daily run drops or duplicates rows, and which viewers are affected."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.config import TAG, TFIDF
from topicloom.day import DataLocation, Day
from topicloom.functions.columns import (
    normalise_name,
    coalesce_zero,
    collect_sorted_set,
)
from topicloom.operators import catalog, profiles, topics, viewing, weights
from topicloom.operators.layout import Lookup
from topicloom.sources.scratch import materialize


def quality_counts(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return one row with each pipeline stage's row count and the number of viewers without recent activity."""
    pipeline = Day(spark, data, as_of).keep_viewing()
    stages = {
        "watch_rows": pipeline.history,
        "user_title_pairs": pipeline.user_titles,
        "flat_rows": pipeline.all_pairings,
        "publishable_rows": pipeline.pairings,
        "tag_topics": topics.tag_names(pipeline.topics, pipeline.rules),
        "people_topics": topics.person_names(pipeline.topics, pipeline.rules),
    }
    match_counts = pipeline.frequencies(TAG).select(
        coalesce_zero(F.sum("tf")), F.count("*")
    )
    user_counts = pipeline.served_users.select(
        F.count("*"), F.count_if(~F.col("has_recent"))
    )
    metrics = [
        *[df.select(F.count("*").alias(name)) for name, df in stages.items()],
        match_counts.toDF("matched_rows", "user_tag_pairs"),
        user_counts.toDF("eligible_users", "users_without_recent"),
    ]
    combined_metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metrics
    )
    return combined_metrics.select(
        *[F.max(name).alias(name) for name in combined_metrics.columns]
    )


def idf_alignment_audit(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Compare each publishable tag's IDF by vector position with its IDF by name, and count its viewers.

    Positions index the publishable tag topics in id order. Adding or removing a topic after the vector
    was built shifts every later tag onto its neighbour's weight; ``aligned`` is false for those tags.
    """
    pipeline = Day(spark, data, as_of)
    positional_idf = weights.idf_by_position(
        pipeline.weight_vector, pipeline.topics, pipeline.rules
    )
    named_idf = weights.idf_by_name(pipeline.weight_vector).withColumnRenamed(
        "idf", "named_idf"
    )
    viewers = profiles.reach(
        pipeline.pairs, pipeline.index.only(TAG), pipeline.size
    ).select(F.col("name").alias("tag"), "viewers")
    return (
        positional_idf.join(named_idf, "tag", "left")
        .join(viewers, "tag", "left")
        .select(
            "tag",
            "list_position",
            "slot_tag",
            coalesce_zero("idf").alias("idf_by_position"),
            coalesce_zero("named_idf").alias("idf_by_name"),
            F.col("named_idf").isNotNull().alias("has_weight"),
            F.col("slot_tag").eqNullSafe(F.col("tag")).alias("aligned"),
            coalesce_zero("viewers").alias("viewers"),
        )
    )


def hashed_id_collisions(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Find the user and title ids that would collide if 32-bit hashes replaced dense indexes."""
    pipeline = Day(spark, data, as_of).keep_viewing()
    users = materialize(viewing.active_users(pipeline.entries, pipeline.als.min_titles))
    titles = viewing.count_title_viewers(
        pipeline.pairs.join(users, "user_id", "left_semi")
    )
    ids = (
        users.select(F.lit("user"), "*")
        .union(titles.select(F.lit("title"), "*"))
        .toDF("kind", "id", "interactions")
    )
    return (
        ids.withColumn("hash32", F.hash("id"))
        .withColumn(
            "sharing_ids", F.count("*").over(Window.partitionBy("kind", "hash32"))
        )
        .filter(F.col("sharing_ids") > 1)
        .select("kind", "id", "hash32", "sharing_ids", "interactions")
    )


def catalog_exclusions(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return watched or catalog titles that yield no topics, with the first exclusion reason and viewer count.

    Reasons are checked in order: ``not_in_catalog``, ``no_relevant_tag``, ``no_publishable_tag``,
    ``null_people`` and ``no_known_person``. Editors can use the viewer counts to prioritise fixes.
    """
    pipeline = Day(spark, data, as_of)
    catalog_titles = catalog.exclusion_reasons(
        pipeline.catalog, pipeline.topics, pipeline.rules
    ).withColumn("is_listed", F.lit(True))
    reason = F.when(F.col("is_listed"), F.col("reason")).otherwise("not_in_catalog")
    return (
        catalog_titles.join(
            viewing.count_title_viewers(pipeline.pairs), "title_id", "full"
        )
        .select(
            "title_id",
            reason.alias("reason"),
            coalesce_zero("viewers").alias("viewers"),
        )
        .filter(F.col("reason").isNotNull())
    )


def missing_topics(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return catalog tags and people that match no usable topic, with viewer counts and a suggested spelling.

    ``suggestion`` is a usable name that differs only in spaces and ASCII letter case.
    """
    pipeline = Day(spark, data, as_of)
    usable_topics = topics.usable_names(pipeline.topics, pipeline.rules)
    join_keys = ["kind", "name"]
    unmatched = Lookup.of(
        catalog.explode_topics(pipeline.all_pairings)
        .dropna()
        .join(usable_topics, join_keys, "left_anti")
        .distinct()
    )
    viewers = (
        pipeline.pairs.join(unmatched.side, "title_id")
        .groupBy(*join_keys)
        .agg(F.count_distinct("user_id").alias("viewers"))
    )
    suggestions = usable_topics.groupBy(
        "kind", normalise_name("name").alias("folded")
    ).agg(F.min("name").alias("suggestion"))
    return (
        unmatched.rows.groupBy(*join_keys)
        .agg(F.count("*").alias("titles"))
        .join(viewers, join_keys, "left")
        .withColumn("folded", normalise_name("name"))
        .join(suggestions, ["kind", "folded"], "left")
        .select(
            *join_keys,
            "titles",
            coalesce_zero("viewers").alias("viewers"),
            "suggestion",
        )
    )


def topic_name_fanout(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Find duplicate topic names and count the extra TF-IDF rows caused by their join fan-out."""
    pipeline = Day(spark, data, as_of)
    duplicate_names = (
        pipeline.topics.filter(F.col("topic_name").isNotNull())
        .groupBy("topic_name")
        .agg(
            F.count("*").alias("topic_rows"),
            collect_sorted_set("topic_type").alias("types"),
        )
        .filter(F.col("topic_rows") > 1)
    )
    pick_counts = (
        pipeline.picks(TFIDF)
        .groupBy(F.col("name").alias("topic_name"))
        .agg(F.count("*").alias("picks"))
    )
    return (
        duplicate_names.join(pick_counts, "topic_name", "left")
        .fillna({"picks": 0})
        .withColumn("extra_rows", F.col("picks") * (F.col("topic_rows") - 1))
    )

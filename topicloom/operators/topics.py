"""Operators for the topic dimension: publishable names, metadata and hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.config import PERSON, TAG, Rules
from topicloom.sources.scratch import materialize


def is_publishable_tag(rules: Rules) -> Column:
    return (F.col("topic_type") == rules.tag_type) & (
        F.col("published_count") > rules.published_above
    )


def is_known_person(rules: Rules) -> Column:
    return F.col("topic_type").isin(*rules.person_types)


def tag_names(topics: DataFrame, rules: Rules) -> DataFrame:
    """Return one ``tag`` per publishable tag topic; names may be duplicated or null."""
    return topics.filter(is_publishable_tag(rules)).select(
        F.col("topic_name").alias("tag")
    )


def person_names(topics: DataFrame, rules: Rules) -> DataFrame:
    """Return one ``person`` per actor or director topic; names may be duplicated or null."""
    return topics.filter(is_known_person(rules)).select(
        F.col("topic_name").alias("person")
    )


def usable_names(topics: DataFrame, rules: Rules) -> DataFrame:
    """Return each ``kind`` and ``name`` that can be assigned to a viewer, keyed by its lowest id as ``topic``."""
    kind = F.when(is_publishable_tag(rules), TAG).when(is_known_person(rules), PERSON)
    usable_topics = topics.select(
        kind.alias("kind"), F.col("topic_name").alias("name"), "topic_id"
    ).dropna()
    return usable_topics.groupBy("kind", "name").agg(F.min("topic_id").alias("topic"))


def select_metadata(topics: DataFrame) -> DataFrame:
    """Project topics to the published metadata schema."""
    return topics.select(
        F.col("topic_id").cast("string").alias("tag_id"),
        F.col("topic_name").alias("tag_name"),
        F.col("topic_type").alias("type"),
        "category",
        F.col("parent_id").cast("string").alias("parent_id"),
    )


def find_ancestors(topics: DataFrame) -> DataFrame:
    """Return the hierarchy's transitive closure as ``topic_id`` and ``ancestor_id`` pairs, including cycles.

    Uses pointer jumping: each iteration continues from every topic's farthest ancestor and doubles
    the distance covered, so the number of iterations is logarithmic in the depth.
    """
    known_ids = topics.select(F.col("topic_id").alias("ancestor_id"))
    closure = materialize(
        topics.select(
            "topic_id",
            F.col("parent_id").alias("ancestor_id"),
            F.lit(True).alias("farthest"),
        ).join(known_ids, "ancestor_id", "left_semi")
    )
    previous_count, current_count = 0, closure.count()
    while current_count > previous_count:
        frontier = closure.filter("farthest").select(
            "topic_id", F.col("ancestor_id").alias("via")
        )
        next_ancestors = frontier.join(
            closure.withColumnRenamed("topic_id", "via"), "via"
        ).drop("via")
        closure = materialize(
            closure.withColumn("farthest", F.lit(False))
            .unionByName(next_ancestors)
            .groupBy("topic_id", "ancestor_id")
            .agg(F.bool_or("farthest").alias("farthest"))
        )
        previous_count = current_count
        current_count = closure.count()
    return closure.drop("farthest")

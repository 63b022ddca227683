"""Inverse document frequency (IDF) of tags, looked up in the daily weight vector or recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.config import SCORE_DECIMALS, Rules
from topicloom.functions.columns import is_finite
from topicloom.operators.catalog import relevant_tags
from topicloom.operators.ranking import number_rows
from topicloom.operators.topics import is_publishable_tag
from topicloom.operators.viewing import drop_null_titles


def idf_by_name(vector: DataFrame) -> DataFrame:
    """Return each ``tag`` with the ``idf`` of its highest slot, dropping tags where that value is not finite."""
    tag_weights = (
        vector.filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.max_by("idf", "slot").alias("idf"))
    )
    return tag_weights.filter(is_finite("idf"))


def idf_by_position(vector: DataFrame, topics: DataFrame, rules: Rules) -> DataFrame:
    """Look up the name (``slot_tag``) and finite ``idf`` at each publishable tag's ``list_position``.

    Positions index the publishable tag topics in id order. Duplicate names use their last position.
    """
    publishable_tags = topics.filter(is_publishable_tag(rules)).select(
        "topic_id", F.col("topic_name").alias("tag")
    )
    positions = (
        number_rows(publishable_tags, ["topic_id"], "list_position")
        .filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.max("list_position").alias("list_position"))
    )
    slots = vector.select(
        F.col("slot").alias("list_position"),
        F.col("tag").alias("slot_tag"),
        F.when(is_finite("idf"), F.col("idf")).alias("idf"),
    )
    return positions.join(slots, "list_position", "left")


def smoothed_idf(tags: DataFrame, count_column: str, total: DataFrame) -> DataFrame:
    """Add the scalar ``total`` as ``all_<count_column>``, and a smoothed ``idf`` from each tag's document count."""
    ratio = (F.col(f"all_{count_column}") + 1) / (F.col(count_column) + 1)
    return tags.withColumn(f"all_{count_column}", total.scalar()).withColumn(
        "idf", F.round(F.ln(ratio), SCORE_DECIMALS)
    )


def compute_catalog_idf(catalog: DataFrame, rules: Rules) -> DataFrame:
    """Compute the IDF of every relevant tag, treating titles as documents."""
    title_tags = (
        relevant_tags(drop_null_titles(catalog), rules)
        .select("title_id", "tag")
        .dropna()
        .distinct()
    )
    counts = title_tags.groupBy("tag").agg(F.count("*").alias("titles"))
    return smoothed_idf(
        counts, "titles", title_tags.select(F.count_distinct("title_id"))
    )

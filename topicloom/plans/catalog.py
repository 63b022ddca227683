"""Reports on the catalogs, the topic dimension and the tag weights."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import PERSON, TAG
from topicloom.day import DataLocation, Day
from topicloom.jobs.title_registry import TitleRegistry
from topicloom.operators import catalog, profiles, topics, viewing, weights
from topicloom.operators.index import TopicIndex
from topicloom.sources import tables
from topicloom.sources.locations import Locations
from topicloom.sources.scratch import scratch_path


def catalog_flatten(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Flatten the day's films and series to one row per relevant tag and top-billed person.

    Top-billed people are the first five actors and the first five directors; a row missing either
    list has none. Duplicate rows and tags are kept because they count toward term frequency.
    """
    return Day(spark, data, as_of).all_pairings


def publishable_catalog(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the flattened rows whose tag and person both match a topic, the input to all three models."""
    return Day(spark, data, as_of).pairings


def title_sets(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each usable title with its name, publishable tags and known people."""
    return catalog.title_sets(Day(spark, data, as_of).pairings)


def _with_title_counts(selected_topics: DataFrame, index: TopicIndex) -> DataFrame:
    title_counts = (
        index.named(index.title_topics)
        .groupBy("name")
        .agg(F.count_distinct("title_id").alias("titles"))
    )
    joined = topics.select_metadata(selected_topics).join(
        title_counts, F.col("tag_name") == F.col("name"), "left"
    )
    return joined.drop("name").fillna({"titles": 0})


def topic_metadata(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each topic's metadata as attached to picks, with the number of usable titles that reference its name."""
    pipeline = Day(spark, data, as_of)
    return _with_title_counts(pipeline.topics, pipeline.index)


def publishable_tags(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the tag topics that can be assigned to viewers, with their usable title counts.

    Eligibility depends on an externally maintained count, so a publishable tag may have no titles.
    """
    pipeline = Day(spark, data, as_of)
    return _with_title_counts(
        pipeline.topics.filter(topics.is_publishable_tag(pipeline.rules)),
        pipeline.index.only(TAG),
    )


def publishable_people(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the actor and director topics, with the number of usable titles in which they are top-billed."""
    pipeline = Day(spark, data, as_of)
    return _with_title_counts(
        pipeline.topics.filter(topics.is_known_person(pipeline.rules)),
        pipeline.index.only(PERSON),
    )


def _store_weights(
    tag_weights: DataFrame, as_of: date, output: str | None
) -> DataFrame:
    """Write weights to the day's partition, adding a ``slot`` so that they can replace the precomputed weights."""
    output = output or scratch_path(tag_weights.sparkSession, "weights")
    weight_vector = tag_weights.withColumn("slot", F.monotonically_increasing_id())
    return tables.store_day(weight_vector, output, as_of, "idf_day").drop("slot")


def idf_from_catalog(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute tag IDF weights from the day's catalogs; tags on fewer titles get higher weights.

    ``output`` can then be passed to the daily job as its ``idf_weights``.
    """
    pipeline = Day(spark, data, as_of)
    return _store_weights(
        weights.compute_catalog_idf(pipeline.catalog, pipeline.rules),
        pipeline.as_of,
        output,
    )


def idf_from_viewing(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute tag IDF weights from the window's watch history; tags with fewer viewers get higher weights.

    Unlike catalog IDF, this downweights rare tags on popular titles, which say little about a viewer.
    """
    pipeline = Day(spark, data, as_of)
    reach = profiles.reach(
        pipeline.pairs, pipeline.index.only(TAG), pipeline.size
    ).select(F.col("name").alias("tag"), "viewers")
    total_viewers = pipeline.index.usable(pipeline.pairs).select(
        F.count_distinct("user_id")
    )
    return _store_weights(
        weights.smoothed_idf(reach, "viewers", total_viewers), pipeline.as_of, output
    )


def catalog_snapshot_diff(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return the titles whose usable topics changed since the previous day, with affected viewer counts."""
    pipeline = Day(spark, data, as_of)
    previous_pipeline = Day(spark, data, pipeline.as_of - timedelta(days=1))
    changes = catalog.diff_title_topics(previous_pipeline.pairings, pipeline.pairings)
    return changes.join(
        viewing.count_title_viewers(pipeline.pairs), "title_id", "left"
    ).fillna({"viewers": 0})


def catalog_upsert(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert all snapshots into one persistent table, where removed titles keep their last known tags.

    Snapshots are merged one at a time, oldest first; a restart resumes from the first unmerged
    snapshot. ``revisions`` counts changes to a title's name or relevant tags.
    """
    registry = TitleRegistry(spark, output or scratch_path(spark, "titles"))
    registry.catch_up(tables.read_catalog(spark, Locations.of(data)))
    return registry.read()

"""Taste segments: k-means clustering of viewers' sparse tag profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from topicloom.operators.ranking import number_rows
from topicloom.sources.scratch import materialize

_VECTOR_SCHEMA = StructType().add("user_id", StringType()).add("scores", VectorUDT())


@dataclass(frozen=True)
class Segmentation:
    #: ``user_id, tags, segment, segment_tag, squared_distance``
    members: DataFrame
    #: ``segment, tag, mean``: the non-zero values of each segment's centroid
    means: DataFrame


def _unit_vectors(scores: DataFrame, tag_positions: DataFrame) -> DataFrame:
    """Build one sparse MLlib unit vector per user, using the VectorUDT storage layout so no row passes through Python."""
    entries = F.sort_array(
        F.collect_list(
            F.struct(F.col("position").cast("int").alias("position"), "score")
        )
    )
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(tag_positions.count()).alias("size"),
        F.col("entries.position").alias("indices"),
        F.col("entries.score").alias("values"),
    )
    user_entries = (
        scores.filter(F.col("score") != 0)
        .join(tag_positions, "tag")
        .groupBy("user_id")
        .agg(entries.alias("entries"))
    )
    vectors = materialize(
        user_entries.select("user_id", vector.alias("scores")),
        scores.sparkSession.read.schema(_VECTOR_SCHEMA),
    )
    return Normalizer(inputCol="scores", outputCol="features").transform(vectors)


def segment(
    scores: DataFrame,
    tags: DataFrame,
    num_segments: int,
    seed: int,
    max_iterations: int = 40,
) -> Segmentation:
    """Cluster users by their L2-normalized ``score`` per ``tag``. Zero scores are ignored.

    ``tags`` lists each possible ``tag`` once. Means and distances are computed from the final
    assignments, not from the centroids of the last iteration.
    """
    tag_positions = number_rows(tags, ["tag"], "position")
    user_vectors = _unit_vectors(scores, tag_positions)
    if user_vectors.isEmpty():
        assignments = user_vectors.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=max_iterations,
            tol=1e-3,
            predictionCol="segment",
        )
        assignments = k_means.fit(user_vectors).transform(user_vectors)
    vector = F.unwrap_udt("features")
    assignments = materialize(
        assignments.select(
            "user_id",
            "segment",
            vector["indices"].alias("position"),
            vector["values"].alias("value"),
        )
    )

    feature_values = assignments.select(
        "user_id", "segment", F.inline(F.arrays_zip("position", "value"))
    )
    means = materialize(
        feature_values.groupBy("segment", "position")
        .agg(F.sum("value").alias("total"))
        .join(assignments.groupBy("segment").count(), "segment")
        .join(tag_positions, "position")
        .select(
            "segment",
            "position",
            "tag",
            (F.col("total") / F.col("count")).alias("mean"),
        )
    )
    value, mean = F.col("value"), F.col("mean")
    centroid_stats = means.groupBy("segment").agg(
        F.min_by("tag", F.struct(-mean, "tag")).alias("segment_tag"),
        F.sum(mean * mean).alias("squared_length"),
    )
    members = (
        feature_values.join(means, ["segment", "position"])
        .groupBy("user_id", "segment")
        .agg(
            F.count("*").alias("tags"),
            F.sum(value * (value - 2 * mean)).alias("own_part"),
        )
        .join(centroid_stats, "segment")
        .withColumn(
            "squared_distance",
            F.greatest(F.col("own_part") + F.col("squared_length"), F.lit(0.0)),
        )
        .select("user_id", "tags", "segment", "segment_tag", "squared_distance")
    )
    return Segmentation(members, means.drop("position"))

"""Per-topic aggregations of profiles and picks. A single topic may cover nearly every viewer, so
nothing here collects or sorts a topic's full audience.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.columns import jaccard
from topicloom.operators.layout import Lookup
from topicloom.operators.ranking import top_k
from topicloom.sources.scratch import materialize


def _histogram(profile: DataFrame, key: str, value: str, order: Column) -> DataFrame:
    """Return the ``count``, inclusive running count (``up_to``) and key total (``users``) per key and value."""
    key_window = Window.partitionBy(key)
    totals = {
        "up_to": F.sum("count").over(key_window.orderBy(order)),
        "users": F.sum("count").over(key_window),
    }
    return profile.groupBy(key, value).count().withColumns(totals)


def top_viewers_per_topic(frequencies: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` viewers by ``tf`` per ``topic``, with ``user_rank`` and the total ``audience`` size.

    A histogram of tf gives both the audience size and the minimum tf needed to reach the top k, so
    only viewers at or above that cutoff are ranked.
    """
    frequencies = materialize(frequencies.select("user_id", "topic", "tf"))
    cutoffs = Lookup.of(
        _histogram(frequencies, "topic", "tf", F.desc("tf"))
        .filter(F.col("up_to") - F.col("count") < k)
        .groupBy("topic", F.col("users").alias("audience"))
        .agg(F.min("tf").alias("least_tf"))
    )
    candidates = (
        frequencies.join(cutoffs.side, "topic")
        .filter(F.col("tf") >= F.col("least_tf"))
        .drop("least_tf")
    )
    return top_k(candidates, ["topic"], [F.desc("tf"), "user_id"], k, "user_rank")


def score_quantiles(scores: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return the number of ``users``, the named quantiles of ``score``, and ``max_score`` per ``tag``.

    A tag's scores are multiples of one weight, so their cardinality is low. A histogram with
    map-side aggregation is therefore smaller than a sketch and gives exact quantiles.
    """
    quantile_cols = [
        F.min(
            F.when(F.col("up_to") / F.col("users") >= probability, F.col("score"))
        ).alias(name)
        for name, probability in quantiles.items()
    ]
    histogram = _histogram(scores, "tag", "score", F.asc("score"))
    return histogram.groupBy("tag", "users").agg(
        *quantile_cols, F.max("score").alias("max_score")
    )


def top_cooccurring_tags(tag_picks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` related tags per ``tag``, by Jaccard similarity of the viewers who have them as picks.

    Each viewer has a small, fixed number of picks. Tag pairs are aggregated map-side, so only
    the per-pair counts are shuffled.
    """
    pair_counts = materialize(
        tag_picks.groupBy("user_id")
        .agg(F.collect_list("name").alias("tags"))
        .withColumn("tag", F.explode("tags"))
        .withColumn("related_tag", F.explode("tags"))
        .groupBy("tag", "related_tag")
        .agg(F.count("*").alias("shared_users"))
    )
    is_self_pair = F.col("tag") == F.col("related_tag")
    audience_sizes = pair_counts.filter(is_self_pair).select("tag", "shared_users")
    overlaps = (
        pair_counts.filter(~is_self_pair)
        .join(audience_sizes.toDF("tag", "users"), "tag")
        .join(audience_sizes.toDF("related_tag", "related_users"), "related_tag")
        .withColumn(
            "overlap",
            jaccard(F.col("shared_users"), F.col("users"), F.col("related_users")),
        )
    )
    top_pairs = top_k(
        overlaps,
        ["tag"],
        [F.desc("overlap"), F.desc("shared_users"), "related_tag"],
        k,
        "related_rank",
    )
    return top_pairs.select(
        "tag", "related_rank", "related_tag", "shared_users", "overlap"
    )

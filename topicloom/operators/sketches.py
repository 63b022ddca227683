"""Bounded-size sketches for frequent items and distinct viewers, with map-side aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.days import DayRange
from topicloom.operators.index import TopicIndex

#: 2**12 registers: at most 4 KiB per sketch and a standard error of 1.6%.
REGISTER_BITS = 12

_MERGE_BUCKETS = 256


def heavy_hitters(
    plays: DataFrame, id_columns: Mapping[str, str], min_share: float
) -> DataFrame:
    """Find the ids of each kind with an estimated share of plays of at least ``min_share``, in one scan.

    The estimation error is below a third of ``min_share`` times total plays. Each task keeps one
    frequent-items sketch per kind; these are merged in two stages to avoid a single-task bottleneck.
    """
    k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(column), max_items_tracked
        ).alias(kind)
        for kind, column in id_columns.items()
    ]
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    return (
        plays.groupBy(F.spark_partition_id() % _MERGE_BUCKETS)
        .agg(F.count("*").alias("plays"), *sketches)
        .unpivot("plays", list(id_columns), "kind", "sketch")
        .groupBy("kind")
        .agg(
            F.sum("plays").alias("total_plays"),
            F.call_function("approx_top_k_estimate", merged, k).alias("items"),
        )
        .select("kind", F.inline("items").alias("id", "plays"), "total_plays")
        .filter(F.col("plays") >= F.col("total_plays") * min_share)
    )


def daily_viewer_sketches(plays: DataFrame, index: TopicIndex) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of viewers per ``kind``, ``name`` and ``watch_day``.

    Plays are pre-aggregated per title, so that sketches rather than plays fan out to the topics.
    User ids are hashed first because the sketch ignores empty strings.
    """
    title_sketches = plays.groupBy("title_id", "watch_day").agg(
        F.hll_sketch_agg(F.xxhash64("user_id"), REGISTER_BITS).alias("sketch")
    )
    topic_sketches = (
        title_sketches.join(index.side, "title_id")
        .withColumn("topic", F.explode("topics.topic"))
        .groupBy("topic", "watch_day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return index.named(topic_sketches).select("kind", "name", "watch_day", "sketch")


def estimate_window_viewers(
    sketches: DataFrame, windows: Sequence[DayRange]
) -> DataFrame:
    """Estimate distinct ``viewers`` per ``kind``, ``name`` and window, omitting windows with no viewers."""
    window_lengths = F.array_compact(
        F.array(*[F.when(window.holds("watch_day"), len(window)) for window in windows])
    )
    return (
        sketches.withColumn("window_days", F.explode(window_lengths))
        .groupBy("kind", "name", "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"))
    )

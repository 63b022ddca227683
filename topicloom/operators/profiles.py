"""Viewer profiles: viewing history aggregated by tag and person.

A profile has one row per ``user_id`` and ``topic``. The topic dimension bounds its size per
viewer regardless of history length, so windows partitioned by viewer are safe.

Every watched title fans out into about ten topic rows, which makes this the most expensive step of
a run. Rows are therefore repartitioned by viewer before the fan-out, and profiles keep that
partitioning: aggregating, scoring and ranking them needs no further shuffle. When only a viewer's
top topics are needed, the others are pruned within the task and never emitted as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.config import TAG, TIE_DECIMALS, Rules
from topicloom.functions import topic_sums
from topicloom.functions.columns import is_tag, long_array, coalesce_zero, value_by_kind
from topicloom.operators.index import TopicIndex
from topicloom.operators.layout import Lookup, partitions_for, repartition_for_rows
from topicloom.sources.scratch import materialize

#: Target number of user-title pairs per task, small enough to aggregate their topics without spilling.
PAIRS_PER_TASK = 100_000
#: The equivalent target for titles stored in lists, which use far less memory.
LISTED_PER_TASK = 2_000_000

_PAGE_SCHEMA = "title_ids array<string>, lists binary"


def _repartition_by_viewer(rows: DataFrame, size: int) -> DataFrame:
    return repartition_for_rows(rows, ["user_id"], size, PAIRS_PER_TASK)


def _filter_by_min_titles(pairs: DataFrame, min_titles: int) -> DataFrame:
    with_counts = pairs.withColumn(
        "usable_titles", F.count("*").over(Window.partitionBy("user_id"))
    )
    return with_counts.filter(F.col("usable_titles") >= min_titles).drop(
        "usable_titles"
    )


def _totals(matched: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    topic_rows = matched.select("*", F.inline("topics"))
    return topic_rows.groupBy("user_id", "topic").agg(
        *[agg_expr.alias(name) for name, agg_expr in measures.items()]
    )


def join_topics_by_viewer(
    pairs: DataFrame, index: TopicIndex, size: int, min_titles: int
) -> tuple[DataFrame, DataFrame | None]:
    """Join ``topics`` and return the pairs of regular viewers (partitioned by viewer) and skewed viewers (not repartitioned).

    A large index uses a shuffle join, where adaptive execution splits the partitions of hot titles. A viewer is skewed
    if they have more titles than one task should handle. Skew detection is skipped if the whole index is within that limit.
    """

    def with_topics(rows: DataFrame) -> DataFrame:
        return rows.join(index.side, "title_id") if index.is_small else rows

    def prepare_regular_pairs(rows: DataFrame) -> DataFrame:
        return with_topics(
            _filter_by_min_titles(_repartition_by_viewer(rows, size), min_titles)
        )

    if index.is_small and index.titles.count <= PAIRS_PER_TASK:
        return prepare_regular_pairs(index.usable(pairs)), None

    matched = materialize(
        index.usable(pairs) if index.is_small else pairs.join(index.side, "title_id")
    )
    title_counts = matched.groupBy("user_id").count()
    skewed_viewers = Lookup.of(
        title_counts.filter(F.col("count") > max(PAIRS_PER_TASK, min_titles))
    ).side
    regular_pairs, skewed_pairs = (
        matched.join(skewed_viewers, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    return prepare_regular_pairs(regular_pairs), with_topics(skewed_pairs)


def map_viewer_batches(
    partitioned_pairs: DataFrame,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to viewer-partitioned pairs in batches, never splitting a viewer across batches."""
    sorted_pairs = partitioned_pairs.drop("title_id").sortWithinPartitions("user_id")
    return sorted_pairs.mapInArrow(
        lambda batches: map(func, topic_sums.rebatch_by_viewer(batches)), schema
    )


def aggregate_topics(
    pairs: DataFrame,
    index: TopicIndex,
    measures: Mapping[str, Column],
    size: int,
    min_titles: int = 1,
    leading: Callable[[pa.Table], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Build profiles for viewers with at least ``min_titles`` usable titles. Skewed viewers use partial aggregation.

    ``pairs`` holds roughly ``size`` distinct ``user_id`` and ``title_id`` rows. ``measures`` are
    aggregate expressions over their columns and the title's ``pairings`` with the topic.

    Pass ``leading`` when only the top topics of each profile are needed. It computes the same aggregates over
    a batch of complete viewers' pairs, each with its ``topics``, and prunes topics that cannot rank at the top.
    """
    regular_pairs, skewed_pairs = join_topics_by_viewer(pairs, index, size, min_titles)
    totals = _totals(regular_pairs, measures)
    if leading is not None:
        totals = map_viewer_batches(regular_pairs, leading, totals.schema)
    return (
        totals
        if skewed_pairs is None
        else totals.unionByName(
            _repartition_by_viewer(_totals(skewed_pairs, measures), size)
        )
    )


def aggregate_topics_from_lists(
    lists: DataFrame, index: TopicIndex, places: Mapping[str, int], size: int
) -> DataFrame:
    """Sum ``score`` per ``user_id`` and ``topic``, given one row per viewer with a short list of scored ``titles``.

    The lists have about ``size`` entries, which would fan out into ten times as many topic rows. Instead, they are
    packed into pages with deduplicated title IDs. Each page is cogrouped with the index rows for just its titles,
    and only the top sums are emitted: for each kind, all topics with one of the viewer's top ``places``
    distinct sums.
    """
    num_buckets = partitions_for(lists.sparkSession, size, LISTED_PER_TASK)
    page_size = LISTED_PER_TASK
    packed = lists.select("user_id", "titles").mapInArrow(
        lambda rows: topic_sums.pages(rows, page_size), _PAGE_SCHEMA
    )
    pages = materialize(packed.withColumn("page", F.monotonically_increasing_id()))
    page_ids = long_array(sorted(page for (page,) in pages.select("page").collect()))
    bucketed_pages = pages.withColumn(
        "lane", (F.array_position(page_ids, F.col("page")) % num_buckets).cast("int")
    )
    title_keys = bucketed_pages.select(
        F.col("lane").alias("target"), F.explode("title_ids").alias("title_id")
    )
    topic_cols = [F.col(kind)["topic"].alias(kind) for kind in index.kinds]
    titles = title_keys.join(
        index.titles.rows.select("title_id", *topic_cols), "title_id"
    )
    left, right = (
        df.repartitionById(num_buckets, key).groupBy(key)
        for df, key in ((bucketed_pages, "lane"), (titles, "target"))
    )
    kernel_args = {kind: places[kind] for kind in index.kinds}, TIE_DECIMALS
    schema = f"user_id string, topic {dict(index.names.dtypes)['topic']}, score double"
    return left.cogroup(right).applyInArrow(
        lambda bucket, lookup: topic_sums.compute_top_topic_sums(
            bucket, lookup, *kernel_args
        ),
        schema,
    )


def tf_where(condition: Column) -> Column:
    """Return an aggregate expression for term frequency over the titles that meet ``condition``."""
    return F.sum(F.when(condition, F.col("pairings")).otherwise(0))


def _frequency_measures() -> dict[str, Column]:
    return {
        "tf": F.sum("pairings"),
        "recent_tf": tf_where(F.col("is_recent")),
        "titles": F.count("*"),
    }


def term_frequencies(
    user_titles: DataFrame, index: TopicIndex, size: int, min_titles: int = 1
) -> DataFrame:
    """Build profiles with ``tf``, ``recent_tf`` and distinct ``titles``, covering both time windows in one pass."""
    pairs = user_titles.select("user_id", "title_id", "is_recent")
    return aggregate_topics(pairs, index, _frequency_measures(), size, min_titles)


def build_scored_profile(
    pairs_with_topics: DataFrame, index: TopicIndex, tag_weights: DataFrame
) -> DataFrame:
    """Build scored profiles from pairs that already have ``topics`` and ``is_recent``."""
    return with_scores(
        _totals(pairs_with_topics, _frequency_measures()), index, tag_weights
    )


def build_candidate_profile(
    user_titles: DataFrame,
    index: TopicIndex,
    tag_weights: DataFrame,
    rules: Rules,
    size: int,
) -> DataFrame:
    """Return the rows of each eligible viewer's scored profile that can be picked under ``rules``, including all ties.

    The weight vector, with one value per publishable tag, is sent to every task.
    """
    weights = (
        with_idf(index.names.filter(is_tag()).select("topic"), index, tag_weights)
        .select("topic", "idf")
        .toArrow()
    )
    limits = rules.recent_tags, rules.ranked_tags, rules.people
    select_candidates = partial(
        topic_sums.leading_frequencies, weights=weights, places=limits
    )
    pairs = user_titles.select("user_id", "title_id", "is_recent")
    frequencies = aggregate_topics(
        pairs, index, _frequency_measures(), size, rules.min_titles, select_candidates
    )
    return with_scores(frequencies, index, tag_weights)


def with_idf(
    profile: DataFrame, index: TopicIndex, tag_weights: DataFrame
) -> DataFrame:
    """Add ``kind``, ``name`` and ``idf``, which is the weight for a tag (0 if missing) and 1 for a person.

    Names and weights are merged with a union because the planner can estimate its size, unlike a join's.
    """
    weights = tag_weights.select(
        F.lit(TAG).alias("kind"), F.col("tag").alias("name"), "idf"
    )
    weighted_names = (
        index.names.unionByName(weights, allowMissingColumns=True)
        .groupBy("kind", "name")
        .agg(
            F.max("topic").alias("topic"),
            value_by_kind(coalesce_zero(F.max("idf")), 1.0).alias("idf"),
        )
    )
    return profile.join(weighted_names, "topic")


def with_scores(
    frequencies: DataFrame, index: TopicIndex, tag_weights: DataFrame
) -> DataFrame:
    """Add the ``with_idf`` columns and the unrounded ``score`` and ``recent_score``."""
    scores = {
        "score": F.col("tf") * F.col("idf"),
        "recent_score": F.col("recent_tf") * F.col("idf"),
    }
    return with_idf(frequencies, index, tag_weights).withColumns(scores)


def usable_title_counts(user_titles: DataFrame, index: TopicIndex) -> DataFrame:
    """Count ``usable_titles`` for each viewer with at least one, and flag whether any is recent (``has_recent``)."""
    return (
        index.usable(user_titles)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("usable_titles"),
            F.bool_or("is_recent").alias("has_recent"),
        )
    )


def distinct_user_topics(pairs: DataFrame, index: TopicIndex, size: int) -> DataFrame:
    """Return the distinct ``user_id`` and ``topic`` pairs across all watched titles."""
    return aggregate_topics(pairs, index, {"titles": F.count("*")}, size).drop("titles")


def reach(pairs: DataFrame, index: TopicIndex, size: int) -> DataFrame:
    """Count distinct ``viewers`` per ``topic`` and add its ``kind`` and ``name``."""
    return index.named(
        distinct_user_topics(pairs, index, size)
        .groupBy("topic")
        .agg(F.count("*").alias("viewers"))
    )

"""Exact co-watch counts between titles, without shuffling a row per account and title pair.

Titles are ordered by descending viewer count, and each pair is counted under its later title. For
each of its titles, an account emits the list of its preceding titles. These lists are partitioned
by title, so one task counts them and keeps only the neighbours with enough shared viewers. A hot
title has few preceding titles, so its lists are aggregated map-side and only the counts are shuffled.

Large accounts emit no lists, as that would cross join much of the catalog with itself. Instead,
each title stores its set of large accounts, and a pair's shared viewer count is its regular account
count plus the size of the intersection of the two sets. Pairs watched only by large accounts are
found by a tiled search that emits at most a few pairs per title.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.config import TIE_DECIMALS
from topicloom.functions import audience_tiles
from topicloom.functions.columns import jaccard, coalesce_zero, collect_sorted_set
from topicloom.operators.layout import (
    Lookup,
    partition_into_tiles,
    repartition_for_rows,
)
from topicloom.operators.ranking import number_rows, top_k
from topicloom.sources.schemas import empty_dataframe
from topicloom.sources.scratch import materialize

#: Accounts with more titles than this are treated as large.
GIANT_TITLES = 1024
#: Titles with more viewers than this are treated as hot keys.
HIT_VIEWERS = 100_000
PARTNERS_PER_TASK = 1_000_000
VOTES_PER_TASK = 1_000_000

# Each title is bit-packed into one integer code. From the most significant bits: its sort position,
# two flags, its audience size class, and its capped count of large accounts.
_MAX_LARGE_TITLES = 255
_SIZE_CLASS, _WANTED, _HIT, _PLACE = (1 << bit for bit in (8, 18, 19, 20))
_CLASSES_PER_DOUBLING = 16

_LINK_SCHEMA = "title_id string, neighbor_id string"
_PARTNER_SCHEMA = f"{_LINK_SCHEMA}, shared_viewers bigint, overlap double"
_VOTES_TYPE = "array<struct<neighbor_id: string, overlap: double, is_watched: boolean>>"


def _has_flag(flag: int) -> Column:
    return F.col("code").bitwiseAND(flag) != 0


def _size_class(code: Column) -> Column:
    return F.floor(code % _WANTED / _SIZE_CLASS)


@dataclass(frozen=True)
class _Audiences:
    #: One row per ``title_id`` that can have a neighbour, with its ``viewers``, ``large`` accounts and ``code``.
    titles: DataFrame
    #: One row per regular account, with its title ``codes`` in ascending order.
    accounts: DataFrame
    large_accounts: int
    min_shared: int
    tile: int

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        min_shared: int,
        around: DataFrame | None,
        giant_titles: int,
    ) -> _Audiences:
        """Build the title and account tables from user-title pairs.

        Target titles (those in ``around``, or all) sort last, so any pair containing one is counted under a target.
        """
        account_sizes = (
            pairs.groupBy("user_id").count().filter(F.col("count") > giant_titles)
        )
        large_accounts = Lookup.of(
            number_rows(account_sizes, ["count", "user_id"], "account").drop("count")
        )
        flagged_pairs = pairs.join(large_accounts.side, "user_id", "left")
        titles = flagged_pairs.groupBy("title_id").agg(
            F.count("*").alias("viewers"), collect_sorted_set("account").alias("large")
        )
        titles = titles.filter(F.col("viewers") >= min_shared)
        if around is None:
            titles = titles.withColumn("wanted", F.lit(_WANTED))
        else:
            target_titles = around.select("title_id", F.lit(_WANTED).alias("wanted"))
            titles = titles.join(target_titles, "title_id", "left").fillna(
                {"wanted": 0}
            )
        code = (
            F.col("place") * _PLACE
            + F.when(F.col("viewers") > HIT_VIEWERS, _HIT).otherwise(0)
            + F.col("wanted")
            + F.floor(F.log2("viewers") * _CLASSES_PER_DOUBLING) * _SIZE_CLASS
            + F.least(F.size("large"), F.lit(_MAX_LARGE_TITLES))
        )
        ranked_titles = number_rows(
            titles, ["wanted", F.desc("viewers"), "title_id"], "place"
        )
        titles = ranked_titles.select(
            "title_id", "viewers", "large", code.alias("code")
        )
        regular_by_user = (
            flagged_pairs.filter(F.col("account").isNull())
            .join(titles, "title_id")
            .groupBy("user_id")
        )
        accounts = materialize(
            regular_by_user.agg(
                F.sort_array(F.collect_list("code")).alias("codes")
            ).select("codes")
        )
        return cls(titles, accounts, large_accounts.count, min_shared, giant_titles)

    def counted_pairs(self, min_overlap: float = 0.0) -> DataFrame:
        """Return exact counts for each qualifying pair watched by a regular account, in one direction only."""
        candidates = F.slice("codes", 1, F.col("earlier"))
        if min_overlap:
            # Jaccard similarity is bounded by the ratio of the smaller audience to the larger.
            max_size_class = (
                _size_class(F.col("code"))
                + math.ceil(-math.log2(min_overlap) * _CLASSES_PER_DOUBLING)
                + 1
            )
            candidates = F.filter(
                candidates, lambda candidate: _size_class(candidate) <= max_size_class
            )
        candidate_lists = (
            self.accounts.select(
                "codes", F.posexplode("codes").alias("earlier", "code")
            )
            .filter(_has_flag(_WANTED) & (F.col("earlier") > 0))
            .select("code", candidates.alias("partners"))
        )
        estimated_pairs = self.accounts.select(
            coalesce_zero(F.sum(F.pow(F.size("codes"), 2) / 2))
        ).first()[0]
        partitioned_lists = repartition_for_rows(
            candidate_lists.filter(~_has_flag(_HIT)),
            ["code"],
            estimated_pairs,
            PARTNERS_PER_TASK,
        )

        max_shared_large = F.least(
            *(
                F.col(column).bitwiseAND(_MAX_LARGE_TITLES)
                for column in ("code", "partner")
            )
        )
        shared_viewers = F.col("count") + F.size(
            F.array_intersect("large", "other_large")
        )
        return (
            _count_cooccurrences(partitioned_lists)
            .unionByName(_count_cooccurrences(candidate_lists.filter(_has_flag(_HIT))))
            .filter(
                F.col("count") + max_shared_large
                >= min(self.min_shared, _MAX_LARGE_TITLES)
            )
            .join(self.titles, "code")
            .join(
                self.titles.toDF(
                    "neighbor_id", "other_viewers", "other_large", "partner"
                ),
                "partner",
            )
            .withColumn("shared_viewers", shared_viewers)
            .withColumn(
                "overlap",
                jaccard(
                    F.col("shared_viewers"), F.col("viewers"), F.col("other_viewers")
                ),
            )
            .filter(
                (F.col("shared_viewers") >= self.min_shared)
                & (F.col("overlap") >= min_overlap)
            )
            .select("title_id", "neighbor_id", "shared_viewers", "overlap")
        )

    def among_large(
        self, k: int, tile_func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``tile_func`` to tiles pairing each target title with its top ``k`` neighbours by large accounts alone.

        Uses prefix filtering: titles that share enough large accounts must share one besides their very largest,
        which serves as the join key. Among titles with the same account set, smaller audiences always rank higher.
        """
        if self.large_accounts < self.min_shared:
            return empty_dataframe(self.titles.sparkSession, schema)
        titles = self.titles.filter(F.size("large") >= self.min_shared)
        candidates = materialize(
            top_k(titles, ["large"], ["viewers", "title_id"], k + 1, "place").drop(
                "place"
            )
        )
        prefix_account = F.explode(
            F.slice("large", 1, F.size("large") - self.min_shared + 1)
        )
        sides = (
            side.withColumn("account", prefix_account)
            for side in (titles.filter(_has_flag(_WANTED)), candidates)
        )
        left, right, tile_key = partition_into_tiles(
            *sides, ["account"], "code", "code", self.tile
        )
        return (
            left.groupBy(*tile_key)
            .cogroup(right.groupBy(*tile_key))
            .applyInArrow(tile_func, schema)
        )


def _count_cooccurrences(lists: DataFrame) -> DataFrame:
    return (
        lists.withColumn("partner", F.explode_outer("partners"))
        .groupBy("code", "partner")
        .count()
    )


def links(
    pairs: DataFrame,
    min_shared: int,
    min_overlap: float,
    giant_titles: int = GIANT_TITLES,
) -> DataFrame:
    """Return ``title_id, neighbor_id`` edges with the same connected components as all pairs meeting both thresholds.

    ``pairs`` must be materialized, distinct user-title pairs.
    """
    audiences = _Audiences.of(pairs, min_shared, None, giant_titles)
    thresholds = min_shared, min_overlap
    large_account_edges = audiences.among_large(
        0,
        lambda a, b: audience_tiles.find_spanning_edges(a, b, *thresholds),
        _LINK_SCHEMA,
    )
    return (
        audiences.counted_pairs(min_overlap)
        .select(*large_account_edges.columns)
        .unionByName(large_account_edges.distinct())
    )


def find_neighbors(
    pairs: DataFrame,
    k: int,
    min_shared: int,
    around: DataFrame | None = None,
    giant_titles: int = GIANT_TITLES,
) -> DataFrame:
    """Return the top ``k`` neighbours by exact audience overlap for each title in ``around`` (default: all titles)."""
    audiences = _Audiences.of(pairs, min_shared, around, giant_titles)
    key_cols = ["title_id", "neighbor_id"]
    metric_cols = ["shared_viewers", "overlap"]

    def select_top_neighbors(candidates: DataFrame) -> DataFrame:
        order = [F.desc("overlap"), F.desc("shared_viewers"), "neighbor_id"]
        ranked = top_k(candidates, ["title_id"], order, k, "neighbor_rank")
        return ranked.select("title_id", "neighbor_rank", "neighbor_id", *metric_cols)

    both_directions = F.array(
        F.struct(*key_cols), F.struct(*key_cols[::-1]).cast(f"struct<{_LINK_SCHEMA}>")
    )
    directed = audiences.counted_pairs().select(F.inline(both_directions), *metric_cols)
    regular_neighbors = select_top_neighbors(
        directed if around is None else directed.join(around, "title_id", "left_semi")
    )
    if audiences.large_accounts < min_shared:
        return regular_neighbors
    # Tiles undercount pairs that regular accounts also watched. Any that can make the top k have exact counts above.
    tiled_neighbors = audiences.among_large(
        k,
        lambda a, b: audience_tiles.find_top_k_neighbours(a, b, min_shared, k),
        _PARTNER_SCHEMA,
    )
    merged = (
        regular_neighbors.drop("neighbor_rank")
        .unionByName(tiled_neighbors)
        .groupBy(*key_cols)
    )
    return select_top_neighbors(
        merged.agg(*(F.max(metric).alias(metric) for metric in metric_cols))
    )


def recommend(pairs: DataFrame, title_neighbors: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unwatched titles, scored by summed overlap as neighbours of watched titles.

    Watched titles are partitioned by user before their votes are exploded, with partitions sized by vote
    count. Each task therefore sums and ranks a bounded number of votes locally. Only votes from large accounts
    are shuffled, by user and title, so neither a large account nor a hot title skews the aggregation.
    """
    vote = F.struct("neighbor_id", "overlap", F.lit(False).alias("is_watched"))
    title_votes = Lookup.of(
        title_neighbors.groupBy("title_id").agg(F.collect_list(vote).alias("votes"))
    )
    fan_out = (
        1 + title_votes.rows.select(coalesce_zero(F.max(F.size("votes")))).first()[0]
    )
    large_accounts = Lookup.of(
        pairs.groupBy("user_id").count().filter(F.col("count") > GIANT_TITLES)
    )
    large_pair_count = large_accounts.rows.select(
        coalesce_zero(F.sum("count"))
    ).first()[0]

    def join_votes(df: DataFrame) -> DataFrame:
        return df.select("user_id", "title_id").join(
            title_votes.side, "title_id", "left"
        )

    def explode_votes(df: DataFrame) -> DataFrame:
        watched_marker = F.array(
            F.struct("title_id", F.lit(None), F.col("user_id").isNotNull())
        ).cast(_VOTES_TYPE)
        return df.select(
            "user_id",
            F.inline(F.coalesce(F.concat("votes", watched_marker), watched_marker)),
        )

    def partition_by_user(df: DataFrame) -> DataFrame:
        return repartition_for_rows(
            df, ["user_id"], pairs.count() * fan_out, VOTES_PER_TASK
        )

    def select_top_titles(votes: DataFrame) -> DataFrame:
        grouped = votes.groupBy("user_id", F.col("neighbor_id").alias("title_id"))
        unwatched = grouped.agg(
            F.sum("overlap").alias("score"), F.max("is_watched").alias("seen")
        ).filter(~F.col("seen"))
        ranked = top_k(
            unwatched,
            ["user_id"],
            [F.round("score", TIE_DECIMALS).desc(), "title_id"],
            k,
            "title_rank",
        )
        return ranked.select("user_id", "title_rank", "title_id", "score")

    regular_pairs, large_pairs = (
        pairs.join(large_accounts.side, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    regular_votes = (
        join_votes(partition_by_user(regular_pairs))
        if title_votes.is_small
        else partition_by_user(join_votes(regular_pairs))
    )
    large_votes = repartition_for_rows(
        explode_votes(join_votes(large_pairs)),
        ["user_id", "neighbor_id"],
        large_pair_count * fan_out,
        VOTES_PER_TASK,
    )
    return select_top_titles(explode_votes(regular_votes)).unionByName(
        select_top_titles(large_votes)
    )

"""Per-viewer title lists: popular unwatched titles, titles that explain a pick, and a reranked shared shelf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.config import TAG
from topicloom.functions.columns import coalesce_zero
from topicloom.operators.index import TopicIndex
from topicloom.operators.layout import Lookup, explode_range, repartition_for_rows
from topicloom.operators.picks import cross_join_small, round_score
from topicloom.operators.ranking import number_rows, top_k
from topicloom.sources.scratch import materialize

PAGE_TITLES = 16
#: Accounts with more watched titles than this are handled separately to avoid skew.
LARGE_ACCOUNT = 1024
CANDIDATES_PER_TASK = 1_000_000


def popular_unwatched(
    requests: DataFrame, lists: DataFrame, key: str, watched: DataFrame, k: int
) -> DataFrame:
    """For each request, return the top ``k`` titles in its list by ``viewers`` that the user has not watched.

    ``lists`` has ``key, title_id, viewers``. ``requests`` has ``user_id, key, seen``, where ``seen``
    is an upper bound on the number of the list's titles that the user has in ``watched``. Only the
    first ``seen + k`` titles are needed, so cost scales with viewing history rather than catalog size.

    Candidates are batched into pages, then filtered against the user's watched titles and ranked in the
    same task. Only the candidates of large accounts are shuffled as individual rows, by user and title.
    """
    numbered = number_rows(lists, [key, F.desc("viewers"), "title_id"], "place")
    list_ranges = Lookup.of(
        numbered.groupBy(key).agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
    )
    list_positions = numbered.join(list_ranges.side, key).withColumn(
        "place", F.col("place") - F.col("first")
    )
    entries = F.sort_array(
        F.collect_list(F.struct("place", "title_id", "viewers"))
    ).alias("entries")
    paged = list_positions.groupBy(
        key, F.floor(F.col("place") / PAGE_TITLES).alias("page")
    ).agg(entries)
    pages = Lookup.of(paged.select(key, "page", "entries.title_id", "entries.viewers"))

    depth = F.least("size", F.col("seen") + k)
    request_depths = materialize(
        requests.join(list_ranges.side, key).select(
            "user_id", key, depth.alias("depth")
        )
    )
    num_candidates = request_depths.select(coalesce_zero(F.sum("depth"))).first()[0]
    request_depths = request_depths.withColumns(
        {
            "first": F.lit(0).cast("bigint"),
            "last": F.floor((F.col("depth") - 1) / PAGE_TITLES),
        }
    )
    large_accounts = Lookup.of(
        watched.groupBy("user_id").count().filter(F.col("count") > LARGE_ACCOUNT)
    ).side

    def repartition_by_user(df: DataFrame) -> DataFrame:
        return repartition_for_rows(
            df, ["user_id"], num_candidates, CANDIDATES_PER_TASK
        )

    def with_pages(df: DataFrame) -> DataFrame:
        slice_length = F.least(
            F.col("depth") - F.col("page") * PAGE_TITLES, F.lit(PAGE_TITLES)
        ).cast("int")
        sliced_cols = [
            F.slice(name, 1, slice_length).alias(name)
            for name in ("title_id", "viewers")
        ]
        return df.join(pages.side, [key, "page"]).select(
            "user_id", key, "page", *sliced_cols
        )

    def explode_titles(df: DataFrame, *extra_cols: str) -> DataFrame:
        exploded = df.select(
            "*",
            F.posexplode(F.arrays_zip("title_id", "viewers")).alias("index", "entry"),
        )
        return exploded.select("user_id", key, "page", "index", "entry.*", *extra_cols)

    def select_top_titles(unwatched: DataFrame) -> DataFrame:
        ranked = top_k(unwatched, ["user_id", key], ["page", "index"], k, "title_rank")
        return ranked.select("user_id", key, "title_rank", "title_id", "viewers")

    page_requests = request_depths.filter(F.col("depth") > 0).join(
        large_accounts, "user_id", "left_anti"
    )
    page_requests = page_requests.select(
        "user_id", key, "depth", F.explode(F.sequence("first", "last")).alias("page")
    )
    user_pages = (
        with_pages(repartition_by_user(page_requests))
        if pages.is_small
        else repartition_by_user(with_pages(page_requests))
    )
    history = repartition_by_user(
        watched.select("user_id", "title_id").join(
            large_accounts, "user_id", "left_anti"
        )
    ).groupBy("user_id")
    watched_lists = history.agg(F.collect_list("title_id").alias("watched")).hint(
        "merge"
    )
    candidates = explode_titles(
        user_pages.join(watched_lists, "user_id", "left"), "watched"
    )
    regular_unwatched = candidates.filter(
        ~F.array_contains("watched", F.col("title_id")).eqNullSafe(True)
    ).drop("watched")

    large_account_requests = explode_range(
        request_depths.join(large_accounts, "user_id", "left_semi"),
        "first",
        "last",
        "page",
    )
    large_account_unwatched = explode_titles(with_pages(large_account_requests)).join(
        watched.join(large_accounts, "user_id", "left_semi"),
        ["user_id", "title_id"],
        "left_anti",
    )
    return select_top_titles(regular_unwatched).unionByName(
        select_top_titles(large_account_unwatched)
    )


def top_contributing_titles(
    picks: DataFrame, user_titles: DataFrame, index: TopicIndex, k: int
) -> DataFrame:
    """For each picked ``topic``, return the ``k`` watched titles with the largest ``contribution`` to its ``tf``.

    Ties go to the most recently watched title. Each viewer's picks are joined to their titles as one
    small map, so topics that were not picked are filtered out as soon as they are exploded.
    """
    tf_by_topic = F.map_from_entries(F.collect_list(F.struct("topic", "tf")))
    picks_by_user = materialize(
        picks.groupBy("user_id").agg(tf_by_topic.alias("picked"))
    )
    contributions = (
        index.usable(user_titles)
        .join(picks_by_user, "user_id")
        .join(index.side, "title_id")
        .select(
            "user_id",
            "title_id",
            "last_day",
            "picked",
            F.inline("topics").alias("topic", "contribution"),
        )
        .withColumn(
            "share", F.col("contribution") / F.try_element_at("picked", "topic")
        )
        .filter(F.col("share").isNotNull())
        .drop("picked")
    )
    order_by = [F.desc("contribution"), F.desc("last_day"), "title_id"]
    return top_k(contributions, ["user_id", "topic"], order_by, k, "title_rank")


def build_popular_shelf(viewer_counts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` titles with the most ``viewers``, with a 1-based ``shelf_rank``."""
    top_titles = viewer_counts.orderBy(F.desc("viewers"), "title_id").limit(size)
    sorted_ids = F.sort_array(F.collect_list(F.struct(-F.col("viewers"), "title_id")))[
        "title_id"
    ]
    numbered = top_titles.select(sorted_ids.alias("titles")).select(
        F.posexplode("titles").alias("index", "title_id")
    )
    return numbered.select("title_id", (F.col("index") + 1).alias("shelf_rank"))


def rerank(
    shelf: DataFrame, tag_picks: DataFrame, index: TopicIndex, max_picks: int, k: int
) -> DataFrame:
    """For each user with picks, return the top ``k`` shelf titles by the summed score of their matching tag picks."""
    tagged_shelf = shelf.join(index.only(TAG).side, "title_id").select(
        "title_id", "shelf_rank", F.col("topics.topic").alias("tags")
    )
    picks_by_user = tag_picks.groupBy("user_id").agg(
        F.collect_list(F.struct("topic", "tag_score")).alias("picks")
    )

    def score_if_matched(position: int) -> Column:
        pick = F.get("picks", position)
        return F.when(
            F.array_contains("tags", pick["topic"]), pick["tag_score"]
        ).otherwise(0.0)

    affinity = round_score(sum(map(score_if_matched, range(max_picks))))
    scored = cross_join_small(picks_by_user, tagged_shelf).select(
        "user_id", "title_id", "shelf_rank", affinity.alias("affinity")
    )
    top_titles = top_k(
        scored, ["user_id"], [F.desc("affinity"), "shelf_rank"], k, "user_rank"
    )
    return top_titles.select(
        "user_id", "user_rank", "title_id", "shelf_rank", "affinity"
    )

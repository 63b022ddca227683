"""Iterative algorithms on the title graph. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.ranking import top_k
from topicloom.sources.scratch import IterationCheckpointer, materialize


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node is either a leaf with a single edge or only a star centre."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_leaf").alias("as_leaf"), F.count("*").alias("in_all")
    )
    return degrees.filter((F.col("as_leaf") > 0) & (F.col("in_all") > 1)).isEmpty()


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each linked ``node`` with the smallest node in its ``component``, omitting that smallest node's own row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in
    logarithmically many iterations even on a chain. Neighbours are aggregated with ``min`` rather
    than collected, so the cost of a high-degree node is proportional to its edge count.
    """
    checkpointer = IterationCheckpointer(links.sparkSession)
    with checkpointer.step():
        edges = materialize(
            links.filter(F.col(src_col) != F.col(dst_col)).select(
                F.greatest(src_col, dst_col).alias("high"),
                F.least(src_col, dst_col).alias("low"),
            )
        )
    while not _is_star_forest(edges):
        with checkpointer.step():
            large_star_edges = edges.join(
                materialize(_min_neighbors(edges, "low")), "low", "left"
            ).select("high", F.coalesce("lowest", "low").alias("low"))
            relinked_node = F.when(
                F.col("low") == F.col("lowest"), F.col("high")
            ).otherwise(F.col("low"))
            edges = materialize(
                large_star_edges.join(_min_neighbors(large_star_edges, "high"), "high")
                .select(relinked_node.alias("high"), F.col("lowest").alias("low"))
                .distinct()
            )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def propagate_tags(
    neighbors: DataFrame, title_tags: DataFrame, min_votes: int, max_tags: int
) -> DataFrame:
    """Assign untagged titles the tags held by at least ``min_votes`` neighbours, iterating until convergence.

    ``neighbors`` holds the ``title_id`` and ``neighbor_id`` of the untagged titles. Assigned tags are
    final and count as votes from the next iteration on; ``round_no`` is the iteration that assigned them.
    """
    untagged_edges = materialize(neighbors.select("title_id", "neighbor_id"))

    def get_neighbor_votes(tags: DataFrame, edges: DataFrame) -> DataFrame:
        neighbor_tags = tags.select(F.col("title_id").alias("neighbor_id"), "tag")
        return edges.join(neighbor_tags, "neighbor_id").select("title_id", "tag")

    def select_top_tags(votes: DataFrame, iteration: int) -> DataFrame:
        vote_counts = votes.groupBy("title_id", "tag").agg(
            F.count("*").cast("int").alias("votes")
        )
        eligible_tags = vote_counts.filter(F.col("votes") >= min_votes)
        top_tags = top_k(
            eligible_tags, ["title_id"], [F.desc("votes"), "tag"], max_tags, "place"
        )
        return top_tags.drop("place").withColumn("round_no", F.lit(iteration))

    seed_votes = materialize(get_neighbor_votes(title_tags, untagged_edges))
    checkpointer = IterationCheckpointer(neighbors.sparkSession)
    with checkpointer.step():
        assigned_tags, previous_count = materialize(select_top_tags(seed_votes, 1)), 0
    for iteration in count(2):
        current_count = assigned_tags.count()
        if current_count == previous_count:
            return assigned_tags
        votes = seed_votes.unionByName(
            get_neighbor_votes(assigned_tags, untagged_edges)
        ).join(assigned_tags, "title_id", "left_anti")
        with checkpointer.step():
            assigned_tags, previous_count = (
                materialize(
                    assigned_tags.unionByName(select_top_tags(votes, iteration))
                ),
                current_count,
            )

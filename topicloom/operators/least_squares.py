"""Alternating least squares (ALS) over user-title links that are partitioned into blocks once.

In each step, every block of the fixed side sends one packet of vectors to each task that needs them, and
each task solves its few blocks sequentially. An id with too many links for a single block is hot: it is split
into chunks across blocks, and the chunks' moments are summed before the id is solved. Blocks and chunks
only determine where sums are computed, so their sizes affect the vectors only through rounding error.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.config import AlsSettings
from topicloom.functions import factor_blocks, kernels, vectors
from topicloom.functions.columns import hash_salt, salt_bucket_count
from topicloom.operators.layout import Lookup, partitions_for
from topicloom.sources.scratch import IterationCheckpointer, materialize

#: Approximate maximum number of links per block. ``CHUNK_LINKS`` is the equivalent per chunk.
BLOCK_LINKS = 2_000_000
CHUNK_LINKS = 100_000

VECTOR_SCHEMA = "id string, interactions bigint, features array<float>"

_BLOCK_LAYOUT_SCHEMA = "block int, ids array<string>, members binary, links binary"
_BLOCK_VECTORS_SCHEMA = "block int, members binary, vectors binary"
_SOLUTION_SCHEMA = (
    f"{_BLOCK_VECTORS_SCHEMA}, gram array<double>, id string, moments array<double>"
)
_PACKET_SCHEMA = "block int, origin int, data binary"
_GRAM_BUCKETS = 64
# Maximum number of blocks that ``BLOCK_LINKS`` links are split into to use otherwise idle cores.
_MAX_SPLITS = 128


def _sum_gram_matrices(
    partial_grams: DataFrame, count: int, factors: int
) -> np.ndarray:
    """Sum about ``count`` partial Gram matrices, collecting only a bounded number to the driver."""
    if count > _GRAM_BUCKETS:
        partial_grams = partial_grams.groupBy(
            F.spark_partition_id() % _GRAM_BUCKETS
        ).agg(vectors.vector_sum("gram").alias("gram"))
    return sum(
        (np.array(row.gram) for row in partial_grams.collect()), np.zeros(factors**2)
    ).reshape(factors, factors)


@dataclass(frozen=True)
class FixedFactors:
    """One side's factor vectors: one row per block, one row per hot id, and the Gram matrix of all vectors."""

    blocks: DataFrame
    hot: DataFrame | None
    gram: np.ndarray

    @property
    def vectors(self) -> DataFrame:
        """The vectors, materialized as one row per id."""
        factors = len(self.gram)
        vector_rows = self.blocks.mapInArrow(
            lambda batches: factor_blocks.blocks_to_vector_rows(batches, factors),
            VECTOR_SCHEMA,
        )
        return materialize(
            vector_rows
            if self.hot is None
            else vector_rows.unionByName(self.hot.select(*vector_rows.columns))
        )

    def packets(self, tasks: int) -> DataFrame:
        """Build the packets of vectors needed by each of the other side's ``tasks``."""
        factors = len(self.gram)
        block_packets = self.blocks.mapInArrow(
            lambda batches: factor_blocks.route_factors(batches, factors, tasks),
            _PACKET_SCHEMA,
        )
        if self.hot is None:
            return block_packets
        hot_vectors = self.hot.select("id", "features")
        return block_packets.unionByName(
            hot_vectors.mapInArrow(
                lambda batches: factor_blocks.replicate_hot_factors(batches, tasks),
                _PACKET_SCHEMA,
            )
        )


@dataclass(frozen=True)
class AlsSide:
    """The block layout of the user or title side, used to solve its vectors with the other side fixed."""

    #: One row per ``block`` that has links.
    rows: DataFrame
    blocks: int
    hot: Lookup

    @cached_property
    def tasks(self) -> int:
        """The fewest tasks that keep the cores busy and fit all blocks, since vectors are replicated per task."""
        return min(
            self.blocks,
            partitions_for(
                self.rows.sparkSession, self.blocks, factor_blocks.BLOCKS_PER_TASK
            ),
        )

    @cached_property
    def by_task(self) -> DataFrame:
        """The blocks, partitioned by the ``task`` that solves them."""
        task_blocks = self.rows.select(
            (F.col("block") % self.tasks).alias("task"), "block", "members", "links"
        )
        return task_blocks.repartitionById(self.tasks, "task")

    @contextmanager
    def kept_in_place(self) -> Iterator[None]:
        """Cache the links, partitioned by task, for the duration of the context so each step shuffles only vectors."""
        self.by_task.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The planner only knows a cache's partitioning once it is materialized.
            self.by_task.count()
            yield
        finally:
            self.by_task.unpersist()

    def holding(self, fixed_vectors: DataFrame, factors: int) -> FixedFactors:
        """Build this side's fixed factors from the materialized ``fixed_vectors``, which must cover all its ids.

        Vectors for any other ids contribute only to the Gram matrix.
        """
        fixed_vectors = fixed_vectors.select("id", "features")
        assigned_vectors = (
            self.rows.select("block", F.explode("ids"))
            .toDF("target", "id")
            .join(fixed_vectors, "id")
        )
        grouped_members, grouped_vectors = (
            df.repartitionById(self.blocks, key).groupBy(key)
            for df, key in (
                (self.rows.select("block", "members"), "block"),
                (assigned_vectors, "target"),
            )
        )
        fixed_blocks = grouped_members.cogroup(grouped_vectors).applyInArrow(
            lambda block, block_vectors: factor_blocks.build_fixed_factor_block(
                block, block_vectors
            ),
            _BLOCK_VECTORS_SCHEMA,
        )
        hot_vectors = (
            fixed_vectors.join(self.hot.side, "id", "left_semi")
            if self.hot.count
            else None
        )
        partial_grams = fixed_vectors.select("features").mapInArrow(
            kernels.gram_parts, "gram array<double>"
        )
        return FixedFactors(
            fixed_blocks,
            hot_vectors,
            _sum_gram_matrices(partial_grams, _GRAM_BUCKETS + 1, factors),
        )

    def solve(self, fixed: FixedFactors, settings: AlsSettings) -> FixedFactors:
        """Solve for each id's vector given the other side's ``fixed`` factors, and materialize the result."""
        loss_params = (fixed.gram, settings.alpha, settings.regularisation)
        tasks = self.tasks
        packets = fixed.packets(tasks).toDF("target", "origin", "data")
        cogrouped = self.by_task.groupBy("task").cogroup(
            packets.repartitionById(tasks, "target").groupBy("target")
        )
        solved = materialize(
            cogrouped.applyInArrow(
                lambda task_blocks, task_packets: factor_blocks.solve_blocks(
                    task_blocks, task_packets, tasks, *loss_params
                ),
                _SOLUTION_SCHEMA,
            )
        )
        hot_vectors = None
        partial_grams = solved.select("gram")
        if self.hot.count:
            chunks = solved.filter(F.col("id").isNotNull()).groupBy("id")
            total_moments = chunks.agg(vectors.vector_sum("moments").alias("moments"))
            schema = f"{VECTOR_SCHEMA}, gram array<double>"
            hot_vectors = materialize(
                total_moments.mapInArrow(
                    lambda batches: factor_blocks.solve_moments(batches, *loss_params),
                    schema,
                )
            )
            partial_grams = partial_grams.unionByName(hot_vectors.select("gram"))
        blocks = solved.filter(F.col("block").isNotNull()).select(
            "block", "members", "vectors"
        )
        return FixedFactors(
            blocks,
            hot_vectors,
            _sum_gram_matrices(partial_grams.dropna(), self.blocks, settings.factors),
        )


@dataclass(frozen=True)
class AlsSides:
    """User and title block layouts of materialized, distinct pairs, reusable across training runs and settings."""

    users: AlsSide
    titles: AlsSide

    @classmethod
    def of(cls, pairs: DataFrame) -> AlsSides:
        num_pairs = pairs.count()
        directions = (("user_id", "title_id"), ("title_id", "user_id"))
        num_blocks = min(
            partitions_for(pairs.sparkSession, num_pairs, BLOCK_LINKS),
            1 + num_pairs * _MAX_SPLITS // BLOCK_LINKS,
        )
        assigned_pairs = pairs.select("user_id", "title_id")
        hot_ids = {}
        for id_col, other_col in directions:
            chunk_counts = pairs.groupBy(F.col(id_col).alias("id")).agg(
                salt_bucket_count(F.count("*"), CHUNK_LINKS).alias("chunks")
            )
            hot_ids[id_col] = Lookup.of(chunk_counts.filter(F.col("chunks") > 1))
            assigned_pairs = assigned_pairs.join(
                hot_ids[id_col].side.toDF(id_col, "chunks"), id_col, "left"
            ).select(
                *assigned_pairs.columns,
                hash_salt(
                    F.struct(id_col, hash_salt(other_col, F.col("chunks"))), num_blocks
                ).alias(f"{id_col}_block"),
                F.col("chunks").isNotNull().alias(f"{id_col}_is_hot"),
            )

        links = assigned_pairs.select(
            *[
                f"{id_col}{suffix}"
                for id_col, _ in directions
                for suffix in ("", "_block", "_is_hot")
            ]
        )
        packed_links = links.toDF(*factor_blocks.LINK_COLUMNS).mapInArrow(
            lambda batches: factor_blocks.partition_links_bidirectional(
                batches, num_blocks
            ),
            "block int, data binary",
        )
        grouped_links = packed_links.repartitionById(2 * num_blocks, "block").groupBy(
            "block"
        )
        block = F.col("block")
        block_layout = materialize(
            grouped_links.applyInArrow(
                lambda table: factor_blocks.build_block_layout(table),
                _BLOCK_LAYOUT_SCHEMA,
            )
        )
        users = AlsSide(
            block_layout.filter(block < num_blocks), num_blocks, hot_ids["user_id"]
        )
        titles = AlsSide(
            block_layout.filter(block >= num_blocks).withColumn(
                "block", block - num_blocks
            ),
            num_blocks,
            hot_ids["title_id"],
        )
        return cls(users, titles)

    @property
    def title_ids(self) -> DataFrame:
        return self.titles.rows.select(F.explode("ids").alias("id")).distinct()


def run_als(
    sides: AlsSides, start: DataFrame, settings: AlsSettings
) -> tuple[DataFrame, DataFrame]:
    """Return user and title vectors after ``settings.iterations`` ALS iterations from the ``start`` title vectors."""
    checkpointer = IterationCheckpointer(start.sparkSession)
    title_factors = None
    with sides.users.kept_in_place(), sides.titles.kept_in_place():
        with checkpointer.step():
            user_factors = sides.users.solve(
                sides.titles.holding(start, settings.factors), settings
            )
        for _ in range(settings.iterations):
            with checkpointer.step():
                title_factors = sides.titles.solve(user_factors, settings)
                user_factors = sides.users.solve(title_factors, settings)
    with checkpointer.step():
        return user_factors.vectors, title_factors.vectors

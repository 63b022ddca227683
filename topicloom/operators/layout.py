"""Join and partitioning helpers: size-checked broadcasts, size-based repartitioning and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from topicloom.functions.columns import (
    explode_salts,
    hash_salt,
    salt_bucket_count,
    coalesce_zero,
)
from topicloom.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.topicloom.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 << 20

#: Cap on size-based partition counts, unless ``spark.sql.shuffle.partitions`` is higher.
MAX_SIZED_PARTITIONS = 1 << 18
JOINED_ROWS_PER_TASK = 4_000_000


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes within a row, including offsets and padding."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(16),
        )
    if isinstance(data_type, ArrayType):
        header_bytes = F.lit(24).cast("bigint")
        total_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_bytes, header_bytes)
    return (
        coalesce_zero(F.octet_length(value)) + 16
        if isinstance(data_type, StringType)
        else F.lit(8)
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized table whose estimated in-memory size has been checked against the broadcast limit."""

    rows: DataFrame
    is_small: bool
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        rows = materialize(df)
        size_bytes, row_count = rows.select(
            F.sum(_estimate_size_bytes(F.struct(*rows.columns), rows.schema)),
            F.count("*"),
        ).first()
        broadcast_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        return cls(rows, (size_bytes or 0) <= broadcast_limit, row_count)

    @property
    def side(self) -> DataFrame:
        """The rows as a join input: broadcast if small, otherwise shuffled with adaptive skew handling."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``other``, handling skewed keys.

    The distinct keys are materialized first. If they can be broadcast, ``rows`` is not shuffled. Otherwise,
    adaptive execution can split the skewed join, which it cannot do directly on top of an aggregation.
    """
    return rows.join(Lookup.of(other.select(key).distinct()).side, key, "left_semi")


def partitions_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count for about ``rows_per_task`` rows each, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SIZED_PARTITIONS
    )
    return min(max(math.ceil(rows / rows_per_task / cores), 1) * cores, max_partitions)


def repartition_for_rows(
    df: DataFrame, keys: Sequence[str], rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys``, sized for a downstream workload of about ``rows`` rows.

    Adaptive execution sizes partitions by their input, which yields too few partitions before a
    step that multiplies rows or is expensive per row.
    """
    return df.repartition(partitions_for(df.sparkSession, rows, rows_per_task), *keys)


def partition_into_tiles(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_id: str,
    right_id: str,
    tile: int = 512,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides partitioned into tiles, and the tile key columns. Matching rows share exactly one tile.

    A key with more than ``tile`` rows on a side is salted by the hash of that side's id, and each pair
    of salt buckets is a tile. Both inputs are read twice, so they should be materialized or cheap to recompute.
    """
    all_keys = left.select(*key, F.lit(True).alias("_left")).unionByName(
        right.select(*key, F.lit(False).alias("_left"))
    )
    key_counts = all_keys.groupBy(*key).agg(
        F.count_if("_left").alias("_lefts"),
        F.count_if(~F.col("_left")).alias("_rights"),
    )
    # Non-hot keys are aggregated into one row with a null key, which never matches in the join.
    is_hot = F.greatest("_lefts", "_rights") > tile
    hot_keys = materialize(
        key_counts.groupBy(
            *[F.when(is_hot, F.col(name)).alias(name) for name in key]
        ).agg(
            salt_bucket_count(F.max("_lefts"), tile).alias("_left_lanes"),
            salt_bucket_count(F.max("_rights"), tile).alias("_right_lanes"),
            F.sum((F.col("_lefts") + 1.0) * (F.col("_rights") + 1)).alias("_work"),
        )
    )
    estimated_rows = hot_keys.select(coalesce_zero(F.sum("_work"))).first()[0]
    tile_key = [*key, "_left_lane", "_right_lane"]

    def salt_and_repartition(
        rows: DataFrame, id_col: str, side: str, other: str
    ) -> DataFrame:
        salted = rows.join(hot_keys, list(key), "left").select(
            *rows.columns,
            hash_salt(id_col, F.coalesce(f"_{side}_lanes", F.lit(1))).alias(
                f"_{side}_lane"
            ),
            explode_salts(F.coalesce(f"_{other}_lanes", F.lit(1))).alias(
                f"_{other}_lane"
            ),
        )
        return repartition_for_rows(
            salted, tile_key, estimated_rows, JOINED_ROWS_PER_TASK
        )

    return (
        salt_and_repartition(left, left_id, "left", "right"),
        salt_and_repartition(right, right_id, "right", "left"),
        tile_key,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_id: str,
    right_id: str,
    tile: int = 512,
) -> DataFrame:
    """Inner join with salting for keys that may be skewed on both sides. Returns the same rows as a plain join."""
    left, right, tile_key = partition_into_tiles(
        left, right, key, left_id, right_id, tile
    )
    return left.join(right.hint("merge"), tile_key).drop("_left_lane", "_right_lane")


def explode_range(
    df: DataFrame, first: str, last: str, name: str, step: int = 4096
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last``. Long ranges are split across tasks in chunks of ``step``."""
    chunks = df.filter(F.col(first) <= F.col(last)).withColumn(
        "_start", F.explode(F.sequence(first, last, F.lit(step)))
    )
    chunk_values = F.sequence("_start", F.least(F.col("_start") + step - 1, last))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(name, F.explode(chunk_values))
        .drop("_start")
    )

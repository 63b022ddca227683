"""Deterministically shuffle rows into equal-sized shards, using only built-in Spark functions.

Rows get global row numbers, which a keyed Feistel network permutes. A row's shard and slot are
computed directly from its number, so changing the seed or shard count does not require another sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.corpus import KEY_COLUMNS, Corpus, let
from topicloom.operators.ranking import number_rows

_FEISTEL_ROUNDS = 8


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of ``[0, size)``.

    The Feistel network operates on the two coordinates of a nearly square grid just large enough for
    ``size`` values (Black and Rogaway, 2002). Out-of-range results are cycle-walked back into range,
    which takes at most as many steps as the grid has unused cells.
    """
    high = math.isqrt(max(size, 1) - 1) + 1
    low = max(-(-size // high), 1)

    def apply_round(value: Column, key: Column) -> Column:
        left = F.call_function("div", value, F.lit(low))
        right = value % low
        return (
            right * high
            + (left + F.pmod(F.xxhash64(F.lit(seed), key, right), F.lit(high))) % high
        )

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_round
        )

    def cycle_walk(value: Column) -> Column:
        unused_cells = F.sequence(F.lit(size), F.greatest(value, F.lit(high * low - 1)))
        return F.aggregate(
            unused_cells,
            value,
            lambda acc, _: F.when(acc < size, acc).otherwise(apply_feistel(acc)),
        )

    return let(
        apply_feistel(index.cast("bigint")),
        lambda value: F.when(value < size, value).otherwise(cycle_walk(value)),
    )


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (position in the shard, contiguous from 0) to every row of ``docs``.

    Shard row counts differ by at most one and are independent of the input partitioning. Existing columns
    with these names are replaced. Rows are numbered by ``doc_id``, nulls last, then by a hash of the
    text, which may be null. Rows that tie on both get distinct positions in arbitrary order.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    corpus = Corpus(docs)
    # Salt the sort key with the source partition id so that range partitioning can split heavily duplicated rows.
    numbered = number_rows(
        corpus.rows.withColumn("origin", F.spark_partition_id()),
        [*KEY_COLUMNS, "origin"],
        "number",
    )
    permuted = numbered.withColumn(
        "position", permute_index(F.col("number"), numbered.count(), seed)
    )
    return corpus.restore(
        permuted,
        row_number=F.col("number"),
        shard=(F.col("position") % shards).cast("int"),
        slot=F.call_function("div", F.col("position"), F.lit(shards)),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet to new ``shard=<n>`` partition directories, sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

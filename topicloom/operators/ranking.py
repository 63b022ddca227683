"""Top-k rows per group, and consecutive row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.columns import long_array
from topicloom.sources.scratch import materialize

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33


def rank_within(group_cols: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Return the 1-based row number within each group. For bounded groups only; ``top_k`` handles any size."""
    return F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``rank_col``.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so even a hot key
    shuffles only ``k`` rows from each partition.
    """
    return df.withColumn(rank_col, rank_within(group_cols, order_by)).filter(
        F.col(rank_col) <= k
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively from ``start``, sorted by ``order_by``.

    Rows are range-sorted and materialized with their offset within the partition. Only the partition
    sizes are collected to the driver, to convert those offsets into global row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    row_number = F.get(long_array(offsets), partition_id) + F.col("_place").bitwiseAND(
        (1 << _ROW_OFFSET_BITS) - 1
    )
    return sorted_df.withColumn(output_col, row_number).drop("_place")

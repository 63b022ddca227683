from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import create_df, collect_sorted_tuples
from topicloom.operators.layout import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    explode_range,
    partitions_for,
    tiled_join,
)
from topicloom.operators.ranking import number_rows


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    df = create_df(spark, [("x" * 1000,), (None,)], "name string")
    configure(BROADCAST_LIMIT_SETTING, 1100)
    assert Lookup.of(df).is_small
    configure(BROADCAST_LIMIT_SETTING, 1000)
    assert not Lookup.of(df).is_small


def test_lookup_size_estimate_includes_array_elements(spark, configure):
    df = create_df(
        spark,
        [([("x" * 100, 1)] * 50,), (None,), ([None],)],
        "items array<struct<name: string, n: int>>",
    )
    configure(BROADCAST_LIMIT_SETTING, 10_000)
    assert Lookup.of(df).is_small
    configure(BROADCAST_LIMIT_SETTING, 5_000)
    assert not Lookup.of(df).is_small


def test_partition_count_scales_in_multiples_of_parallelism_up_to_limit(
    spark, configure
):
    cores = spark.sparkContext.defaultParallelism
    assert [
        partitions_for(spark, row_count, 10)
        for row_count in (0, 10 * cores, 10 * cores + 1)
    ] == [cores, cores, 2 * cores]
    configure("spark.sql.shuffle.partitions", 500_000)
    assert partitions_for(spark, 10**12, 10) == 500_000


def test_tiled_join_matches_plain_join_and_distributes_skewed_key(spark):
    join_key = (
        F.when(F.col("id") < 200, 0)
        .when(F.col("id") % 7 > 0, F.col("id") % 50)
        .alias("key")
    )
    left_df, right_df = (
        spark.range(size).select(join_key, F.col("id").alias(name))
        for size, name in ((300, "a"), (260, "b"))
    )
    joined_df = tiled_join(left_df, right_df, ["key"], "a", "b", tile=16)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row_count
        for _, row_count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_explode_range_expands_inclusive_ranges_in_chunks(spark):
    ranges_df = create_df(
        spark,
        [("long", 3, 12), ("one", 5, 5), ("none", 2, 1)],
        "name string, first long, last long",
    )
    actual = collect_sorted_tuples(
        explode_range(ranges_df, "first", "last", "number", step=4), "name", "number"
    )
    assert actual == [*[("long", number) for number in range(3, 13)], ("one", 5)]


def test_rows_are_numbered_in_byte_order_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [
        "",
        " a",
        "A",
        "a",
        "a",
        "é",
        "￿",
        "😀",
        *[f"n{number}" for number in range(500)],
    ]
    numbered_df = number_rows(
        create_df(spark, [(name,) for name in names], "name string"),
        ["name"],
        "number",
        start=1,
    )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_tuples(numbered_df, "number", "name") == list(
        enumerate(sorted(names, key=str.encode), 1)
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "number").isEmpty()

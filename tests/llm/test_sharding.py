"""Test index permutation, shard assignment and shard writing."""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    rows,
    load_documents,
)
from topicloom.llm import queries
from topicloom.llm.sharding import assign_shards, permute_index, write_shards


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple]:
    return sort_rows(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


def test_permutation_is_bijective_including_sizes_that_need_cycle_walking(spark):
    sizes = [1, 2, 3, 5, 7, 10, 13, 17, 64, 101, 10_001]
    permuted_dfs = [
        spark.range(size).select(
            F.lit(size), permute_index(F.col("id"), size, seed=size)
        )
        for size in sizes
    ]
    actual = rows(reduce(DataFrame.union, permuted_dfs).toDF("size", "image"))
    assert actual == sort_rows((size, index) for size in sizes for index in range(size))


def test_permutation_is_uncorrelated_with_input_neighbours_and_other_seeds(spark):
    permuted_df = spark.range(5000).select(
        *(permute_index(F.col("id"), 5000, seed).alias(str(seed)) for seed in (0, 1))
    )
    first, second = (column.to_numpy() for column in permuted_df.toArrow())
    for a, b in ((first, np.arange(5000)), (first[1:], first[:-1]), (first, second)):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.06


def test_permuted_indices_beyond_32_bits_stay_in_range(spark):
    size = 10**11 + 3
    permuted_indices = rows(
        spark.range(size - 1000, size).select(
            permute_index(F.col("id"), size, 0).alias("image")
        )
    )
    assert len(set(permuted_indices)) == 1000 and all(
        0 <= index < size for (index,) in permuted_indices
    )


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    columns = "shard", "slot", "doc_id", "text"
    actual, repartitioned = (
        rows(
            assign_shards(
                create_documents_df(spark, docs, n_partitions).withColumn(
                    "Shard", F.lit("old")
                ),
                4,
            ),
            *columns,
        )
        for docs, n_partitions in ((EDGE_CASE_DOCS, 1), (EDGE_CASE_DOCS[::-1], 5))
    )
    assert actual == repartitioned
    assert [row[:2] for row in actual] == expected_shard_positions(
        len(EDGE_CASE_DOCS), 4
    ) and sort_rows(row[2:] for row in actual) == sort_rows(EDGE_CASE_DOCS)


def test_empty_input_returns_no_rows(spark):
    assert rows(assign_shards(create_documents_df(spark, []))) == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, [(n, "text") for n in range(50)]), 2),
        f"{tmp_path}/out",
    )
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(25))


def test_query_balances_rows_across_sixteen_shards(spark, medium_data):
    docs = load_documents(medium_data)
    actual = rows(queries.shuffled_shards(spark, medium_data))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert sort_rows((*row[:4], row[6]) for row in actual) == sort_rows(expected)
    assert sort_rows(row[4:6] for row in actual) == expected_shard_positions(
        len(docs), 16
    )

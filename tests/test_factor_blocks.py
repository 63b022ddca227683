"""Tests for the data shuffled between tasks during ALS training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.samples import create_df
from topicloom.functions import factor_blocks, kernels
from topicloom.operators.least_squares import AlsSides
from topicloom.sources.scratch import materialize


def test_links_are_batched_by_block_regardless_of_input_order(monkeypatch):
    monkeypatch.setattr(factor_blocks, "DEALT_LINKS", 500)
    user, title = np.divmod(np.arange(1000), 20)
    source_columns = {
        "id": user.astype(str),
        "block": (user % 2).astype(np.int32),
        "is_hot": user == 3,
    }
    links = pa.table(
        source_columns
        | {
            "other": title.astype(str),
            "other_block": title % 2,
            "other_is_hot": title == 0,
        }
    )

    def build_layout(table: pa.Table) -> list[dict]:
        packets = pa.Table.from_batches(
            factor_blocks.partition_links(table.to_batches(100))
        )
        assert (
            packets["block"].to_pylist() == [0, 1, 0, 1]
            and packets.nbytes < table.nbytes / 2
        )
        return factor_blocks.build_block_layout(packets.take([1, 3])).to_pylist()

    (block,) = build_layout(links)
    assert block["ids"] == sorted(map(str, range(1, 50, 2)))
    assert [block] == build_layout(
        links.take(np.random.default_rng(0).permutation(1000))
    )


def test_packed_vectors_are_lossless_and_smaller_than_raw_nonzero_values():
    rng = np.random.default_rng(1)
    vectors = (rng.random((5000, 37)) * (rng.random((5000, 37)) < 0.3)).astype(
        np.float32
    )
    assert len(factor_blocks._pack_vectors(vectors)) < vectors[vectors > 0].nbytes
    for original in (vectors, np.zeros((3, 5), np.float32)):
        unpacked = factor_blocks._unpack_vectors(
            pa.scalar(factor_blocks._pack_vectors(original))
        )
        assert (
            factor_blocks._to_dense(*unpacked, *original.shape).tobytes()
            == original.tobytes()
        )


def test_partitioned_links_stay_compact_with_long_ids():
    rng = np.random.default_rng(2)
    user_ids, title_ids = (
        np.array([rng.bytes(8).hex() for _ in range(count)]) for count in (1000, 2000)
    )
    user = np.arange(50_000) // 50
    title = rng.integers(0, 2000, 50_000)
    is_hot = np.zeros(50_000, bool)
    source_columns = {
        "id": title_ids[title],
        "block": np.zeros(50_000, np.int32),
        "is_hot": is_hot,
    }
    links = pa.table(
        source_columns
        | {"other": user_ids[user], "other_block": user % 8, "other_is_hot": is_hot}
    )
    packets = pa.Table.from_batches(factor_blocks.partition_links(links.to_batches()))
    assert packets.nbytes < 3 * len(links)
    assert factor_blocks.build_block_layout(packets)["ids"].to_pylist() == [
        sorted(set(title_ids[title]))
    ]


def test_moments_use_memory_layout_expected_by_solver():
    rng = np.random.default_rng(3)
    counts = np.array([1, 3, 3, 20, 70, 6000])
    vectors = rng.random((50, 6), np.float32) ** 4
    indices = rng.integers(0, 50, counts.sum())
    grams, sums, _ = factor_blocks._compute_moments(
        vectors, indices, np.cumsum(counts) - counts, counts
    )
    assert grams[:, 0].flags.c_contiguous
    vector_groups = np.split(
        vectors[indices].astype(np.float64), np.cumsum(counts)[:-1]
    )
    assert np.allclose(
        grams, [group.T @ group for group in vector_groups], rtol=1e-12, atol=0
    )
    grams += 1 + np.eye(6) / 10
    solutions = kernels.solve_nnls(grams, sums)
    gradient = np.einsum("nij,nj->ni", grams, solutions) - sums
    assert (
        solutions.min() == 0
        and gradient.min() > -1e-9
        and np.abs(gradient * solutions).max() < 1e-9
    )


def test_user_and_title_blocks_are_built_in_one_pass(spark, monkeypatch):
    pairs_df = materialize(
        create_df(
            spark,
            [("a", "x"), ("a", "y"), ("b", "x")],
            "user_id string, title_id string",
        )
    )
    map_in_arrow = type(pairs_df).mapInArrow
    calls = []
    monkeypatch.setattr(
        type(pairs_df),
        "mapInArrow",
        lambda *args: calls.append(args) or map_in_arrow(*args),
    )
    sides = AlsSides.of(pairs_df)
    actual = [
        side.rows.select("block", "ids").collect()
        for side in (sides.users, sides.titles)
    ]
    assert len(calls) == 1 and actual == [[(0, ["a", "b"])], [(0, ["x", "y"])]]

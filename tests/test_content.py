"""Tests for content-based recommendations from title tags, checked against a dense NumPy reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.samples import create_df, collect_sorted_tuples
from topicloom.functions.postings import InvertedIndex
from topicloom.operators import content


def generate_tag_vectors(count: int, tags: int, density: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    return (
        rng.integers(1, 4, (count, tags)) * (rng.random((count, tags)) < density) * 1.0
    )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def brute_force_top_k(
    users: np.ndarray, titles: np.ndarray, watched: set, k: int
) -> list[tuple]:
    rows = []
    for user, scores in enumerate(
        np.floor(normalise_vectors(users) @ normalise_vectors(titles).T * 1e6 + 0.5)
        / 1e6
    ):
        ranked = [
            t
            for t in np.argsort(-scores, kind="stable").tolist()
            if scores[t] and (user, t) not in watched
        ]
        rows += [
            (user, rank, title, scores[title])
            for rank, title in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("cell_titles", [1000, 70])
def test_recommendations_match_brute_force_with_ties_and_watched_titles(
    spark, monkeypatch, cell_titles
):
    def create_tags_df(vectors: np.ndarray, id_col: str):
        rows = [
            (f"{row:03}", tag, float(vectors[row, tag]))
            for row, tag in np.argwhere(vectors).tolist()
        ]
        return create_df(spark, rows, f"{id_col} string, topic long, weight double")

    monkeypatch.setattr(content, "CELL_TITLES", cell_titles)
    users = generate_tag_vectors(40, 12, 0.3)
    titles = generate_tag_vectors(200, 12, 0.2)
    watched = {(n % 40, n % 199) for n in range(900)}
    watched_df = create_df(
        spark,
        [(f"{user:03}", f"{title:03}") for user, title in watched],
        "user_id string, title_id string",
    )
    actual = collect_sorted_tuples(
        content.recommend_by_content(
            create_tags_df(users, "user_id"),
            create_tags_df(titles, "title_id"),
            watched_df,
            9,
        )
    )
    assert [
        (int(user), rank, int(title), score) for user, rank, title, score in actual
    ] == brute_force_top_k(users, titles, watched, 9)


def test_inverted_index_prunes_most_titles():
    def to_sparse_vectors(vectors: np.ndarray) -> pa.ListArray:
        return pa.array(
            [
                [{"axis": n, "weight": vector[n]} for n in np.flatnonzero(vector)]
                for vector in normalise_vectors(vectors)
            ]
        )

    users = generate_tag_vectors(50, 200, 0.15) * np.random.default_rng(0).lognormal(
        size=(50, 200)
    )
    titles = generate_tag_vectors(8000, 200, 0.02)
    index = InvertedIndex(to_sparse_vectors(titles), 6)
    (actual,) = index.best(
        to_sparse_vectors(users), np.full(50, 5e-7), np.empty(0), 20, 0
    )
    assert list(zip(*actual)) == [
        (user, *match)
        for user, _, *match in brute_force_top_k(users, titles, set(), 20)
    ]
    assert index.products < 0.1 * 50 * 8000

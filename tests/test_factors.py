"""Tests for the factor model's components, using dense NumPy references and synthetic user preferences."""

from __future__ import annotations

import random
import re
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import run_reference_query
from tests.samples import AS_OF, create_df, collect_sorted_tuples
from topicloom import AlsSettings
from topicloom.day import Day
from topicloom.functions import kernels
from topicloom.functions.item_tree import ItemTree
from topicloom.functions.shortlists import TopKCollector
from topicloom.operators import factors, least_squares, nearest
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING
from topicloom.sources.scratch import materialize

PAIRS_SCHEMA = "user_id string, title_id string"


def collect_vectors(df) -> dict[str, np.ndarray]:
    return {row.id: np.array(row.features) for row in df.collect()}


def create_vector_df(spark, vectors: dict[str, np.ndarray], id_col: str):
    rows = [(name, vector.tolist()) for name, vector in vectors.items()]
    return create_df(spark, rows, f"{id_col} string, features array<float>")


def compute_loss(
    model: factors.FactorModel, pairs: list[tuple], settings: AlsSettings
) -> float:
    users = collect_vectors(model.users)
    titles = collect_vectors(model.titles)
    loss = np.square(
        np.array(list(users.values())) @ np.array(list(titles.values())).T
    ).sum()
    for user, title in pairs:
        score = users[user] @ titles[title]
        squared_norms = users[user] @ users[user] + titles[title] @ titles[title]
        loss += (
            (1 + settings.alpha) * (1 - score) ** 2
            - score**2
            + settings.regularisation * squared_norms
        )
    return loss


def test_nnls_solver_matches_exhaustive_search_over_supports():
    rng = np.random.default_rng(0)
    roots = rng.normal(size=(300, 5, 5))
    rhs = rng.normal(size=(300, 5))
    hessians = roots @ roots.transpose(0, 2, 1) + 1e-3 * np.eye(5)
    rhs[0] = 0
    for a, b, solution in zip(hessians, rhs, kernels.solve_nnls(hessians, rhs)):
        min_loss = 0.0
        for support in map(np.array, product([False, True], repeat=5)):
            x = np.linalg.solve(a[support][:, support], b[support])
            min_loss = (
                min(min_loss, -b[support] @ x / 2) if (x >= 0).all() else min_loss
            )
        assert (
            solution.min() >= 0
            and solution @ a @ solution / 2 - b @ solution == pytest.approx(min_loss)
        )


@pytest.mark.parametrize(
    ("item_count", "cell_items"), [(120, 1000), (120, 16), (3000, 1000)]
)
def test_top_matches_equal_brute_force_with_ties_zeros_and_exclusions(
    spark, item_count, cell_items
):
    rng = np.random.default_rng(3)

    def generate_sparse_vectors(count: int, prefix: str) -> dict[str, np.ndarray]:
        values = rng.integers(0, 9, (count, 6)) * (rng.random((count, 6)) < 0.4) / 4
        return {f"{prefix}{number}": vector for number, vector in enumerate(values)} | {
            "": np.zeros(6)
        }

    queries = generate_sparse_vectors(300, "q")
    items = generate_sparse_vectors(item_count, "é")
    excluded = (
        {("q0", item) for item in list(items)[3:]}
        | {(f"q{n}", f"é{n % 120}") for n in range(300)}
        | {("q1", "?")}
    )
    matches_df = nearest.find_top_matches(
        create_vector_df(spark, queries, "query"),
        create_vector_df(spark, items, "item"),
        nearest.SearchParams(7, cell_items=cell_items),
        create_df(spark, list(excluded), "query string, item string"),
    )
    expected = []
    for query, vector in sorted(queries.items()):
        scored = sorted(
            (-float(vector @ item_vector), item)
            for item, item_vector in items.items()
            if (query, item) not in excluded
        )
        expected += [
            (query, rank, item, -score)
            for rank, (score, item) in enumerate(scored[:7], 1)
        ]
    assert [
        (query, rank, *match)
        for query, matches in collect_sorted_tuples(matches_df)
        for rank, match in enumerate(matches, 1)
    ] == expected


def generate_factor_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors that resemble trained factors: one dominant factor, a few weak ones and long-tailed norms."""
    rng = np.random.default_rng(seed)
    loadings = (
        0.3 * rng.random((count, 8)) * (rng.random((count, 8)) < 0.3)
        + np.eye(8)[rng.integers(0, 8, count)]
    )
    return loadings * rng.lognormal(0, 0.5, (count, 1))


def test_search_prunes_most_cells(spark, monkeypatch):
    score_tiles = nearest._score_tiles
    probe_counts = []

    def score_tiles_spy(queries_df, *args):
        probe_counts.append(queries_df.count())
        return score_tiles(queries_df, *args)

    monkeypatch.setattr(nearest, "_score_tiles", score_tiles_spy)
    queries, items = (
        {str(n): vector for n, vector in enumerate(generate_factor_vectors(size, size))}
        for size in (200, 3200)
    )
    search_params = nearest.SearchParams(10, cell_items=100)
    nearest.find_top_matches(
        create_vector_df(spark, queries, "query"),
        create_vector_df(spark, items, "item"),
        search_params,
    )
    assert probe_counts[0] == 200 and sum(probe_counts) < 0.15 * 200 * 32


def test_merges_matches_across_cells_without_explode(spark):
    primary_matches = [
        ("a", [("y", 3.0), ("z", 1.0)]),
        ("b", [("x", 1.0)]),
        ("c", []),
        ("d", []),
    ]
    other_matches = [
        ("a", [("é", 3.0)]),
        ("a", [("B", 3.0), ("w", 1.0)]),
        ("b", []),
        ("c", [("v", 0.0)]),
    ]
    merged_df = nearest._merge_matches(
        *(
            create_df(spark, rows, nearest._MATCHES_SCHEMA)
            for rows in (primary_matches, other_matches)
        ),
        4,
    )
    top_matches = [("B", 3.0), ("y", 3.0), ("é", 3.0), ("w", 1.0)]
    assert collect_sorted_tuples(merged_df) == [
        ("a", top_matches),
        ("b", [("x", 1.0)]),
        ("c", [("v", 0.0)]),
        ("d", []),
    ]
    with redirect_stdout(StringIO()) as plan:
        merged_df.explain()
    assert "Generate" not in plan.getvalue()


def test_exclusions_are_aggregated_only_for_probed_cells(spark, monkeypatch):
    items_df = materialize(
        create_df(spark, [("near", 0), ("far", 1)], "item string, cell int")
    )
    excluded_df = materialize(
        create_df(spark, [("q", "near"), ("q", "far")], "query string, item string")
    )
    collect_list = F.collect_list
    fail_if_unprobed = F.when(F.col("item") == "far", F.raise_error("not visited"))
    monkeypatch.setattr(
        F,
        "collect_list",
        lambda column: collect_list(fail_if_unprobed.otherwise(F.col(column))),
    )
    result_df = nearest._with_exclusion_lists(
        create_df(spark, [("q", 0), ("r", 1)], "query string, cell int"),
        items_df,
        excluded_df,
        2,
    )
    assert collect_sorted_tuples(result_df) == [("q", 0, ["near"]), ("r", 1, [])]


def test_highest_norm_items_share_a_cell_regardless_of_direction(spark):
    items = {
        f"{kind}{n}": np.eye(4)[n % 4] * norm
        for kind, norm in (("hit", 5), ("rare", 0.1))
        for n in range(8)
    }
    cells_df = nearest._assign_cells(create_vector_df(spark, items, "item"), 8)
    assert {
        (item[:-1], cell)
        for item, cell in collect_sorted_tuples(cells_df, "item", "cell")
    } == {("hit", 0), ("rare", 1)}


def test_few_scored_unit_vectors_reach_top_k_collector(monkeypatch):
    rng = np.random.default_rng(2)
    offer = TopKCollector.offer
    candidate_counts = []
    monkeypatch.setattr(
        TopKCollector,
        "offer",
        lambda self, *args: candidate_counts.append(len(args[0])) or offer(self, *args),
    )
    vectors = rng.random((6000, 40)) ** 6
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = ItemTree(unit_vectors)
    ((_, item_indices, _),) = tree.best(
        unit_vectors[:200], np.full(200, -np.inf), np.arange(200) * 6001, 10, 0
    )
    assert (
        item_indices.tolist()
        == np.argsort(-unit_vectors[:200] @ unit_vectors.T)[:, 1:11].ravel().tolist()
    )
    assert sum(candidate_counts) < tree.products / 20


def test_fold_in_vectors_are_optimal_including_split_hot_key(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "CHUNK_LINKS", 8)
    rng = np.random.default_rng(5)
    settings = AlsSettings(factors=6)
    titles = {
        f"t{number}": vector
        for number, vector in enumerate(rng.integers(0, 5, (60, 6)) / 8)
    }
    watched = {
        "a": ["t1", "t2", "t3"],
        "same as a": ["t3", "t1", "t2", "unknown"],
        "": ["t9"],
    }
    watched["hot"] = list(titles)[:50]
    pairs_df = create_df(
        spark,
        [(user, title) for user, history in watched.items() for title in history],
        PAIRS_SCHEMA,
    )
    user_vectors = collect_vectors(
        factors.fold_in(pairs_df, create_vector_df(spark, titles, "id"), settings)
    )

    title_matrix = np.array(list(titles.values()))
    for user, history in watched.items():
        is_watched = np.array([title in history for title in titles])
        residual = np.where(is_watched, 1 + settings.alpha, 1) * (
            title_matrix @ user_vectors[user] - is_watched
        )
        gradient = (
            residual @ title_matrix
            + settings.regularisation * is_watched.sum() * user_vectors[user]
        )
        assert (
            user_vectors[user].min() >= 0
            and gradient.min() > -1e-4
            and np.abs(gradient * user_vectors[user]).max() < 1e-4
        )
    assert user_vectors["a"].tolist() == user_vectors["same as a"].tolist()


class TestPlantedTastes:
    """Tests on three synthetic user groups, each of which watches only its own titles."""

    SETTINGS = AlsSettings(factors=3, iterations=5)

    @pytest.fixture(scope="class")
    @classmethod
    def pairs(cls) -> list[tuple]:
        rng = random.Random(0)
        return [
            (f"{g}-u{u}", f"{g}-t{t}")
            for g in "abc"
            for u in range(30)
            for t in rng.sample(range(15), 7)
        ]

    @pytest.fixture(scope="class")
    @classmethod
    def interactions(cls, spark, pairs):
        return materialize(create_df(spark, pairs, PAIRS_SCHEMA))

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, interactions) -> factors.FactorModel:
        return factors.train(interactions, cls.SETTINGS)

    def test_recommends_unwatched_titles_from_same_group(
        self, model, interactions, pairs
    ):
        settings = replace(self.SETTINGS, titles_per_user=5, exclude_watched=True)
        recommendations = collect_sorted_tuples(
            factors.explode_recommendations(
                factors.recommend(model, interactions, settings)
            ),
            "user_id",
            "title_id",
        )
        assert len(recommendations) == 90 * 5 and not set(recommendations) & set(pairs)
        assert all(user[0] == title[0] for user, title in recommendations)

    def test_seed_determines_vectors(self, model, interactions):
        baseline = collect_vectors(model.titles)
        same_seed = collect_vectors(factors.train(interactions, self.SETTINGS).titles)
        other_seed = collect_vectors(
            factors.train(interactions, replace(self.SETTINGS, seed=1)).titles
        )
        assert all(
            np.allclose(baseline[title], same_seed[title], atol=1e-5)
            for title in baseline
        )
        assert not all(
            np.allclose(baseline[title], other_seed[title], atol=1e-5)
            for title in baseline
        )

    @pytest.mark.parametrize(
        ("partitions", "block_links", "chunk_links"), [(1, 30, 1000), (13, 1000, 5)]
    )
    def test_partitions_blocks_and_chunks_do_not_change_the_vectors(
        self,
        spark,
        configure,
        monkeypatch,
        model,
        pairs,
        partitions,
        block_links,
        chunk_links,
    ):
        configure("spark.sql.shuffle.partitions", partitions)
        monkeypatch.setattr(least_squares, "BLOCK_LINKS", block_links)
        monkeypatch.setattr(least_squares, "CHUNK_LINKS", chunk_links)
        retrained = factors.train(
            materialize(
                create_df(spark, pairs[::-1], PAIRS_SCHEMA).repartition(partitions)
            ),
            self.SETTINGS,
        )
        expected, actual = (
            collect_vectors(m.users) | collect_vectors(m.titles)
            for m in (model, retrained)
        )
        assert actual.keys() == expected.keys()
        assert all(
            np.allclose(actual[name], expected[name], atol=1e-5) for name in expected
        )

    def test_train_grid_builds_blocks_once_and_matches_single_run(
        self, monkeypatch, model, interactions
    ):
        build_sides, calls = least_squares.AlsSides.of, []
        monkeypatch.setattr(
            least_squares.AlsSides, "of", lambda df: calls.append(df) or build_sides(df)
        )
        models = factors.train_grid(
            interactions, [AlsSettings(factors=2, iterations=1), self.SETTINGS]
        )
        expected = collect_vectors(model.users)
        actual = collect_vectors(models[self.SETTINGS].users)
        assert len(calls) == 1 and all(
            np.allclose(actual[name], expected[name], atol=1e-6) for name in expected
        )

    def test_step_sends_one_packet_per_block_pair(
        self, monkeypatch, model, interactions
    ):
        monkeypatch.setattr(least_squares, "partitions_for", lambda *_: 3)
        monkeypatch.setattr(least_squares, "BLOCK_LINKS", 300)
        user_blocks = least_squares.AlsSides.of(interactions).users.holding(
            model.users, self.SETTINGS.factors
        )
        assert collect_sorted_tuples(user_blocks.packets(3), "origin", "block") == list(
            product(range(3), repeat=2)
        )

    def test_blocks_in_same_task_share_packets(self, monkeypatch, model, interactions):
        monkeypatch.setattr(
            least_squares,
            "partitions_for",
            lambda _, row_count, rows_per_task: -(-row_count // rows_per_task),
        )
        monkeypatch.setattr(least_squares, "BLOCK_LINKS", 40)
        sides = least_squares.AlsSides.of(interactions)
        assert (sides.users.blocks, sides.users.tasks) == (16, 2)
        title_blocks = sides.titles.holding(model.titles, self.SETTINGS.factors)
        assert title_blocks.packets(2).count() <= 16 * 2
        expected = collect_vectors(model.users)
        actual = collect_vectors(sides.users.solve(title_blocks, self.SETTINGS).vectors)
        assert actual.keys() == expected.keys()
        assert all(
            np.allclose(actual[name], expected[name], atol=1e-6) for name in expected
        )

    def test_links_stay_cached_without_reshuffle_until_training_ends(
        self, monkeypatch, interactions
    ):
        monkeypatch.setattr(least_squares, "BLOCK_LINKS", 300)
        sides = least_squares.AlsSides.of(interactions)
        original_materialize = least_squares.materialize
        monkeypatch.setattr(
            least_squares,
            "materialize",
            lambda df: df.explain() or original_materialize(df),
        )
        with redirect_stdout(StringIO()) as plans:
            factors._fit_model(sides, replace(self.SETTINGS, iterations=1))
        sources = re.findall(
            r"FlatMapCoGroupsInArrow \[task.*\n.*Sort.*\n\W*(\w+)", plans.getvalue()
        )
        assert sources == ["InMemoryTableScan"] * 3
        assert not any(
            side.by_task.storageLevel.useMemory for side in (sides.users, sides.titles)
        )

    def test_warm_start_from_title_vectors_reduces_loss(
        self, model, interactions, pairs
    ):
        warm_started = factors.train(
            interactions, replace(self.SETTINGS, iterations=1), model.titles
        )
        assert compute_loss(warm_started, pairs, self.SETTINGS) < compute_loss(
            model, pairs, self.SETTINGS
        )


def test_indexes_follow_byte_order_and_null_titles_count_toward_min_interactions(spark):
    rows = [(user, title) for user in ("a", "B", "") for title in ("x", "", None)] + [
        ("short", "x"),
        ("short", "y"),
    ]
    indexed_df = factors.Interactions.of(
        create_df(spark, rows, PAIRS_SCHEMA), AlsSettings()
    ).indexed
    assert collect_sorted_tuples(
        indexed_df.select("user_id", "user_index").distinct()
    ) == [("", 0), ("B", 1), ("a", 2)]
    assert collect_sorted_tuples(
        indexed_df.select("title_id", "title_index").distinct()
    ) == [("", 0), ("x", 1)]


class TestTrainedModel:
    @pytest.fixture(scope="class")
    @classmethod
    def day(cls, spark, medium_data) -> Day:
        return Day(spark, medium_data, AS_OF)

    def test_vectors_are_non_negative_and_outperform_zero_baseline(self, day):
        pairs = collect_sorted_tuples(day.interactions.pairs, "user_id", "title_id")
        model = day.factor_model
        values = np.array(
            [
                *collect_vectors(model.users).values(),
                *collect_vectors(model.titles).values(),
            ]
        )
        assert values.shape[1] == 40 and np.isfinite(values).all() and values.min() >= 0
        assert compute_loss(model, pairs, day.als) < 0.5 * (1 + day.als.alpha) * len(
            pairs
        )

    def test_recommendations_have_top_scores_across_all_titles(self, day):
        users = collect_vectors(day.factor_model.users)
        titles = np.array(list(collect_vectors(day.factor_model.titles).values()))
        scores = [
            entry.score
            for _, recs in collect_sorted_tuples(day.title_lists)
            for entry in recs
        ]
        expected = [np.sort(titles @ users[user])[::-1][:100] for user in sorted(users)]
        assert np.allclose(scores, np.concatenate(expected), atol=1e-9)

    @pytest.mark.parametrize("length", [10, 100])
    def test_approximate_search_has_high_recall_and_respects_tolerance(
        self, day, length
    ):
        settings = replace(day.als, titles_per_user=length)
        exact, approximate = (
            collect_sorted_tuples(
                factors.recommend(
                    day.factor_model,
                    day.pairs,
                    replace(settings, search_tolerance=tolerance),
                )
            )
            for tolerance in (0, 0.5)
        )
        assert [(user, len(set(recs))) for user, recs in approximate] == [
            (user, length) for user, _ in exact
        ]
        missed = [
            (e, recs[-1])
            for (_, exact_recs), (_, recs) in zip(exact, approximate)
            for e in exact_recs
            if e[0] not in dict(recs)
        ]
        assert len(missed) < 0.1 * length * len(exact)
        assert all(entry.score <= 1.5 * last.score for entry, last in missed)

    def test_similar_titles_are_ranked_by_cosine_similarity(self, day):
        unit_vectors = {
            title: v / (np.linalg.norm(v) or 1)
            for title, v in collect_vectors(day.factor_model.titles).items()
        }
        expected = [
            (title, rank, neighbor)
            for title in sorted(unit_vectors)
            for rank, (_, neighbor) in enumerate(
                sorted(
                    (-round(unit_vectors[title] @ unit_vectors[other], 12), other)
                    for other in unit_vectors
                    if other != title
                )[:10],
                1,
            )
        ]
        neighbors_df = factors.similar_titles(day.factor_model, 10)
        assert (
            collect_sorted_tuples(
                neighbors_df, "title_id", "neighbor_rank", "neighbor_id"
            )
            == expected
        )

    @pytest.mark.parametrize("broadcast_limit", [1 << 30, -1])
    def test_factor_picks_rank_topics_by_distinct_summed_scores(
        self, day, configure, medium_data, broadcast_limit
    ):
        title_topics = {
            row["title_id"]: row
            for row in run_reference_query(medium_data, "title_sets").to_pylist()
        }
        expected = []
        for user, recs in collect_sorted_tuples(day.title_lists):
            for kind, column, top_k in (("person", "people", 2), ("tag", "tags", 8)):
                topic_scores = Counter()
                for title, score in recs:
                    topic_scores.update(
                        dict.fromkeys(title_topics[title][column], score)
                        if title in title_topics
                        else {}
                    )
                min_name_by_score = {
                    round(topic_scores[name], 6): name
                    for name in sorted(topic_scores, reverse=True)
                }
                top_scores = sorted(min_name_by_score, reverse=True)[:top_k]
                expected += [
                    (user, kind, rank, min_name_by_score[total])
                    for rank, total in enumerate(top_scores, 1)
                ]

        configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
        picks_df = replace(day).factor_picks(day.factor_model, day.pairs)
        assert (
            collect_sorted_tuples(picks_df, "user_id", "kind", "rank", "name")
            == expected
        )

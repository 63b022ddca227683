"""Compare audience overlap, graph and set similarity operators with brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.samples import create_df, collect_sorted_tuples
from topicloom.operators import cowatch, graphs, similar_sets, topics
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING


def brute_force_overlaps(sets: dict[str, set]) -> list[tuple]:
    intersection_sizes = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    return [
        (a, b, count, count / len(sets[a] | sets[b]))
        for (a, b), count in intersection_sizes.items()
    ]


def brute_force_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.fixture(scope="module", params=[1, 5, 11, 100], ids="{} giants".format)
def audiences(request) -> dict[str, set]:
    """Build skewed audiences per title, with heavy users, one very popular title and a long tail."""
    rng = random.Random(request.param)
    titles = ["", *[f"t{i}" for i in range(150)]]
    titles_by_user = {
        f"giant{i}": rng.sample(titles, rng.randint(60, 120))
        for i in range(request.param)
    }
    titles_by_user |= {
        f"u{i}": [titles[0], *rng.sample(titles[:70], rng.randint(0, 9))]
        for i in range(120)
    }
    users_by_title = defaultdict(set)
    for user, watched in titles_by_user.items():
        for title in watched:
            users_by_title[title].add(user)
    return users_by_title


def create_pairs_df(spark, audiences: dict[str, set]):
    rows = [(user, title) for title, users in audiences.items() for user in users]
    return create_df(spark, rows, "user_id string, title_id string")


@pytest.mark.parametrize("every", [1, 4], ids=["all titles", "some titles"])
def test_neighbors_are_exact_when_heavy_users_skip_pair_generation(
    spark, monkeypatch, audiences, every
):
    monkeypatch.setattr(cowatch, "HIT_VIEWERS", 12)
    target_titles = sorted(audiences)[::every]
    candidates = defaultdict(list)
    for a, b, shared, overlap in brute_force_overlaps(audiences):
        if shared >= 3:
            candidates[a].append((-overlap, -shared, b))
            candidates[b].append((-overlap, -shared, a))
    expected = [
        (title, rank, neighbor, -shared, -overlap)
        for title in target_titles
        for rank, (overlap, shared, neighbor) in enumerate(
            sorted(candidates[title])[:4], 1
        )
    ]
    targets_df = (
        create_df(spark, [(title,) for title in target_titles], "title_id string")
        if every > 1
        else None
    )
    assert (
        collect_sorted_tuples(
            cowatch.find_neighbors(
                create_pairs_df(spark, audiences), 4, 3, targets_df, giant_titles=20
            )
        )
        == expected
    )


@pytest.mark.parametrize("least", [0.56, 0.7])
def test_components_are_exact_when_heavy_users_skip_pair_generation(
    spark, audiences, least
):
    edges_df = cowatch.links(
        create_pairs_df(spark, audiences), 3, least, giant_titles=20
    )
    expected = brute_force_components(
        [
            (a, b)
            for a, b, shared, overlap in brute_force_overlaps(audiences)
            if shared >= 3 and overlap >= least
        ]
    )
    assert brute_force_components(collect_sorted_tuples(edges_df)) == expected


def test_connected_components_handles_chains_hubs_reverse_edges_and_self_loops(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(300, 400)],
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    assert collect_sorted_tuples(
        graphs.connected_components(create_df(spark, edges, "a int, b int"), "a", "b")
    ) == brute_force_components(edges)


def test_tags_propagate_one_hop_per_iteration_and_are_not_overwritten(spark):
    neighbors_by_title = {"x": "abc", "y": "abx", "z": "xyq", "q": "z"}
    tags_by_title = {"a": "KLM", "b": "KLN", "c": "LMN"}
    edges = [
        (title, neighbor)
        for title, neighbors in neighbors_by_title.items()
        for neighbor in neighbors
    ]
    actual_df = graphs.propagate_tags(
        create_df(spark, edges, "title_id string, neighbor_id string"),
        create_df(
            spark,
            [(title, tag) for title, tags in tags_by_title.items() for tag in tags],
            "title_id string, tag string",
        ),
        min_votes=2,
        max_tags=2,
    )
    assert collect_sorted_tuples(actual_df) == [
        ("x", "K", 2, 1),
        ("x", "L", 3, 1),
        ("y", "K", 2, 1),
        ("y", "L", 2, 1),
        ("z", "K", 2, 2),
        ("z", "L", 2, 2),
    ]


def test_find_ancestors_handles_deep_chains_and_cycles(spark):
    parents = {
        **{n: n + 1 for n in range(40)},
        40: 37,
        50: 50,
        51: 999,
        52: None,
        53: 52,
    }
    expected = set()
    for topic in parents:
        ancestor = parents[topic]
        while ancestor in parents and (topic, ancestor) not in expected:
            expected.add((topic, ancestor))
            ancestor = parents[ancestor]
    actual_df = topics.find_ancestors(
        create_df(spark, list(parents.items()), "topic_id long, parent_id long")
    )
    assert collect_sorted_tuples(actual_df, "topic_id", "ancestor_id") == sorted(
        expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_pairs_match_brute_force_across_set_sizes(spark, threshold):
    rng, sets = random.Random(7), {"": {"hit"}}
    for size in (1, 2, 3, 5, 12, 24, 33, 60, 100, 180):
        base_tokens = rng.sample(range(600), size)
        for variant in range(9):
            sampled_tokens = rng.sample(base_tokens, rng.randint((size + 1) // 2, size))
            extra_tokens = [
                *rng.sample(range(600), rng.randint(0, size // 2)),
                *["hit"] * (variant % 2),
            ]
            sets[f"s{size}-{variant}"] = set(map(str, sampled_tokens + extra_tokens))
    sets |= {f"copy{i}": sets["s12-0"] for i in range(25)}
    rows = [(name, token) for name, tokens in sets.items() for token in tokens]
    members_df = create_df(spark, rows, "id string, token string")
    actual_df = similar_sets.similar_pairs(members_df, threshold, row_tokens=1)
    assert collect_sorted_tuples(actual_df) == [
        pair for pair in brute_force_overlaps(sets) if pair[3] >= threshold
    ]


@pytest.mark.parametrize("broadcast_limit", [1 << 30, -1])
def test_recommend_sums_votes_and_scales_partitions_with_vote_count(
    spark, configure, monkeypatch, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    monkeypatch.setattr(cowatch, "GIANT_TITLES", 10)
    monkeypatch.setattr(cowatch, "VOTES_PER_TASK", 50)
    rng = random.Random(1)
    titles = [f"t{i}" for i in range(40)]
    titles_by_user = {f"u{i}": rng.sample(titles, 5) for i in range(40)} | {
        "large": titles[:25]
    }
    edges = [
        (title, neighbor, rng.randint(1, 4) / 8)
        for title in titles[3:]
        for neighbor in rng.sample(titles, 4)
    ]
    expected = []
    for user, watched in sorted(titles_by_user.items()):
        scores = defaultdict(float)
        for title, neighbor, overlap in edges:
            if title in watched and neighbor not in watched:
                scores[neighbor] += overlap
        top_titles = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:6]
        expected += [(user, rank, *entry) for rank, entry in enumerate(top_titles, 1)]
    pairs_df = create_df(
        spark,
        [(user, t) for user, watched in titles_by_user.items() for t in watched],
        "user_id string, title_id string",
    )
    actual_df = cowatch.recommend(
        pairs_df,
        create_df(spark, edges, "title_id string, neighbor_id string, overlap double"),
        6,
    )
    assert (
        collect_sorted_tuples(actual_df) == expected
        and actual_df.rdd.getNumPartitions() >= 225 * 5 / 50
    )


def test_low_overlap_candidates_are_pruned_before_verification(spark, monkeypatch):
    rng = random.Random(4)
    original_verify = similar_sets._verified
    candidate_counts = []
    sets = {f"large{i}": set(rng.sample(range(300), 50)) for i in range(80)}
    sets |= {f"small{i}": set(rng.sample(range(60), 10)) for i in range(80)}
    sets |= {
        f"near {name}": set(sorted(sets[name])[: len(sets[name]) // 2])
        for name in ("large0", "small0")
    }
    monkeypatch.setattr(
        similar_sets,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    members_df = create_df(
        spark,
        [(name, token) for name, tokens in sets.items() for token in tokens],
        "id string, token int",
    )
    expected = [pair for pair in brute_force_overlaps(sets) if pair[3] >= 0.5]
    assert (
        collect_sorted_tuples(similar_sets.similar_pairs(members_df, 0.5)) == expected
    )
    assert 2 <= len(expected) <= candidate_counts[0] < 30

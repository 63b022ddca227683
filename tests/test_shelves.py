"""Tests comparing shelves of unwatched titles with a pure Python reference implementation."""

from __future__ import annotations

import pytest

from tests.samples import create_df, collect_sorted_tuples
from topicloom.operators import shelves
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING


@pytest.mark.parametrize("broadcast_limit", [1 << 30, -1])
def test_popular_unwatched_selects_top_n_across_pages_for_any_account_size(
    spark, configure, monkeypatch, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    monkeypatch.setattr(shelves, "PAGE_TITLES", 4)
    monkeypatch.setattr(shelves, "LARGE_ACCOUNT", 10)
    titles = [(f"t{number:02}", 9 - number // 4) for number in range(30)]
    title_lists = {"all": titles, "odd": titles[1::2], "short": titles[:2]}
    watched_by_user = {
        "new": [],
        "": titles[:7],
        "some": titles[1:20:3],
        "large": titles[:27],
    }
    requests = [
        (user, name, len(set(watched) & set(title_lists[name])))
        for user, watched in sorted(watched_by_user.items())
        for name in title_lists
    ]
    candidates = [
        (name, *title)
        for name, title_list in title_lists.items()
        for title in title_list
    ]
    actual_df = shelves.popular_unwatched(
        create_df(spark, requests, "user_id string, list string, seen long"),
        create_df(spark, candidates, "list string, title_id string, viewers long"),
        "list",
        create_df(
            spark,
            [
                (user, title)
                for user, watched in watched_by_user.items()
                for title, _ in watched
            ],
            "user_id string, title_id string",
        ),
        3,
    )
    assert collect_sorted_tuples(actual_df) == [
        (user, name, rank, *title)
        for user, name, _ in requests
        for rank, title in enumerate(
            [
                title
                for title in title_lists[name]
                if title not in watched_by_user[user]
            ][:3],
            1,
        )
    ]

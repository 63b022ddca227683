"""Tests for joining title descriptions onto recommendation lists."""

from __future__ import annotations

import pytest

from tests.samples import create_df, collect_sorted_tuples
from topicloom.operators import factors
from topicloom.operators.layout import BROADCAST_LIMIT_SETTING


@pytest.mark.parametrize(
    ("broadcast_limit", "is_shuffled"), [(1 << 20, False), (1_000, False), (-1, True)]
)
def test_shuffles_only_when_recommended_titles_exceed_broadcast_limit(
    spark, configure, capsys, broadcast_limit, is_shuffled
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    recommendations = [
        ("ann", [("t2", 0.9), ("unknown", 0.5)]),
        ("bob", [("t1", 0.8), ("t2", 0.7)]),
        ("cat", []),
    ]
    recommendations_df = create_df(
        spark,
        recommendations,
        "user_id string, titles array<struct<title_id: string, score: double>>",
    )
    catalog_df = create_df(
        spark,
        [(f"t{n}", f"Title {n}") for n in range(500)],
        "title_id string, title string",
    )

    result_df = factors.explode_with_descriptions(recommendations_df, catalog_df)
    result_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
    assert result_df.columns == ["user_id", "title_rank", "title_id", "score", "title"]
    assert collect_sorted_tuples(result_df) == [
        ("ann", 1, "t2", 0.9, "Title 2"),
        ("ann", 2, "unknown", 0.5, None),
        ("bob", 1, "t1", 0.8, "Title 1"),
        ("bob", 2, "t2", 0.7, "Title 2"),
    ]

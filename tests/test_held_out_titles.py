"""Tests for the data materialized and shuffled by the held-out title report, using synthetic watch history."""

from __future__ import annotations
from tests.samples import create_df, make_watch_report, collect_sorted_tuples
from topicloom import AlsSettings
from topicloom.day import Day
from topicloom.operators import factors, least_squares
from topicloom.sources.scratch import materialize


def test_training_and_indexing_share_materialized_pairs(spark, sample_data):
    pipeline = Day(spark, sample_data)
    assert set(pipeline.interactions.pairs.inputFiles()) == set(
        pipeline.active_pairs.inputFiles()
    )
    assert collect_sorted_tuples(pipeline.active_pairs) == collect_sorted_tuples(
        factors.filter_active_user_pairs(pipeline.entries, pipeline.als)
    )


def test_training_step_shuffles_only_opposite_side_vectors(spark, monkeypatch):
    pairs_df = materialize(
        create_df(
            spark,
            [("a", "x"), ("a", "y"), ("b", "x")],
            "user_id string, title_id string",
        )
    )
    sides = least_squares.AlsSides.of(pairs_df)
    input_dirs = []

    def materialize_spy(df):
        input_dirs.append(
            {path.rpartition("/")[0] for path in df.inputFiles() if "/step-" in path}
        )
        return materialize(df)

    monkeypatch.setattr(least_squares, "materialize", materialize_spy)
    factors._fit_model(sides, AlsSettings(factors=2, iterations=1))
    assert max(map(len, input_dirs)) == 1

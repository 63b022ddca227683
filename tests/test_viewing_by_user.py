"""Test viewing data partitioned by user. All accounts and titles are synthetic."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.samples import AS_OF, create_df, make_watch_report, collect_sorted_tuples
from topicloom.day import Day
from topicloom.operators import viewing


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    regular_reports = [
        make_watch_report(f"u{n}", [f"t{n + day}", "hit", None], day)
        for day in range(-9, 20)
        for n in range(30)
    ]
    heavy_user_reports = [
        make_watch_report("shared", [f"t{title}" for title in range(300)], day)
        for day in (-1, 1, 30, 200)
    ]
    holdout_reports = [
        make_watch_report(user, ["new", "", None], -2)
        for user in ("shared", "newcomer", "newcomer", "", None)
    ]
    return samples.write(
        tmp_path_factory.mktemp("viewing"),
        watch_history=samples.HISTORY
        + regular_reports
        + heavy_user_reports
        + holdout_reports,
    )


def test_materialized_viewing_rows_are_contiguous_per_user(spark, data):
    users = [
        row.user_id for row in Day(spark, data, AS_OF).keep_viewing().entries.collect()
    ]
    assert len(list(groupby(users))) == len(set(users))


def test_materialization_splits_only_heavy_users_and_preserves_rows(
    spark, monkeypatch, data
):
    monkeypatch.setattr(viewing, "LANE_ROWS", 100)
    monkeypatch.setattr(viewing, "GATHERED_ROWS_PER_TASK", 200)
    baseline_df = Day(spark, data, AS_OF).entries.drop("watch_days")
    materialized_df = Day(spark, data, AS_OF).keep_viewing().entries
    assert sorted(materialized_df.collect(), key=repr) == sorted(
        baseline_df.collect(), key=repr
    )
    file_counts_df = (
        materialized_df.select("user_id", F.input_file_name())
        .distinct()
        .groupBy("user_id")
        .count()
    )
    assert collect_sorted_tuples(file_counts_df.filter("count > 1"), "user_id") == [
        ("shared",)
    ]


def test_new_pairs_are_identified_without_an_extra_shuffle(
    spark, monkeypatch, capsys, data
):
    monkeypatch.setattr(viewing, "LANE_ROWS", 100)
    baseline = Day(spark, data, AS_OF)
    materialized = Day(spark, data, AS_OF).keep_viewing_and_new_pairs()
    assert sorted(materialized.entries.collect(), key=repr) == sorted(
        baseline.entries.drop("watch_days").collect(), key=repr
    )
    actual = collect_sorted_tuples(materialized.new_pairs)
    assert actual == collect_sorted_tuples(baseline.new_pairs) and {
        ("shared", "new"),
        ("newcomer", ""),
        ("u9", "t2"),
    } <= set(actual)
    materialized.new_pairs.explain()
    assert "Exchange" not in capsys.readouterr().out

"""Test streaming jobs with stops, restarts, late data and varying micro-batch boundaries."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.samples import AS_OF, make_watch_report, collect_sorted_tuples
from topicloom import AlsSettings
from topicloom.day import Day
from topicloom.sources.schemas import WATCH_HISTORY
from topicloom.streaming.ingest import WatchIngest


@pytest.fixture(scope="module")
def day(spark, sample_data) -> Day:
    return Day(spark, sample_data, AS_OF, als=AlsSettings(factors=3, iterations=3))


@pytest.mark.parametrize("narrowing_reports", [0, 100])
def test_new_views_are_written_only_to_their_day_partitions(
    spark, tmp_path, monkeypatch, narrowing_reports
):
    def create_batch(*titles: str):
        return samples.create_df(
            spark,
            [("u", titles, AS_OF)],
            "user_id string, title_ids array<string>, watch_day date",
        )

    monkeypatch.setattr(
        "topicloom.streaming.ingest.NARROWING_REPORTS", narrowing_reports
    )
    job = WatchIngest(spark, str(tmp_path))
    job.store_new_views(create_batch("a", "a"), 0)
    for _ in range(2):
        new_views_df = job.store_new_views(create_batch("a", "b", "b"), 1)
        assert collect_sorted_tuples(new_views_df) == [(AS_OF, "u", "b")] and all(
            "/views/" in path for path in new_views_df.inputFiles()
        )
    assert collect_sorted_tuples(job.read()) == [(AS_OF, "u", "a"), (AS_OF, "u", "b")]

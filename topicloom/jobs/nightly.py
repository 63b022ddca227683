"""The end-to-end nightly job: ingest raw reports and publish topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from topicloom.config import DAILY_MODELS, AlsSettings, Rules
from topicloom.day import DataLocation
from topicloom.jobs.daily import RunReport, publish_day
from topicloom.jobs.history import load_reports
from topicloom.sources.locations import Locations
from topicloom.sources.scratch import scratch_scope


def run_night(
    delivery: DataFrame,
    data: DataLocation,
    as_of: date,
    *,
    history: str,
    quarantine: str,
    output: str,
    models: Sequence[str] = DAILY_MODELS,
    rules: Rules = Rules(),
    als: AlsSettings = AlsSettings(),
) -> RunReport:
    """Merge a batch of raw reports into ``history``, then publish the day's models using only that watch history.

    ``data`` provides the catalogs, topics and weights. Late-arriving rows go to their own watch-day partitions
    without changing days already published. Reruns neither lose nor duplicate rows, even after an interruption.
    """
    spark = delivery.sparkSession
    with scratch_scope(spark):
        load_reports(delivery, history, quarantine)
    inputs = replace(Locations.of(data), watch_history=history)
    return publish_day(spark, inputs, output, as_of, models, rules=rules, als=als)

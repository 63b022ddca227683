"""The daily job: publish any of the three models for one day, or backfill a date range."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from topicloom.config import ALS, DAILY_MODELS, RECENCY, TFIDF, AlsSettings, Rules
from topicloom.day import DataLocation, Day
from topicloom.functions.days import DayRange
from topicloom.operators.topics import is_known_person, is_publishable_tag
from topicloom.sources.scratch import scratch_scope
from topicloom.sources.topic_table import TopicTable

log = logging.getLogger(__name__)


class NoHistoryError(RuntimeError):
    """Raised when the window has no watch reports, since publishing would overwrite the day with empty output."""


@dataclass(frozen=True)
class RunReport:
    """Summary of one day's run. Counts that the run did not need are None."""

    as_of: date
    published: tuple[str, ...] = ()
    publishable_tags: int | None = None
    known_people: int | None = None
    tags_without_weight: int | None = None


def _count_topics(pipeline: Day, weighted: bool) -> dict[str, int]:
    count_exprs = {
        "publishable_tags": F.count_if(is_publishable_tag(pipeline.rules)),
        "known_people": F.count_if(is_known_person(pipeline.rules)),
    }
    topics = pipeline.topics
    if weighted:
        topics = topics.join(
            pipeline.tag_weights, F.col("topic_name") == F.col("tag"), "left"
        )
        unweighted_tag = F.when(
            is_publishable_tag(pipeline.rules) & F.col("idf").isNull(),
            F.col("topic_name"),
        )
        count_exprs["tags_without_weight"] = F.count_distinct(unweighted_tag)
    return (
        topics.select(*[expr.alias(name) for name, expr in count_exprs.items()])
        .first()
        .asDict()
    )


def _get_pending_models(
    table: TopicTable, as_of: date, models: Sequence[str], resume: bool
) -> tuple[str, ...]:
    if unknown := set(models) - set(DAILY_MODELS):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {DAILY_MODELS}"
        )
    return tuple(
        model
        for model in dict.fromkeys(models)
        if not (resume and table.is_complete(as_of, model))
    )


def _publish(pipeline: Day, table: TopicTable, models: tuple[str, ...]) -> RunReport:
    if not models:
        return RunReport(pipeline.as_of)
    if not pipeline.size:
        raise NoHistoryError(f"no watch history from {pipeline.window}")
    report = RunReport(
        pipeline.as_of, models, **_count_topics(pipeline, weighted=models != (ALS,))
    )
    log.info("%s", report)
    with scratch_scope(pipeline.spark):
        # Index the catalogs first so that an invalid one fails the run before the watch history is scanned.
        log.info(
            "the topic index is %s",
            "broadcast" if pipeline.index.is_small else "too large to broadcast",
        )
        if ALS in models:
            pipeline.keep_viewing()
        if TFIDF in models and RECENCY in models:
            pipeline.keep_leaders()
        for model in models:
            table.publish(pipeline.published(model), pipeline.as_of, model)
            log.info("published %s for %s", model, pipeline.as_of)
    return report


def publish_day(
    spark: SparkSession,
    data: DataLocation,
    output: str,
    as_of: date | None = None,
    models: Sequence[str] = DAILY_MODELS,
    *,
    resume: bool = False,
    rules: Rules = Rules(),
    als: AlsSettings = AlsSettings(),
    landed_before: datetime | None = None,
) -> RunReport:
    """Publish ``models`` for ``as_of`` (yesterday by default) to the topic table at ``output``.

    Each model overwrites only its own partition for that day. With ``resume``, completed models
    are skipped, so an interrupted run continues where it left off. All of a model's inputs
    are validated before its partition is modified.
    """
    pipeline = Day(spark, data, as_of, rules, als, landed_before)
    table = TopicTable(spark, output)
    return _publish(
        pipeline, table, _get_pending_models(table, pipeline.as_of, models, resume)
    )


def backfill(
    spark: SparkSession,
    data: DataLocation,
    output: str,
    first: date,
    last: date,
    models: Sequence[str] = (TFIDF, RECENCY),
    *,
    resume: bool = True,
    rules: Rules = Rules(),
    als: AlsSettings = AlsSettings(),
) -> list[RunReport]:
    """Publish every day from ``first`` to ``last``, each using its own windows, snapshot and weights.

    The history is scanned once for all pending days. Returns a report for each day processed.
    """
    table = TopicTable(spark, output)
    pending = {
        day: remaining
        for day in DayRange(first, last)
        if (remaining := _get_pending_models(table, day, models, resume))
    }
    if not pending:
        return []
    with scratch_scope(spark):
        pipelines = Day(spark, data, last, rules, als).each_of(
            DayRange(min(pending), max(pending))
        )
        return [
            _publish(pipeline, table, pending[pipeline.as_of])
            for pipeline in pipelines
            if pipeline.as_of in pending
        ]

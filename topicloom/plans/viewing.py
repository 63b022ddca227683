"""Watch history reports covering viewing activity, data quality and model eligibility."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.day import DataLocation, Day
from topicloom.functions.columns import (
    coalesce_empty_array,
    coalesce_zero,
    collect_sorted_set,
)
from topicloom.functions.days import CUTOFF_TIME, get_default_as_of_date, landing_cutoff
from topicloom.jobs.history import UserTitles, load_reports
from topicloom.operators import catalog, sketches, viewing
from topicloom.operators.layout import Lookup
from topicloom.sources import schemas
from topicloom.sources.scratch import scratch_path

#: Minimum share of all plays for an ID to be reported: the midpoint of 0.1% and 0.2%.
HEAVY_HITTER_MIN_SHARE = 0.0015


def watch_window_scan(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Read validated watch reports for the 90 days ending on ``as_of``, as the daily job does."""
    return Day(spark, data, as_of).history


def watch_recent_scan(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Read validated watch reports for the last 15 days without scanning other days."""
    pipeline = Day(spark, data, as_of)
    return pipeline.history_of(pipeline.recent)


def user_titles(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each user's distinct titles in the window, with first and last watch dates and a day count."""
    return Day(spark, data, as_of).user_titles


def active_users(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return users with enough watch history for the ALS model, with their title counts."""
    pipeline = Day(spark, data, as_of)
    return viewing.active_users(pipeline.entries, pipeline.als.min_titles)


def min_title_users(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return users with enough usable titles for the TF-IDF models, flagging those who watched one recently."""
    return Day(spark, data, as_of).served_users


def user_watch_summary(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Return each user's full lists of usable title IDs and names, with eligibility flags per model.

    The arrays are required output. They hold distinct usable titles, so their size is bounded by the catalog.
    """
    pipeline = Day(spark, data, as_of)
    is_usable = F.col("names").isNotNull()
    summaries = (
        pipeline.entries.join(
            Lookup.of(catalog.collect_title_names(pipeline.pairings)).side,
            "title_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.count("title_id").alias("titles"),
            collect_sorted_set(F.when(is_usable, F.col("title_id"))).alias(
                "matched_ids"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias(
                "matched_names"
            ),
            (F.count_if(is_usable) >= pipeline.rules.min_titles).alias("tfidf_ready"),
            F.bool_or(is_usable & F.col("is_recent")).alias("has_recent"),
            viewing.is_active(pipeline.als.min_titles).alias("als_ready"),
        )
    )
    return (
        viewing.seen_users(pipeline.history)
        .join(summaries, "user_id", "left")
        .fillna(False)
        .select(
            "user_id",
            coalesce_zero("titles").alias("titles"),
            *[
                coalesce_empty_array(name).alias(name)
                for name in ("matched_ids", "matched_names")
            ],
            "tfidf_ready",
            (F.col("tfidf_ready") & F.col("has_recent")).alias("recency_ready"),
            "als_ready",
        )
    )


def watch_day_coverage(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Count rows, users, invalid rows and late rows for every day in the window, including missing days.

    The daily job silently skips missing days, so use this report to detect them. A row is
    late if it landed at or after the nightly cutoff for its watch day.
    """
    pipeline = Day(spark, data, as_of)
    schemas.validate(pipeline.history, schemas.WATCH_HISTORY, "watch_history")
    cutoff = F.date_add("watch_day", 1).cast("timestamp_ntz") + F.lit(CUTOFF_TIME)
    count_exprs = {
        "watch_rows": F.count("*"),
        "users": F.count_distinct("user_id"),
        "null_user_rows": F.count_if(F.col("user_id").isNull()),
        "empty_rows": F.count_if(viewing.has_no_titles()),
        "late_rows": F.count_if(F.col("landed_at") >= cutoff),
    }
    daily_stats = pipeline.history.groupBy("watch_day").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max(F.datediff(F.col("landed_at").cast("date"), "watch_day")).alias(
            "max_delay_days"
        ),
    )
    window_dates = F.explode(
        F.sequence(F.lit(pipeline.window.first), F.lit(pipeline.as_of))
    )
    date_spine = spark.range(1).select(window_dates.alias("watch_day"))
    return date_spine.join(daily_stats, "watch_day", "left").fillna(
        0, list(count_exprs)
    )


def approx_heavy_hitters(
    spark: SparkSession, data: DataLocation, as_of: date | None = None
) -> DataFrame:
    """Find users and titles with a large enough share of all plays to cause join skew.

    A single scan of the history reports every ID with at least 0.2% of plays and none with under 0.1%.
    """
    plays = viewing.plays(Day(spark, data, as_of).history)
    return sketches.heavy_hitters(
        plays, {"user": "user_id", "title": "title_id"}, HEAVY_HITTER_MIN_SHARE
    )


def watch_history_load(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load all raw reports into daily partitions or quarantine, and return row counts by day and outcome."""
    output = output or scratch_path(spark, "history")
    return load_reports(
        Day(spark, data).history_of(None), f"{output}/stored", f"{output}/quarantine"
    )


def user_titles_incremental(
    spark: SparkSession,
    data: DataLocation,
    as_of: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update the user-title table to the previous night's cutoff, advance it by one day and return its rows."""
    table = UserTitles(spark, output or scratch_path(spark, "user-titles"))
    as_of = as_of or get_default_as_of_date()
    for run_date in (as_of - timedelta(days=1), as_of):
        table.advance(
            Day(spark, data, run_date).history, run_date, landing_cutoff(run_date)
        )
    return table.read()

"""Deduplicate and aggregate raw watch reports into user-title pairs."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from topicloom.functions.columns import hash_salt, salt_bucket_count, coalesce_zero
from topicloom.functions.days import DayRange
from topicloom.operators.layout import Lookup, repartition_for_rows

#: When partitioning by user, accounts with more than roughly this many rows are split into salt buckets.
LANE_ROWS = 100_000
GATHERED_ROWS_PER_TASK = 1_000_000

_DAYS_PER_MASK = 63
_SAMPLES_PER_SALT_BUCKET = 100


def entries(history: DataFrame) -> DataFrame:
    """Explode ``title_ids`` into ``title_id`` rows for non-null users, keeping null entries."""
    user_history = history.filter(F.col("user_id").isNotNull())
    return user_history.withColumn("title_id", F.explode("title_ids")).drop("title_ids")


def plays(history: DataFrame) -> DataFrame:
    """Return one row per non-null ``title_ids`` entry for non-null users, keeping duplicates."""
    return drop_null_titles(entries(history))


def drop_null_titles(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("title_id").isNotNull())


def distinct_pairs(history: DataFrame) -> DataFrame:
    return plays(history).select("user_id", "title_id").distinct()


def _group_by_user_title(rows: DataFrame) -> GroupedData:
    """Group rows by user and title, co-locating each user's groups in one partition.

    Skewed users, such as shared accounts, are salted by title into several buckets (``lane``). Sampling
    detects those users and sets the partition count, so it affects only partitioning, not results.
    """
    fraction = min(_SAMPLES_PER_SALT_BUCKET / LANE_ROWS, 1.0)
    sizes = (
        rows.select("user_id")
        .sample(fraction, seed=0)
        .groupBy("user_id")
        .agg((F.count("*") / fraction).alias("size"))
    )
    # Non-skewed users are summed into one row with a null id, which never matches in the join.
    skewed_user_id = F.when(F.col("size") > LANE_ROWS, F.col("user_id")).alias(
        "user_id"
    )
    skewed_users = Lookup.of(
        sizes.groupBy(skewed_user_id).agg(F.sum("size").alias("size"))
    )
    total_rows = skewed_users.rows.select(coalesce_zero(F.sum("size"))).first()[0]
    salted = rows.join(skewed_users.side, "user_id", "left").select(
        *rows.columns,
        hash_salt("title_id", salt_bucket_count(F.col("size"), LANE_ROWS)).alias(
            "lane"
        ),
    )
    return repartition_for_rows(
        salted, ["user_id", "lane"], total_rows, GATHERED_ROWS_PER_TASK
    ).groupBy("user_id", "lane", "title_id")


def _day_masks(span: DayRange) -> dict[str, Column]:
    """Return aggregates that encode the span's watch days as bitmasks, which combine map-side."""
    offset = F.datediff("watch_day", F.lit(span.first))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset % _DAYS_PER_MASK)
    return {
        f"days_{start}": F.bit_or(
            F.when(offset.between(start, start + _DAYS_PER_MASK - 1), bit).otherwise(0)
        )
        for start in range(0, len(span), _DAYS_PER_MASK)
    }


def summarise_entries(
    history: DataFrame, window: DayRange, recent: DayRange
) -> DataFrame:
    """Return one row per user and entry in the window, with its first and last watch day and watch day count.

    The only shuffle is keyed on user and title, so shared accounts and popular titles do not cause skew.
    """
    return _aggregate_pairs(
        entries(history.filter(window.holds("watch_day"))).groupBy(
            "user_id", "title_id"
        ),
        window,
        recent,
    )


def summarise_by_user(
    history: DataFrame,
    window: DayRange,
    recent: DayRange,
    extra_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``summarise_entries``, clustered by user for storage.

    Files and later shuffles then store each user id about once, and per-user sums combine map-side at any scale.
    Any ``extra_pairs`` missing from the window are included with a null ``first_day``.
    """
    rows = entries(history.filter(window.holds("watch_day"))).select(
        "user_id", "title_id", "watch_day"
    )
    if extra_pairs is not None:
        rows = rows.unionByName(
            extra_pairs.select("user_id", "title_id"), allowMissingColumns=True
        )
    return (
        _aggregate_pairs(_group_by_user_title(rows), window, recent)
        .drop("lane")
        .sortWithinPartitions(F.xxhash64("user_id"))
    )


def _aggregate_pairs(
    pairs: GroupedData, window: DayRange, recent: DayRange
) -> DataFrame:
    return pairs.agg(
        F.min("watch_day").alias("first_day"),
        F.max("watch_day").alias("last_day"),
        sum(map(F.bit_count, _day_masks(window).values()))
        .cast("bigint")
        .alias("watch_days"),
    ).withColumn("is_recent", F.col("last_day") >= recent.first)


def build_entry_calendar(history: DataFrame, span: DayRange) -> DataFrame:
    """Build watch day bitmasks per user and entry, so that multiple windows can be derived from one scan."""
    masks = [mask.alias(name) for name, mask in _day_masks(span).items()]
    return (
        entries(history.filter(span.holds("watch_day")))
        .groupBy("user_id", "title_id")
        .agg(*masks)
    )


def entries_from_calendar(
    calendar: DataFrame, span: DayRange, window: DayRange, recent: DayRange
) -> DataFrame:
    """Return ``user_id, title_id, is_recent`` for a window within the calendar's span."""

    def watched_in(days: DayRange) -> Column:
        masks = Counter()
        for day in days:
            mask_index, bit_index = divmod((day - span.first).days, _DAYS_PER_MASK)
            masks[f"days_{mask_index * _DAYS_PER_MASK}"] += 1 << bit_index
        return reduce(
            or_, (F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
        )

    return calendar.filter(watched_in(window)).select(
        "user_id", "title_id", watched_in(recent).alias("is_recent")
    )


def last_watch_days(rows: DataFrame, day_column: str) -> DataFrame:
    """Return the latest ``day_column`` value per user and title as ``last_day``."""
    return rows.groupBy("user_id", "title_id").agg(F.max(day_column).alias("last_day"))


def is_active(min_titles: int) -> Column:
    """Return an aggregate over a user's distinct entries that checks eligibility for the factor model.

    A null entry counts toward the minimum, but not as an interaction.
    """
    return (F.count("*") >= min_titles) & (F.count("title_id") > 0)


def active_users(distinct_entries: DataFrame, min_titles: int) -> DataFrame:
    """Return users with at least ``min_titles`` distinct entries, and their count of non-null ``interactions``."""
    return (
        distinct_entries.groupBy("user_id")
        .agg(
            is_active(min_titles).alias("is_active"),
            F.count("title_id").alias("interactions"),
        )
        .filter("is_active")
        .drop("is_active")
    )


def seen_users(history: DataFrame) -> DataFrame:
    """Return the distinct non-null users, including those whose reports have no titles."""
    return history.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def count_title_viewers(pairs: DataFrame) -> DataFrame:
    """Count ``viewers`` per title from distinct user-title pairs."""
    return pairs.groupBy("title_id").agg(F.count("*").alias("viewers"))


def has_no_titles() -> Column:
    """Return whether a report's ``title_ids`` array is null, empty or all nulls."""
    return F.coalesce(F.size(F.array_compact("title_ids")), F.lit(0)) <= 0


def rejection_reason() -> Column:
    """Return a report's rejection reason, or null if it is valid."""
    return F.when(F.col("user_id").isNull(), "no_user").when(
        has_no_titles(), "no_titles"
    )


def rejected_reports(history: DataFrame) -> DataFrame:
    return history.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )

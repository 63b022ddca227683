"""Removes duplicates left by repeated appends from a day partition of the topic table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.days import DayRange
from topicloom.sources.scratch import materialize
from topicloom.sources.topic_table import TopicTable


def compact_day(
    spark: SparkSession, path: str, day: date, max_files: int = 200
) -> DataFrame:
    """Deduplicate the day's partition and return each model's row counts before and after."""
    table = TopicTable(spark, path)
    counts_before = materialize(
        table.read(DayRange.only(day))
        .groupBy("model")
        .agg(F.count("*").alias("rows_before"))
    )
    table.compact(day, max_files)
    counts_after = (
        table.read(DayRange.only(day))
        .groupBy("model")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("tag_id").alias("topics"),
        )
    )
    return counts_before.join(counts_after, "model")

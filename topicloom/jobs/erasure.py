"""Erases closed accounts from the stored watch history and from the published topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.layout import Lookup
from topicloom.sources.day_folders import DayPartitions
from topicloom.sources.files import Folder
from topicloom.sources.schemas import WATCH_HISTORY
from topicloom.sources.scratch import materialize
from topicloom.sources.topic_table import TopicTable


def _open_history_table(spark: SparkSession, path: str) -> DayPartitions:
    """Open the day partitions with their merged schema so that a rewrite preserves every column."""
    root = Folder(spark, path)
    for partition_column in ("watch_day", "day"):
        for folder in (root, root / "_aside"):
            if partitions := folder.day_folders(partition_column):
                df = spark.read.options(mergeSchema=True, basePath=folder.path).parquet(
                    *partitions.values()
                )
                return DayPartitions(spark, path, df.schema, partition_column)
    if not root.exists() or root.size() > 0:
        raise ValueError(f"{path} is no folder of watch days")
    return DayPartitions(spark, path, WATCH_HISTORY)


def erase_accounts(
    closed_accounts: DataFrame, history_path: str, topics_path: str
) -> DataFrame:
    """Delete all rows for each ``user_id`` in ``closed_accounts`` from both stores and return audit counts.

    Only affected partitions are rewritten, and topics are not recomputed. Rerunning an interrupted job
    completes the erasure. For each ``store`` and ``day`` that had rows, returns ``rows_before``,
    ``rows_erased`` and ``users_erased``, plus ``rows_after`` and ``users_after`` read back from storage.
    """
    spark = closed_accounts.sparkSession
    history = _open_history_table(spark, history_path)
    topics = TopicTable(spark, topics_path)
    if not topics.root.exists():
        raise ValueError(f"{topics_path} is no topic table")
    history.repair()
    topic_folders = topics.repair()
    closed_lookup = Lookup.of(
        closed_accounts.select("user_id", F.col("user_id").alias("closed_id"))
        .dropna()
        .distinct()
    )

    def read_user_rows() -> DataFrame:
        history_df = history.read().select(
            F.lit("history").alias("store"),
            F.col(history.column).alias("day"),
            "user_id",
        )
        topics_df = topics.read_folders(topic_folders).select(
            F.lit("topics").alias("store"), "day", "user_id", "model"
        )
        return history_df.unionByName(topics_df, allowMissingColumns=True)

    def drop_closed_accounts(df: DataFrame) -> DataFrame:
        return df.join(closed_lookup.side, "user_id", "left_anti")

    # Pre-aggregate with plain counts: collecting sets directly from the stored rows would sort them all.
    row_counts = (
        read_user_rows()
        .join(closed_lookup.side, "user_id", "left")
        .groupBy("store", "day", "model", "closed_id")
        .count()
    )
    is_closed = F.col("closed_id").isNotNull()
    counts_before = materialize(
        row_counts.groupBy("store", "day").agg(
            F.sum("count").alias("rows_before"),
            F.sum(F.when(is_closed, F.col("count")).otherwise(0)).alias("rows_erased"),
            F.count_distinct("closed_id").alias("users_erased"),
            F.collect_set(F.when(is_closed, F.col("model"))).alias("models"),
        )
    )
    affected_partitions = counts_before.filter(F.col("rows_erased") > 0).collect()
    days = {row.day for row in affected_partitions if row.store == "history"}
    history.rewrite(
        drop_closed_accounts(history.read(days)),
        days,
        rebalance=not closed_lookup.is_small,
    )
    for row in affected_partitions:
        for model in row.models:
            topics.rewrite(row.day, model, drop_closed_accounts)

    count_exprs = {
        "rows_after": F.count("*"),
        "users_after": F.count_distinct("user_id"),
    }
    counts_after = (
        read_user_rows()
        .groupBy("store", "day")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return materialize(
        counts_before.drop("models")
        .join(counts_after, ["store", "day"], "left")
        .fillna(0, list(count_exprs))
    )

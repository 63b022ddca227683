"""Ingests the raw report stream into day partitions, deduplicated by day, user and title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from topicloom.operators import viewing
from topicloom.operators.layout import Lookup
from topicloom.sources.tables import read_day_partitions, replace_partitions
from topicloom.streaming.base import StreamJob

#: For batches of up to this many reports, stored views are filtered to the batch's users before the shuffle.
NARROWING_REPORTS = 2_000_000

_VIEWS_SCHEMA = (
    StructType()
    .add("watch_day", DateType())
    .add("user_id", StringType())
    .add("title_id", StringType())
)
_VIEWS_BY_BATCH_SCHEMA = StructType([*_VIEWS_SCHEMA, StructField("batch", LongType())])


class ViewStream(StreamJob):
    """Stores deduplicated views under ``views/watch_day=...``.

    Each batch is deduplicated against the stored partitions of the days it covers, so late data is
    never dropped and there is no growing state store. Within a day, each batch writes its own
    ``batch=...`` partition, which a replay overwrites idempotently.
    """

    def store_new_views(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the views in this batch that were not in any earlier batch.

        Deduplication within the batch and the anti join against existing views share one shuffle,
        and new views are written only to their day partitions.
        """
        valid_df = self._keep(
            batch_df.filter(viewing.rejection_reason().isNull()).select(
                "watch_day", "user_id", "title_ids"
            )
        )
        days = {
            row.watch_day for row in valid_df.select("watch_day").distinct().collect()
        }
        path = f"{self.path}/views"

        def read_stored_views() -> DataFrame:
            return read_day_partitions(
                self.spark, path, _VIEWS_BY_BATCH_SCHEMA, "watch_day", days
            )

        existing_df = read_stored_views().filter(F.col("batch") != batch_id)
        if valid_df.count() <= NARROWING_REPORTS:
            batch_users = Lookup.of(valid_df.select("watch_day", "user_id").distinct())
            existing_df = existing_df.join(
                batch_users.side, ["watch_day", "user_id"], "left_semi"
            )
        new_df = (
            viewing.plays(valid_df)
            .distinct()
            .join(existing_df.hint("merge"), _VIEWS_SCHEMA.names, "left_anti")
        )
        replace_partitions(
            new_df.withColumn("batch", F.lit(batch_id)), path, "watch_day", "batch"
        )
        return read_stored_views().filter(F.col("batch") == batch_id).drop("batch")


class WatchIngest(ViewStream):
    """Writes deduplicated views and routes invalid reports to ``quarantine`` with their rejection reason."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        viewing.rejected_reports(batch_df).write.mode("overwrite").parquet(
            f"{self.path}/quarantine/batch={batch_id}"
        )
        self.store_new_views(batch_df, batch_id)

    def read(self) -> DataFrame:
        return read_day_partitions(
            self.spark, f"{self.path}/views", _VIEWS_SCHEMA, "watch_day"
        )

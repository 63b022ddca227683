"""View counts per tag over sliding windows with a one-day slide interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.day import Day
from topicloom.functions.columns import coalesce_zero
from topicloom.operators import catalog
from topicloom.operators.layout import Lookup
from topicloom.sources.state_table import StateTable
from topicloom.streaming.ingest import ViewStream

_WINDOWS_SCHEMA = "tag string, window_end date, views bigint"


class SlidingTagViews(ViewStream):
    """Adds each batch's new views to the windows that contain them, regardless of how late they arrive.

    Views are pre-aggregated by tag and day before being exploded into windows, and only windows
    with new views are read and upserted.
    """

    def __init__(self, day: Day, path: str) -> None:
        super().__init__(day.spark, path)
        self.title_tags = Lookup.of(
            catalog.title_sets(day.pairings).select("title_id", "tags")
        )
        self.window_days = day.rules.recent_days
        self.windows = StateTable(
            day.spark, f"{path}/windows", _WINDOWS_SCHEMA, ["window_end", "tag"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.windows.has(batch_id):
            return
        tagged_df = self.store_new_views(batch_df, batch_id).join(
            self.title_tags.side, "title_id"
        )
        daily_df = (
            tagged_df.select("watch_day", F.explode("tags").alias("tag"))
            .groupBy("tag", "watch_day")
            .count()
        )
        window_end = F.explode(
            F.sequence("watch_day", F.date_add("watch_day", self.window_days - 1))
        )
        increments_df = self._keep(
            daily_df.withColumn("window_end", window_end)
            .groupBy(*self.windows.key)
            .agg(F.sum("count").alias("gain"))
        )
        updates_df = increments_df.join(
            self.windows.read(of=increments_df), self.windows.key, "left"
        )
        self.windows.merge(
            updates_df.withColumn("views", coalesce_zero("views") + F.col("gain")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.windows.read()

"""Tracks when each user has watched enough usable titles for personalized topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.day import Day
from topicloom.operators import viewing
from topicloom.operators.ranking import top_k
from topicloom.sources.state_table import StateTable
from topicloom.streaming.base import StreamJob

_FIRST_TITLES_SCHEMA = "user_id string, title_id string, landed_at timestamp_ntz"
_ACTIVATIONS_SCHEMA = "user_id string, first_seen_at timestamp_ntz, activated_at timestamp_ntz, activating_title_id string"


class UserActivation(StreamJob):
    """Maintains one row per activated user, using the catalog snapshot of ``day``.

    State holds only each user's earliest ``min_titles`` titles. This is sufficient even for
    out-of-order data, because an evicted title can only re-enter with an earlier timestamp.
    """

    def __init__(self, day: Day, path: str) -> None:
        super().__init__(day.spark, path)
        self.index = day.index
        self.needed = day.rules.min_titles
        self.first_titles = StateTable(
            day.spark, f"{path}/first_titles", _FIRST_TITLES_SCHEMA, ["user_id"]
        )
        self.activations = StateTable(
            day.spark, f"{path}/activations", _ACTIVATIONS_SCHEMA, ["user_id"]
        )

    def _earliest(self, df: DataFrame) -> DataFrame:
        titles_df = df.groupBy("user_id", "title_id").agg(
            F.min("landed_at").alias("landed_at")
        )
        return top_k(
            titles_df, ["user_id"], ["landed_at", "title_id"], self.needed, "place"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.first_titles.has(batch_id):
            return
        incoming_df = self._keep(
            self._earliest(self.index.usable(viewing.plays(batch_df))).drop("place")
        )
        existing_df = self.first_titles.read(of=incoming_df)
        earliest_df = self._keep(self._earliest(existing_df.unionByName(incoming_df)))
        activations_df = earliest_df.groupBy("user_id").agg(
            F.min("landed_at").alias("first_seen_at"),
            F.max("landed_at").alias("activated_at"),
            F.max(F.when(F.col("place") == self.needed, F.col("title_id"))).alias(
                "activating_title_id"
            ),
        )
        self.activations.merge(
            activations_df.filter(F.col("activating_title_id").isNotNull()), batch_id
        )
        self.first_titles.merge(earliest_df, batch_id)

    def read(self) -> DataFrame:
        return self.activations.read()

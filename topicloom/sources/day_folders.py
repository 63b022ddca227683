"""Crash-safe writes to daily partitions that hold the only copy of their data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom.sources import tables
from topicloom.sources.files import Folder
from topicloom.sources.schemas import empty_dataframe

_PENDING = "_rewriting"


class DayPartitions:
    """A single-writer Parquet table partitioned as ``<column>=<day>``. The writer must call ``repair`` before reading.

    Rows are first written to a staging directory. A rewrite records the affected days in a marker file
    before modifying their partitions, so the next writer can complete it from the staged data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str = "watch_day",
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.column = column
        self._aside = self.root / "_aside"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return tables.read_day_partitions(
            self.spark, self.root.path, self.schema, self.column, days
        )

    def add(self, df: DataFrame) -> None:
        """Append ``df`` to its partitions without modifying existing files. A failure may leave a partial append."""
        self._write_aside(df)
        for partition_dir in self._aside.names(f"{self.column}=*"):
            (self._aside / partition_dir).move_files(
                self.root / partition_dir, "part-*"
            )

    def rewrite(
        self, df: DataFrame, days: Collection[date], rebalance: bool = True
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, which may read from them. A partition may become empty.

        Data that has only been filtered since it was read is still partitioned by day and needs no ``rebalance``.
        """
        if days:
            self._write_aside(df, rebalance)
            self.root.write_text(_PENDING, " ".join(map(str, sorted(days))))
            self.repair()

    def repair(self) -> None:
        """Complete any pending or interrupted rewrite and clear the staged data."""
        if pending_days := set(
            map(date.fromisoformat, (self.root.read_text(_PENDING) or "").split())
        ):
            staged_df = tables.read_day_partitions(
                self.spark, self._aside.path, self.schema, self.column
            )
            tables.replace_partitions(
                staged_df, self.root.path, self.column, rebalance=False
            )
            for day in pending_days - self._aside.day_folders(self.column).keys():
                tables.store_day(
                    empty_dataframe(self.spark, self.schema).drop(self.column),
                    self.root.path,
                    day,
                    self.column,
                )
            self.root.write_text(_PENDING, "")
        if self._aside.day_folders(self.column):
            self._write_aside(empty_dataframe(self.spark, self.schema))

    def _write_aside(self, df: DataFrame, rebalance: bool = True) -> None:
        df = df.select(*self.schema.names)
        writer = (
            df.hint("rebalance", self.column) if rebalance else df
        ).write.partitionBy(self.column)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._aside.path
        )

"""The published topic table: Parquet partitions ``day=<day>/model=<model>`` that can be safely overwritten."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from topicloom.functions.days import DayRange
from topicloom.sources import schemas
from topicloom.sources.files import Folder

_STORED_SCHEMA = StructType([*schemas.PUBLISHED_TOPICS, StructField("day", DateType())])

_WRITING = "writing"
_STALE = "stale"
_COMPLETE = "complete"
_IN_COPY = " in copy"


class TopicTable:
    """A plain Parquet table whose partition overwrites are atomic when read through this class.

    Each (day, model) partition has a small status file under ``_status``: writing (initial write in
    progress), complete, or stale (intact data that a rerun has yet to replace). Replacement rows are
    staged under ``_copies`` first, and the status redirects readers there during the overwrite.
    A partition appended by an external writer has no status and is read as is. Each partition
    supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self._statuses = self.root / "_status"

    def is_complete(self, day: date, model: str) -> bool:
        return self._status(day, model) == _COMPLETE

    def publish(self, df: DataFrame, day: date, model: str) -> None:
        """Overwrite one (day, model) partition, even if ``df`` is empty. Other partitions are unchanged."""
        if model in self.models(day):
            self._finish_swap(day, model)
            self._set_status(day, model, _STALE)
            self._swap_in(df, day, model, _COMPLETE)
        else:
            self._set_status(day, model, _WRITING)
            self._overwrite(df, self._folder(day, model))
            self._set_status(day, model, _COMPLETE)

    def read(self, days: DayRange | None = None) -> DataFrame:
        """Read ``days`` (all days if None), skipping partitions whose initial write is incomplete."""
        selected_days = [
            day for day in self.root.day_folders("day") if days is None or day in days
        ]
        return self.read_folders(
            [(day, model) for day in selected_days for model in self.models(day)]
        )

    def read_folders(self, partitions: list[tuple[date, str]]) -> DataFrame:
        """Read the given (day, model) partitions, whether or not they are fully written."""
        df = schemas.empty_dataframe(self.spark, _STORED_SCHEMA)
        staged = {key for key in partitions if self._status(*key).endswith(_IN_COPY)}
        live_paths = [self._folder(*key) for key in partitions if key not in staged]
        for base, paths in (
            (self.root, live_paths),
            (self.root / "_copies", [self._copy(*key) for key in staged]),
        ):
            if paths:
                df = df.unionByName(
                    self.spark.read.schema(_STORED_SCHEMA)
                    .option("basePath", base.path)
                    .parquet(*paths)
                )
        return df

    def models(self, day: date) -> list[str]:
        """Return the models with fully written data for the day."""
        return [
            model
            for model in self._stored_models(day)
            if not self._status(day, model).startswith(_WRITING)
        ]

    def repair(self) -> list[tuple[date, str]]:
        """Finish interrupted swaps, clear staged data and return all stored (day, model) partitions."""
        partitions = [
            (day, model)
            for day in self.root.day_folders("day")
            for model in self._stored_models(day)
        ]
        for day, model in partitions:
            self._finish_swap(day, model)
        return partitions

    def rewrite(
        self,
        day: date,
        model: str,
        transform: Callable[[DataFrame], DataFrame],
        max_files: int | None = None,
    ) -> None:
        """Rewrite one (day, model) partition by applying ``transform``, preserving its status."""
        self._finish_swap(day, model)
        self._swap_in(
            transform(self.read_folders([(day, model)])),
            day,
            model,
            self._status(day, model),
            max_files,
        )

    def compact(self, day: date, max_files: int = 200) -> None:
        """Deduplicate a day's rows and compact them into at most ``max_files`` files per model."""
        for model in self.models(day):
            self.rewrite(day, model, lambda df: df.distinct(), max_files)

    def _swap_in(
        self,
        df: DataFrame,
        day: date,
        model: str,
        status: str,
        max_files: int | None = None,
    ) -> None:
        self._overwrite(df, self._copy(day, model))
        self._set_status(day, model, status + _IN_COPY)
        self._finish_swap(day, model, max_files)

    def _finish_swap(self, day: date, model: str, max_files: int | None = None) -> None:
        if (status := self._status(day, model)).endswith(_IN_COPY):
            staged_df = self.read_folders([(day, model)])
            self._overwrite(
                staged_df.coalesce(max_files) if max_files else staged_df,
                self._folder(day, model),
            )
            self._set_status(day, model, status.removesuffix(_IN_COPY))
        if Folder(self.spark, self._copy(day, model)).names("part-*"):
            # A partitioned write of an empty DataFrame leaves no data files in the staging directory.
            writer = schemas.empty_dataframe(
                self.spark, _STORED_SCHEMA
            ).write.partitionBy("day")
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self._copy(day, model)
            )

    def _overwrite(self, df: DataFrame, path: str) -> None:
        df.select(*schemas.PUBLISHED_TOPICS.names).drop("model").write.mode(
            "overwrite"
        ).parquet(path)

    def _stored_models(self, day: date) -> list[str]:
        live_models, staged_models = (
            {
                name.removeprefix("model=")
                for name in (root / f"day={day}").names("model=*")
            }
            for root in (self.root, self.root / "_copies")
        )
        return sorted(
            live_models
            | {
                model
                for model in staged_models
                if self._status(day, model).endswith(_IN_COPY)
            }
        )

    def _folder(self, day: date, model: str) -> str:
        return f"{self.root.path}/day={day}/model={model}"

    def _copy(self, day: date, model: str) -> str:
        return f"{self.root.path}/_copies/day={day}/model={model}"

    def _status(self, day: date, model: str) -> str:
        """Return the partition's status, or an empty string if the status file is missing or truncated.

        This is safe because the status only changes while the partition is fully written or absent.
        """
        return self._statuses.read_text(f"day={day}/model={model}") or ""

    def _set_status(self, day: date, model: str, status: str) -> None:
        self._statuses.write_text(f"day={day}/model={model}", status)

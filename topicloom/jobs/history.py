"""Jobs that ingest and maintain the watch history used by the daily job."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from topicloom.config import Rules
from topicloom.functions.days import DayRange, timestamp_ntz_literal
from topicloom.operators import viewing
from topicloom.operators.layout import Lookup
from topicloom.sources import schemas
from topicloom.sources.day_folders import DayPartitions
from topicloom.sources.scratch import materialize
from topicloom.sources.state_table import StateTable

_REPORT_COLUMNS = ["user_id", "title_ids", "watch_day"]
_QUARANTINE_SCHEMA = StructType(
    [*schemas.WATCH_HISTORY, StructField("reason", StringType())]
)


def load_reports(
    reports: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Merge a batch of raw reports into watch-day partitions and return row counts by outcome.

    Reports without a user or a title go to ``quarantine_path`` with a rejection reason. Reports that
    differ only in ``landed_at`` are deduplicated, keeping the earliest. ``duplicates`` counts rows that
    add no new report, and ``stored`` counts all rows in the partition. Loading batches in any order stores
    the same data as loading them together, and loads are idempotent, even after an interruption.

    New reports are appended as separate files. A partition is rewritten only to set an earlier ``landed_at``.
    """
    schemas.validate(reports, schemas.WATCH_HISTORY, "watch_history")
    spark = reports.sparkSession
    reports = reports.select(*schemas.WATCH_HISTORY.names)
    history = DayPartitions(spark, output_path, schemas.WATCH_HISTORY)
    quarantine = DayPartitions(spark, quarantine_path, _QUARANTINE_SCHEMA)
    history.repair()

    input_counts = materialize(
        reports.groupBy("watch_day").agg(
            F.count("*").alias("rows_in"),
            *[
                F.count_if(viewing.rejection_reason() == reason).alias(reason)
                for reason in ("no_user", "no_titles")
            ],
        )
    )
    days = _collect_watch_days(input_counts)
    valid_df = reports.filter(viewing.rejection_reason().isNull())
    deduped_df = valid_df.groupBy(*_REPORT_COLUMNS).agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("copies")
    )
    incoming_keys = Lookup.of(valid_df.select("user_id", "watch_day").distinct()).side
    existing_df = history.read(days).join(
        incoming_keys, ["user_id", "watch_day"], "left_semi"
    )
    joined_df = materialize(
        deduped_df.join(
            existing_df.withColumnRenamed("landed_at", "stored_at"),
            _REPORT_COLUMNS,
            "left",
        )
    )

    is_new = F.col("stored_at").isNull()
    updates_df = joined_df.filter(F.col("landed_at") < F.col("stored_at"))
    history.add(joined_df.filter(is_new))
    if days_to_rewrite := _collect_watch_days(updates_df):
        combined_df = history.read(days_to_rewrite).unionByName(
            updates_df.select(*reports.columns)
        )
        history.rewrite(
            combined_df.groupBy(*_REPORT_COLUMNS).agg(
                F.min("landed_at").alias("landed_at")
            ),
            days_to_rewrite,
        )
    quarantine.add(viewing.rejected_reports(reports).exceptAll(quarantine.read(days)))

    duplicate_counts = joined_df.groupBy("watch_day").agg(
        F.sum(F.col("copies") - is_new.cast("int")).alias("duplicates")
    )
    stored_counts = (
        history.read(days).groupBy("watch_day").agg(F.count("*").alias("stored"))
    )
    return (
        input_counts.join(duplicate_counts, "watch_day", "left")
        .join(stored_counts, "watch_day", "left")
        .fillna(0)
    )


def _collect_watch_days(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select("watch_day").distinct().collect()}


class UserTitles:
    """A state table of the window's distinct user-title pairs, updated incrementally to avoid a full rescan."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()) -> None:
        self.table = StateTable(
            spark,
            path,
            "user_id string, title_id string, last_day date, is_recent boolean",
        )
        self.rules = rules

    def advance(self, history: DataFrame, as_of: date, landed_before: datetime) -> None:
        """Advance the window to ``as_of`` using rows that landed before the cutoff, and drop expired pairs.

        After the initial load, only new days and newly landed rows of ``history`` are read. This is
        a no-op if the table has already reached the requested state.
        """
        schemas.validate(history, schemas.WATCH_HISTORY, "watch_history")
        window = DayRange.ending(as_of, self.rules.window_days)
        new_reports = history.filter(
            window.holds("watch_day")
            & (F.col("landed_at") < timestamp_ntz_literal(landed_before))
        )
        if metadata := self.table.note():
            stored_day = date.fromisoformat(metadata["as_of"])
            stored_cutoff = datetime.fromisoformat(metadata["cutoff"])
            if as_of <= stored_day and landed_before <= stored_cutoff:
                return
            if as_of < stored_day or landed_before < stored_cutoff:
                raise ValueError(
                    f"the table is at {stored_day} with cutoff {stored_cutoff}; neither can go back"
                )
            is_newly_landed = F.col("landed_at") >= timestamp_ntz_literal(stored_cutoff)
            new_reports = new_reports.filter(
                (F.col("watch_day") > stored_day) | is_newly_landed
            )

        unexpired_pairs = (
            self.table.read()
            .filter(window.holds("last_day"))
            .select("user_id", "title_id", "last_day")
        )
        new_pairs = viewing.plays(new_reports).select(
            "user_id", "title_id", F.col("watch_day").alias("last_day")
        )
        is_recent = DayRange.ending(as_of, self.rules.recent_days).holds("last_day")
        pairs = viewing.last_watch_days(
            unexpired_pairs.unionByName(new_pairs), "last_day"
        ).withColumn("is_recent", is_recent)
        self.table.replace(
            pairs,
            self.table.version + 1,
            as_of=as_of.isoformat(),
            cutoff=landed_before.isoformat(),
        )

    def read(self) -> DataFrame:
        return self.table.read()

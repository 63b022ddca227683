"""Exports published topics as globally sorted, numbered rows for consumers that read files sequentially."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.ranking import number_rows
from topicloom.sources.scratch import materialize
from topicloom.sources.tables import store_day

_COLUMNS = ("user_id", "tag_name", "tag_id", "tag_score")


def export_sorted(published_df: DataFrame, output_path: str, day: date) -> DataFrame:
    """Write the day's partition sorted by user and score, both descending, and return the rows read back.

    Files contain consecutive ``line_no`` ranges, so reading them in filename order preserves the sort order.
    """
    sort_keys = [F.desc("user_id"), F.desc("tag_score"), "tag_name", "tag_id"]
    numbered_df = number_rows(
        materialize(published_df.select(*_COLUMNS)), sort_keys, "line_no", start=1
    )
    return store_day(
        numbered_df.select("line_no", *_COLUMNS).orderBy("line_no"), output_path, day
    )

"""A persistent registry of every title ever seen, merged from the daily catalog snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import Rules
from topicloom.functions.columns import coalesce_zero, collect_sorted_set
from topicloom.operators.viewing import drop_null_titles

_SCHEMA = """source string, title_id string, title string, tags array<string>,
    first_seen date, last_seen date, is_current boolean, revisions bigint"""


def _merge_snapshot(
    registry: DataFrame,
    snapshot: DataFrame,
    day: date,
    sources: Sequence[str],
    rules: Rules,
) -> DataFrame:
    """Upsert a snapshot into ``registry``. Missing titles are soft-deleted only for the delivered ``sources``."""
    relevant_tag = F.when(F.col("relevance").isin(*rules.relevant_grades), F.col("tag"))
    new_states = (
        drop_null_titles(snapshot)
        .select("source", "title_id", "title", F.inline_outer("entries"))
        .groupBy("source", "title_id")
        .agg(
            F.struct(
                F.min("title").alias("title"),
                collect_sorted_set(relevant_tag).alias("tags"),
            ).alias("state")
        )
    )
    in_snapshot = F.col("state").isNotNull()
    in_registry = F.col("first_seen").isNotNull()
    old_state = F.struct("title", "tags")
    has_changed = in_snapshot & in_registry & ~F.col("state").eqNullSafe(old_state)
    return registry.join(new_states, ["source", "title_id"], "full").select(
        "source",
        "title_id",
        *[
            F.coalesce("state", old_state)[name].alias(name)
            for name in ("title", "tags")
        ],
        F.coalesce("first_seen", F.lit(day)).alias("first_seen"),
        F.when(in_snapshot, day).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(F.col("source").isin(*sources), in_snapshot)
        .otherwise(F.col("is_current"))
        .alias("is_current"),
        (coalesce_zero("revisions") + has_changed.cast("int")).alias("revisions"),
    )

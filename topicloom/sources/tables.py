"""Readers for the five input tables, and helpers for day partitions. Readers scan only the requested days."""

from __future__ import annotations

import io
from collections.abc import Container, Iterable, Iterator
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.days import DayRange
from topicloom.sources import schemas
from topicloom.sources.files import Folder, dated_paths
from topicloom.sources.locations import DAY_PLACEHOLDER, NUMPY_FORMAT, Locations, Source


def _read_numpy_vector(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a saved NumPy vector as ``slot`` and ``idf`` rows with a null ``tag``."""

    def decode_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            content for batch in batches for content in batch["content"].to_pylist()
        ):
            vector = np.load(io.BytesIO(content), allow_pickle=False).astype(np.float64)
            yield pa.record_batch(
                {"slot": np.arange(len(vector), dtype=np.int64), "idf": vector}
            )

    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(decode_vectors, "slot bigint, idf double").withColumn(
        "tag", F.lit(None).cast("string")
    )


def _load(
    spark: SparkSession, source: Source, path: str | list[str] | None, **options: str
) -> DataFrame:
    if source.format == NUMPY_FORMAT:
        return _read_numpy_vector(spark, path)
    return (
        spark.read.format(source.format).options(**source.options, **options).load(path)
    )


def _load_days(
    spark: SparkSession, source: Source, paths: list[str], **options: str
) -> list[DataFrame]:
    """Return a list with one DataFrame for all paths, or an empty list if they contain no data files."""
    try:
        return [_load(spark, source, paths, **options)] if paths else []
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []


def _load_partitions(
    spark: SparkSession, source: Source, day_column: str, days: DayRange | None
) -> list[DataFrame]:
    """Load the DataFrames covering ``days``. A single listing prunes partitions, so other days are never opened."""

    def filter_paths(paths: dict[date, str]) -> dict[date, str]:
        return {day: path for day, path in paths.items() if days is None or day in days}

    if source.path and DAY_PLACEHOLDER in source.path:
        paths_by_day = filter_paths(dated_paths(spark, source.path))
        return [
            df.withColumn(day_column, F.lit(day))
            for day, path in paths_by_day.items()
            if Folder(spark, path).exists()
            for df in _load_days(spark, source, [path])
        ]
    for partition_column in (day_column, "day") if source.path else ():
        if partition_paths := Folder(spark, source.path).day_folders(partition_column):
            dfs = _load_days(
                spark,
                source,
                list(filter_paths(partition_paths).values()),
                basePath=source.path,
            )
            return [df.withColumn(day_column, F.col(partition_column)) for df in dfs]
    return [_load(spark, source, source.path)]


def _apply_column_mapping(df: DataFrame, source: Source) -> DataFrame:
    return df.withColumns(
        {name: F.expr(expression) for name, expression in source.columns.items()}
    )


def _conform_to_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    schemas.validate(rows, schema, table)
    return rows.select(*schema.names)


def _union_and_filter_days(
    spark: SparkSession,
    parts: list[DataFrame],
    table: str,
    schema: StructType,
    day_column: str,
    days: DayRange | None,
) -> DataFrame:
    parts = [_conform_to_schema(part, schema, table) for part in parts]
    df = (
        reduce(DataFrame.unionByName, parts)
        if parts
        else schemas.empty_dataframe(spark, schema)
    )
    return df if days is None else df.filter(days.holds(day_column))


def read_days(
    spark: SparkSession,
    locations: Locations,
    table: str,
    schema: StructType,
    day_column: str,
    days: DayRange | None,
) -> DataFrame:
    """Read ``days`` (all days if None), validate the schema and select its columns. Missing days are skipped.

    For an unpartitioned table, the date filter is pushed down to the Parquet row groups.
    """
    source = Source.of(getattr(locations, table))
    parts = [
        _apply_column_mapping(part, source)
        for part in _load_partitions(spark, source, day_column, days)
    ]
    return _union_and_filter_days(spark, parts, table, schema, day_column, days)


def read_history(
    spark: SparkSession, locations: Locations, days: DayRange | None = None
) -> DataFrame:
    """Read watch reports like ``read_days``. ``landed_at`` is included only if every loaded day has it."""
    source = Source.of(locations.watch_history)
    parts = [
        _apply_column_mapping(part, source)
        for part in _load_partitions(spark, source, "watch_day", days)
    ]
    schema = (
        schemas.WATCH_HISTORY
        if all("landed_at" in part.columns for part in parts)
        else schemas.WATCHED
    )
    return _union_and_filter_days(
        spark, parts, "watch_history", schema, "watch_day", days
    )


def read_catalog(
    spark: SparkSession, locations: Locations, day: date | None = None
) -> DataFrame:
    """Read movies and series from one or all snapshots, with their ``source`` and tag relevance ``entries``.

    Only the nested ``tag`` and ``relevance`` fields are read; the synopsis is pruned.
    """
    days = DayRange.only(day) if day else None
    entries = F.arrays_zip(
        *[
            F.col(f"gpt_meta.l2_tags.{name}").alias(name)
            for name in ("tag", "relevance")
        ]
    )
    columns = [
        "snapshot_day",
        "title_id",
        "title",
        "actors",
        "directors",
        entries.alias("entries"),
    ]
    movies_df, series_df = (
        read_days(
            spark, locations, f"{source}_catalog", schemas.CATALOG, "snapshot_day", days
        ).select(F.lit(source).alias("source"), *columns)
        for source in ("movie", "tv")
    )
    return movies_df.unionByName(series_df)


def read_topics(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read the topic dimension. IDs may be numeric or, as in some document stores, strings."""
    source = Source.of(locations.topics)
    df = _apply_column_mapping(_load(spark, source, source.path), source)
    has_text_ids = ("topic_id", "string") in df.dtypes
    return _conform_to_schema(
        df, schemas.TOPICS_WITH_TEXT_IDS if has_text_ids else schemas.TOPICS, "topics"
    )


def read_weights(spark: SparkSession, locations: Locations, day: date) -> DataFrame:
    return read_days(
        spark,
        locations,
        "idf_weights",
        schemas.IDF_WEIGHTS,
        "idf_day",
        DayRange.only(day),
    )


def replace_partitions(
    rows: DataFrame, path: str, *columns: str, rebalance: bool = True
) -> None:
    """Write ``rows`` partitioned by ``columns``, overwriting only the partitions present in the data.

    Rebalancing writes a small partition as one file and splits a large one across tasks. It is
    unnecessary for rows read directly from the same partition layout.
    """
    writer = (
        rows.hint("rebalance", *columns) if rebalance else rows
    ).write.partitionBy(*columns)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    day_column: str,
    days: Container[date] | None = None,
) -> DataFrame:
    """Read day partitions written by this library, which need no schema validation.

    Returns an empty DataFrame if no partitions match.
    """
    partition_paths = Folder(spark, path).day_folders(day_column)
    selected_paths = [
        day_path
        for day, day_path in partition_paths.items()
        if days is None or day in days
    ]
    if not selected_paths:
        return schemas.empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*selected_paths)
        .select(*schema.names)
    )


def store_day(
    rows: DataFrame, path: str, day: date, day_column: str = "day"
) -> DataFrame:
    """Overwrite one day's partition under ``path`` with ``rows`` and read it back."""
    partition_path = f"{path}/{day_column}={day}"
    rows.write.mode("overwrite").parquet(partition_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(partition_path)

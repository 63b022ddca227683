"""Shared operator utilities for document keys, word tokenization and intermediate tables."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.columns import coalesce_zero
from topicloom.operators.layout import partitions_for
from topicloom.session import default_settings
from topicloom.sources.files import Folder
from topicloom.sources.scratch import materialize_with_cleanup

#: A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Composite key that identifies a document.
KEY_COLUMNS = ["id", "variant"]

#: Replaces a null ``doc_id`` so that those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_GROUPS_PER_TASK = 4
_SMALL_TABLE_BYTES = 128 << 20

_MATERIALISE_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class Corpus:
    """Wraps documents with internal column names to avoid collisions with the caller's columns.

    ``rows`` contains ``text``, the other columns renamed by position, and the key: ``id`` is the
    ``doc_id`` and ``variant`` is a hash of the text. Rows with the same ID but different text are
    therefore distinct documents, while duplicate rows share a key.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        self._names = [
            (name, "text" if name == "text" else f"_{index}")
            for index, name in enumerate(docs.columns)
        ]
        self.rows = docs.toDF(
            *(internal_name for _, internal_name in self._names)
        ).withColumns(
            {
                "id": F.coalesce(
                    self["doc_id"].cast("bigint"), F.lit(NULL_ID_SENTINEL)
                ),
                "variant": F.xxhash64(self["text"].cast("string")),
                "text": self["text"].cast("string"),
            }
        )

    def __getitem__(self, name: str) -> Column:
        """Look up a column of ``rows`` by its original name."""
        if name not in dict(self._names):
            raise ValueError(f"the documents have no column {name!r}")
        return F.col(dict(self._names)[name])

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original columns and append ``results``. A result replaces any column with the same name."""
        existing_names = {name.lower() for name, _ in self._names}
        return rows.select(
            *(
                (
                    results[name.lower()].alias(name.lower())
                    if name.lower() in results
                    else F.col(internal_name).alias(name)
                )
                for name, internal_name in self._names
            ),
            *(
                result.alias(name)
                for name, result in results.items()
                if name not in existing_names
            ),
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from Parquet. Small tables with few files are repartitioned to avoid running on a single core."""
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < parallelism
        and Folder(spark, path).size() < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def words(text: Column) -> Column:
    """Split text into words. Only whitespace other than plain spaces incurs the cost of a regex match."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside a lambda or behind a filter."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(df: DataFrame, column: Column | str) -> int:
    return df.select(coalesce_zero(F.sum(column))).first()[0]


def materialise(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``build`` as a table in the shared directory and delete its intermediate files."""
    with default_settings(spark, _MATERIALISE_CONF):
        return materialize_with_cleanup(spark, build)


def choose_bucket_count(
    spark: SparkSession, num_items: int, items_per_bucket: int
) -> int:
    """Return a bucket count that bounds the bucket size and gives each shuffle partition several buckets."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(num_items / items_per_bucket), _GROUPS_PER_TASK * num_partitions
    )


def apply_per_bucket(
    rows: DataFrame, num_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``bucket`` group, sizing partitions by bucket count rather than by bytes."""
    num_partitions = partitions_for(rows.sparkSession, num_buckets, _GROUPS_PER_TASK)
    return (
        rows.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: func(bucket), schema)
    )

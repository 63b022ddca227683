"""Schema definitions and validation for the input tables and the published table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING = StringType()
_LONG = LongType()

WATCH_HISTORY = _struct(
    user_id=_STRING,
    title_ids=ArrayType(_STRING),
    watch_day=DateType(),
    landed_at=TimestampNTZType(),
)

#: Minimal watch history schema for jobs that need no arrival cutoff or late-data checks.
WATCHED = StructType([field for field in WATCH_HISTORY if field.name != "landed_at"])

CATALOG = _struct(
    title_id=_STRING,
    snapshot_day=DateType(),
    title=_STRING,
    actors=ArrayType(_STRING),
    directors=ArrayType(_STRING),
    gpt_meta=_struct(l2_tags=ArrayType(_struct(tag=_STRING, relevance=_STRING))),
)

TOPICS, TOPICS_WITH_TEXT_IDS = (
    _struct(
        topic_id=id_type,
        topic_name=_STRING,
        topic_type=_STRING,
        category=_STRING,
        parent_id=id_type,
        published_count=_LONG,
    )
    for id_type in (_LONG, _STRING)
)

IDF_WEIGHTS = _struct(tag=_STRING, idf_day=DateType(), slot=_LONG, idf=DoubleType())

PUBLISHED_TOPICS = _struct(
    tag_id=_STRING,
    user_id=_STRING,
    tag_name=_STRING,
    tag_score=DoubleType(),
    type=_STRING,
    category=_STRING,
    parent_id=_STRING,
    model=_STRING,
    version=_STRING,
)


class SchemaError(ValueError):
    """Raised when a required input field is missing or has the wrong type."""


def _find_mismatches(actual: DataType, expected: DataType, path: str) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from _find_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_mismatches(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    elif actual != expected:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"


def validate(df: DataFrame, expected_schema: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` listing all schema mismatches, if any. Extra fields are allowed at any nesting level."""
    mismatches = list(_find_mismatches(df.schema, expected_schema, table_name))
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )

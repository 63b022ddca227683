"""Column expressions shared by several jobs. All use built-in, JVM-side functions."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.config import PERSON, TAG


def is_tag() -> Column:
    return F.col("kind") == TAG


def is_person() -> Column:
    return F.col("kind") == PERSON


def value_by_kind(tag_value: Column | float, person_value: Column | float) -> Column:
    """Return ``tag_value`` for tag rows and ``person_value`` for all other rows."""
    return F.when(is_tag(), tag_value).otherwise(person_value)


def is_finite(column: str) -> Column:
    """Return false for null, NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(column) < float("inf"), F.lit(False))


def coalesce_zero(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(0))


def coalesce_empty_array(column: str | Column) -> Column:
    return F.coalesce(column, F.array().cast("array<string>"))


def collect_sorted_set(column: str | Column) -> Column:
    """Aggregate the distinct non-null values into an array, sorted ascending."""
    return F.sort_array(F.collect_set(column))


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    return intersection_size / (size_a + size_b - intersection_size)


def hash_salt(column: str | Column, num_buckets: Column | int) -> Column:
    """Return a salt in ``[0, num_buckets)``. Hashing keeps it deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def salt_bucket_count(row_count: Column, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets needed for ``row_count`` rows, with a minimum of one."""
    return F.greatest(F.ceil(row_count / rows_per_bucket), F.lit(1)).cast("int")


def explode_salts(num_buckets: Column) -> Column:
    """Generate one row for each salt in ``[0, num_buckets)``."""
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def stable_uniform(seed: int, *columns: str | Column) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and key columns, independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def normalise_name(column: str) -> Column:
    """Remove spaces and non-breaking spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(
        column, string.ascii_uppercase + " \u00a0", string.ascii_lowercase
    )

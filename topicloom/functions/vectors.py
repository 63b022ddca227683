"""Column expressions over numeric arrays of equal length."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(column: str) -> Column:
    return F.sqrt(
        F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def normalise_vector(column: str, length: Column) -> Column:
    """Divide the vector by its norm, ``length``, returning doubles. A zero vector is unchanged."""
    return F.transform(
        column, lambda x: F.coalesce(F.try_divide(x, length), F.lit(0.0))
    )


def top_factor_indices(column: str, k: int) -> Column:
    """Return the indices of the ``k`` largest values, largest first."""
    indexed = F.transform(
        column, lambda x, position: F.struct(x, position.alias("position"))
    )
    return F.slice(F.sort_array(indexed, asc=False), 1, k)["position"]


def vector_sum(column: str) -> Column:
    """Aggregate vectors into their element-wise sum, using map-side partial aggregation."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def vector_max(column: str) -> Column:
    """Aggregate vectors into their element-wise maximum, using map-side partial aggregation."""
    return vector_to_array(Summarizer.max(array_to_vector(F.col(column))))

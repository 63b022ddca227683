"""Locations of the five input tables, with reader settings for other formats and schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

#: Date placeholder in the path template of an input that is delivered daily.
DAY_PLACEHOLDER = "{day}"
#: Format of a NumPy weight vector, which is indexed by position and has no tag names.
NUMPY_FORMAT = "npy"


@dataclass(frozen=True)
class Source:
    """Configuration for reading one input in place.

    A dated input is a table with a date column, a directory of ``day=YYYY-MM-DD`` partitions, or a
    ``path`` template containing ``{day}``. ``format`` and ``options`` are passed to Spark's reader, so
    any installed connector can be used; some need no path. ``columns`` provides a SQL
    expression for each schema column that is stored with a different name or type.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, source: Source | str) -> Source:
        return source if isinstance(source, Source) else cls(str(source))


@dataclass(frozen=True)
class Locations:
    """Input table sources. A plain path is read as Parquet with the declared schema."""

    watch_history: Source | str
    movie_catalog: Source | str
    tv_catalog: Source | str
    topics: Source | str
    idf_weights: Source | str

    @classmethod
    def of(cls, data: Locations | str) -> Locations:
        """Return a ``Locations`` unchanged, or build one from the ``<table>.parquet`` paths under a base directory."""
        if isinstance(data, Locations):
            return data
        return cls(
            *[f"{str(data).rstrip('/')}/{table.name}.parquet" for table in fields(cls)]
        )

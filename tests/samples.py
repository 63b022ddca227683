"""Small synthetic test dataset with one example of each edge case the jobs must handle."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.sources import schemas

AS_OF = date(2025, 6, 30)


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def make_watch_report(
    user_id: str | None, title_ids: list | None, age: int, delay_hours: int = 25
) -> tuple:
    return (
        user_id,
        title_ids,
        days_ago(age),
        datetime.combine(days_ago(age), time()) + timedelta(hours=delay_hours),
    )


def title(
    title_id: str | None,
    tags: list | None,
    actors: list | None,
    directors: list | None,
    age: int = 0,
) -> tuple:
    tag_entries = tags and [
        tag if tag is None or isinstance(tag, tuple) else (tag, "Relevant")
        for tag in tags
    ]
    return (
        title_id,
        days_ago(age),
        title_id and title_id.title(),
        actors,
        directors,
        (tag_entries,),
    )


HISTORY = [
    make_watch_report("ann", ["duo", "solo"], 0),
    make_watch_report("ann", ["duo", "duo", None], 40),
    make_watch_report("ann", ["duo", "solo"], 0, delay_hours=100),
    make_watch_report("bob", ["duo"], 15),
    make_watch_report("bob", ["twice"], 89),
    make_watch_report("bob", ["solo"], 90),
    make_watch_report("bob", ["solo"], -1),
    make_watch_report("cat", ["solo", "unlisted", None], 1),
    make_watch_report("cat", ["duo", "wide"], -3),
    make_watch_report("dan", ["solo", "uncredited", "strangers"], 2),
    make_watch_report("", ["wide", "solo"], 20),
    make_watch_report("", ["duo"], 14, delay_hours=24 * 15 + 3),
    make_watch_report("Ann ", ["SOLO", ""], 3, delay_hours=-30),
    make_watch_report("eve", [], 5),
    make_watch_report("eve", None, 6),
    make_watch_report("eve", [None], 7),
    make_watch_report(None, ["duo", "solo", "wide"], 1),
]

_WIDE_TAGS = [f"T{number}" for number in range(10)]
MOVIES = [
    title(
        "duo",
        ["Heist", ("Noir", "Not Relevant"), None, ("Noir", None)],
        ["Ada", "Bo"],
        ["Ada"],
    ),
    title(
        "solo",
        [("Noir", "Highly Relevant"), "Unweighted", "Rare", "noir"],
        ["Bo", "Nobody"],
        [],
    ),
    title("twice", ["Noir", "Noir"], ["Cy"], []),
    title("wide", _WIDE_TAGS, [None, "X1", "X2", "X3", "Cy", "Ada"], []),
    title("uncredited", ["Heist"], ["Ada"], None),
    title("strangers", ["Heist"], ["Nobody"], ["A da"]),
    title("untagged", None, ["Ada"], []),
    title(None, ["Heist"], ["Ada"], []),
    title("duo", ["Noir"], ["Ada"], [], age=1),
    title("solo", ["Noir"], ["Bo"], [], age=1),
    title("gone", ["Heist"], ["Cy"], [], age=1),
    title(None, [], [], [], age=-1),
]
SERIES = [
    title("twice", ["Noir"], ["Cy"], []),
    title("twice", ["Heist"], ["Cy"], [], age=1),
]

TOPICS = [
    (1, "Heist", "L2-tag", "theme", 20, 11),
    (2, "Noir", "L2-tag", "mood", 21, 50),
    (3, "Unweighted", "L2-tag", None, 3, 12),
    (4, "Rare", "L2-tag", "theme", None, 10),
    (5, "Ada", "Actor", "people", None, 0),
    (6, "Ada", "Director", "people", None, None),
    (7, "Bo", "Actor", "people", None, 3),
    (8, "Cy", "Director", "people", 999, 3),
    (9, "Noir", "Language", None, None, None),
    (10, None, "L2-tag", None, None, 99),
    (11, "Nobody", "Writer", "people", None, 40),
    (20, "Crime", "L1-tag", "theme", 21, 70),
    (21, "Drama", "Domain", None, 20, 80),
    *[
        (100 + number, tag, "L2-tag", "theme", 20, 30)
        for number, tag in enumerate(_WIDE_TAGS)
    ],
]

WEIGHTS = [
    ("Heist", AS_OF, 0, 9.0),
    ("Noir", AS_OF, 1, 1.00004),
    ("Heist", AS_OF, 2, 2.0),
    ("Unweighted", AS_OF, 3, float("nan")),
    (None, AS_OF, 4, 7.0),
    ("T8", AS_OF, 5, float("inf")),
    ("T0", AS_OF, 6, -1.0),
    *[(tag, AS_OF, 10 + number, 0.5) for number, tag in enumerate(_WIDE_TAGS[1:8])],
    ("Noir", days_ago(1), 0, 3.0),
]

_TABLES = {
    "watch_history": (HISTORY, schemas.WATCH_HISTORY),
    "movie_catalog": (MOVIES, schemas.CATALOG),
    "tv_catalog": (SERIES, schemas.CATALOG),
    "topics": (TOPICS, schemas.TOPICS),
    "idf_weights": (WEIGHTS, schemas.IDF_WEIGHTS),
}


def create_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, struct_type), struct_type)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write(output_dir: Path, **overrides: list[tuple]) -> str:
    """Write the five input tables to ``output_dir`` as Parquet. ``overrides`` maps table names to replacement rows."""
    output_dir.mkdir(exist_ok=True)
    for name, (rows, schema) in _TABLES.items():
        pq.write_table(
            create_arrow_table(overrides.get(name, rows), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

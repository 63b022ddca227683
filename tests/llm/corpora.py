"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

#: Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "id",
    "variant",
    "_0",
    "_2",
    "row",
    "start",
    "count",
    "size",
    "bucket",
    "host",
    "first",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random alphabetic words, some containing non-ASCII letters."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "abcdefghiñ")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


#: Covers nulls, empty and very long texts, unusual whitespace, extreme IDs and a duplicate row.
EDGE_CASE_DOCS: list[Doc] = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "one"),
    (905, "  Ünï cödé 😀\x00 中文\r\n\nİ ΟΣ\x1c <|endoftext|> "),
    (-(2**63), generate_text(906, 30)),
    (2**62, generate_text(907, 30)),
    (None, generate_text(908, 45)),
    (None, None),
    (909, generate_text(909, 60)),
    (909, generate_text(909, 60)),
    (910, generate_text(910, 25)),
    (910, generate_text(911, 25)),
    (912, generate_text(912, 220_000, 1_000_000)),
    (913, "z" * 70_000),
]


def create_documents_df(
    spark: SparkSession, docs: list[Doc], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with null ``lang`` and ``source`` and a sentinel column for each internal name."""
    table = pa.table(
        {
            "doc_id": pa.array([doc[0] for doc in docs], pa.int64()),
            "text": pa.array([doc[1] for doc in docs], "string"),
        }
    )
    sentinel_columns = [
        F.lit(f"my {name}").alias(name) for name in INTERNAL_COLUMN_NAMES
    ]
    null_columns = [
        F.lit(None).cast("string").alias(name) for name in ("lang", "source")
    ]
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .select("*", *null_columns, *sentinel_columns)
    )


def load_documents(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, asserting that the sentinel columns, if present, are unchanged."""
    records = df.toArrow().to_pylist()
    if "a.b" in df.columns:
        assert all(
            row[name] == f"my {name}"
            for row in records
            for name in INTERNAL_COLUMN_NAMES
        )
    return sort_rows(
        tuple(row[name] for name in columns or df.columns) for row in records
    )


def sort_rows(records) -> list[tuple]:
    return sorted(records, key=repr)

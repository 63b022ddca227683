"""Remove per-host boilerplate lines and flag low-quality documents, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.columns import coalesce_zero
from topicloom.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    Corpus,
    let,
    materialise,
    text_or_empty,
    words,
)
from topicloom.operators.layout import Lookup
from topicloom.sources.scratch import materialize

#: Characters that indicate markup or spam.
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and quality filtering.

    A line is boilerplate if its document frequency on a host exceeds both ``max_line_documents`` and
    ``max_line_share``. The share threshold protects short lines, which repeat by chance on large hosts.
    It protects long lines only up to ``max_long_line_documents``, regardless of host size.
    """

    max_line_documents: int = 10
    max_line_share: float = 0.005
    #: Reject a document if boilerplate removal leaves less than this percentage of its words, or fewer than ``min_words``.
    min_kept_percent: int = 20
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    #: Minimum word count for a line to count as long, evaluated per document.
    long_line_words: int = 4
    max_long_line_documents: int = 10


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return every row of ``docs`` with boilerplate removed, metrics of the original text and a pass/fail flag.

    Lines are normalised to lower-case letters before comparison, so that dates, counters and
    punctuation do not hide a template; lines without letters are only trimmed. Identical texts
    count as one document, leaving exact duplicates to deduplication. The following columns are added,
    replacing any existing columns with the same names:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by n-grams that occur more than once in the text;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``n_boilerplate_lines`` and ``n_boilerplate_words``: lines and words removed from ``text``;
    - ``kept``: the base checks passed and enough words remain after boilerplate removal.

    Null text stays null, has no words and is rejected. Documents with a null host are grouped as one host.
    Ids may be null or non-unique, and duplicate rows get the same result.
    """
    corpus = Corpus(docs)
    df = corpus.rows.withColumn("host", F.xxhash64(corpus[host]))
    boilerplate = Lookup.of(
        materialise(corpus.spark, lambda: _find_boilerplate_lines(df, rules))
    )
    # Emit the metrics through a generator so that predicate pushdown does not recompute them in a caller's filter.
    with_metrics = df.withColumn(
        "measures",
        F.explode_outer(
            F.array(_quality_metrics(text_or_empty(), rules.repeat_window))
        ),
    )

    n_words = F.col("measures.n_words")
    n_repeated = F.col("measures.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    n_remaining = n_words - coalesce_zero("cut_words")
    return corpus.restore(
        with_metrics.join(boilerplate.side, [*KEY_COLUMNS, "host"], "left"),
        text=F.when(F.col("cut_lines").isNull(), F.col("text")).otherwise(
            _remove_lines("text", "cut_lines")
        ),
        **{
            name: F.col("measures")[name]
            for name in with_metrics.schema["measures"].dataType.names
        },
        base_failed=base_failed,
        n_boilerplate_lines=coalesce_zero(F.array_size("cut_lines")).cast("bigint"),
        n_boilerplate_words=coalesce_zero("cut_words"),
        kept=~base_failed
        & (n_remaining >= rules.min_words)
        & (100 * n_remaining >= rules.min_kept_percent * n_words),
    )


def _find_boilerplate_lines(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers (``cut_lines``) and word count (``cut_words``) of each affected document."""
    exploded = df.select(
        *KEY_COLUMNS,
        "host",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    letters = F.lower(F.regexp_replace("line", r"\P{L}+", ""))
    normalised = let(
        letters,
        lambda letters: F.when(letters != "", letters).otherwise(F.trim("line")),
    )
    lines = materialize(
        exploded.filter(F.col("line").rlike(WORD_PATTERN)).withColumns(
            {"line": F.xxhash64(normalised), "words": F.size(words(F.col("line")))}
        )
    )

    host_counts = Lookup.of(
        lines.groupBy("host").agg(F.count_distinct("variant").alias("on_host"))
    )
    line_counts = (
        lines.groupBy("host", "line", "variant")
        .agg((F.max("words") >= rules.long_line_words).alias("is_long"))
        .groupBy("host", "line")
        .agg(
            F.count("*").alias("with_line"),
            F.count_if("is_long").alias("with_long_line"),
        )
    )
    exceeds_max_share = F.col("with_line") > rules.max_line_share * F.col("on_host")
    frequent_lines = Lookup.of(
        line_counts.filter(F.col("with_line") > rules.max_line_documents)
        .join(host_counts.side, "host")
        .filter(
            exceeds_max_share
            | (F.col("with_long_line") > rules.max_long_line_documents)
        )
        .select("host", "line")
    )
    boilerplate_lines = lines.join(
        frequent_lines.side, ["host", "line"], "left_semi"
    ).distinct()
    aggregations = F.collect_list("number").alias("cut_lines"), F.sum("words").alias(
        "cut_words"
    )
    return boilerplate_lines.groupBy(*KEY_COLUMNS, "host").agg(*aggregations)


def _remove_lines(text_col: str, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_col
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    return let(F.split(text_col, "\n"), join_remaining_lines)


def _quality_metrics(text: Column, window: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(tokens) > window, _count_repeated_words(tokens, window)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return let(words(text), compute_metrics)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(tokens: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped when all n-gram hashes are distinct."""
    starts = F.sequence(F.lit(0), F.size(tokens) - window)

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        def sum_coverage(repeat_starts: Column) -> Column:
            increments = F.transform(
                repeat_starts,
                lambda start, i: F.least(
                    start - F.get(repeat_starts, i - 1), F.lit(window)
                ),
            )
            return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

        return let(F.sort_array(F.filter(ngrams, is_repeated)["start"]), sum_coverage)

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(tokens, start + 1, window)).alias("words"),
            start.alias("start"),
        )

    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start + 1, window))
    )
    return F.when(
        let(hashes, _count_duplicates) > 0,
        let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words),
    ).otherwise(0)

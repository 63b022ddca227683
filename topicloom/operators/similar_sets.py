"""Find all pairs of sets with a Jaccard similarity above a threshold, without a cross join.

This is a prefix-filter join (Bayardo et al., 2007; Xiao et al., 2008), so no pair is missed.
Tokens are sorted by ascending frequency. Sufficiently similar sets must share tokens in their
prefixes, so only prefix tokens become join keys, which rarely include popular titles or mood tags.
Small sets must share two prefix tokens, which keeps the candidate count roughly linear in the input.
Each key carries a bitmap of its set (Sandes et al., 2020). The Hamming distance between bitmaps is a
lower bound on the symmetric difference size, so most candidates are pruned in the join, before being shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.columns import jaccard, hash_salt
from topicloom.operators.layout import Lookup, tiled_join
from topicloom.operators.ranking import number_rows
from topicloom.sources.scratch import materialize

#: Sets up to this size use two-token join keys; larger sets use single-token keys.
TWO_TOKEN_SIZE = 32
#: Sets above this size are split into multiple rows, each covering a range of this many token ranks.
TOKENS_PER_ROW = 4096

_WHOLE = -1
_NO_TOKEN = -1
# Number of 64-bit words per bitmap. Two-token keys, used for small sets, carry a single XOR-folded word.
_BITMAP_WORDS = 8


def _ceil_with_tolerance(value: Column) -> Column:
    return F.ceil(value - 1e-9)


def _min_overlap(size_a: Column, size_b: Column, threshold: float) -> Column:
    """Return the minimum overlap that two sets of these sizes need to reach the threshold."""
    return _ceil_with_tolerance((size_a + size_b) * (threshold / (1 + threshold)))


def _copies(members: DataFrame, min_size: int) -> DataFrame:
    """Group identical sets, returning each ``id`` with its ``size``, ``set_id``, ``copies`` count and ``is_first`` flag.

    Sets are compared by two order-independent 64-bit fingerprints to avoid collecting their tokens.
    """
    fingerprints = [
        F.bit_xor(F.xxhash64(F.lit(salt), "token")).alias(f"print_{salt}")
        for salt in (1, 2)
    ]
    sets = materialize(
        members.groupBy("id")
        .agg(F.count("*").alias("size"), *fingerprints)
        .filter(F.col("size") >= min_size)
    )
    dedup_keys = ["size", "print_1", "print_2"]
    # AQE can split a join skewed by a large duplicate group only if both sides are materialized.
    groups = sets.groupBy(*dedup_keys).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    groups = materialize(groups.withColumn("set_id", F.monotonically_increasing_id()))
    is_first = (F.col("id") == F.col("first_id")).alias("is_first")
    return materialize(
        sets.join(groups, dedup_keys).select("id", "size", "set_id", "copies", is_first)
    )


def _bitmap_word(word: int) -> Column:
    """Return an aggregate for one word of a set's bitmap, in which each token ``rank`` flips one bit."""
    bit_index = hash_salt("rank", 64 * _BITMAP_WORDS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    return F.bit_xor(F.when(F.shiftright(bit_index, 6) == word, bit).otherwise(0))


def _build_token_rows(
    members: DataFrame, set_mapping: DataFrame, row_tokens: int
) -> DataFrame:
    """Build rows with each distinct set's id, ``bitmap``, sorted ranks (``tokens``) and token offset (``before``)."""
    ranks = Lookup.of(
        number_rows(members.groupBy("token").count(), ["count", "token"], "rank").drop(
            "count"
        )
    )
    distinct_sets = set_mapping.filter("is_first").select("id", "set_id", "size")
    part = F.when(F.col("size") <= row_tokens, _WHOLE).otherwise(
        F.floor(F.col("rank") / row_tokens)
    )
    words = {f"word_{word}": _bitmap_word(word) for word in range(_BITMAP_WORDS)}
    rows = (
        members.join(distinct_sets, "id")
        .join(ranks.side, "token")
        .groupBy(F.col("set_id").alias("id"), "size", part.alias("part"))
        .agg(
            F.sort_array(F.collect_list("rank")).alias("tokens"),
            *(expr.alias(name) for name, expr in words.items()),
        )
    )
    cumulative_size = F.sum(F.size("tokens")).over(
        Window.partitionBy("id").orderBy("part")
    )
    bitmap = F.array(
        *(F.bit_xor(word).over(Window.partitionBy("id")) for word in words)
    )
    return materialize(
        rows.withColumns(
            {"before": cumulative_size - F.size("tokens"), "bitmap": bitmap}
        ).drop(*words)
    )


def _build_join_keys(
    rows: DataFrame,
    needed: Column,
    use_pair_keys: Column,
    use_single_keys: Column,
    side: str,
) -> DataFrame:
    """Build each set's join keys (``first``, ``second``) with its bitmap and the number of tokens after the key."""
    prefix_length = F.col("size") - needed + 1
    slice_length = F.greatest(prefix_length + 1 - F.col("before"), F.lit(0)).cast("int")
    tokens = rows.select(
        "*", F.posexplode(F.slice("tokens", 1, slice_length)).alias("index", "second")
    )
    position = F.col("before") + F.col("index") + 1
    first_tokens = F.concat(
        F.slice("tokens", 1, F.when(use_pair_keys, F.col("index")).otherwise(0)),
        F.array_repeat(
            F.lit(_NO_TOKEN).cast("bigint"),
            (use_single_keys & (position <= prefix_length)).cast("int"),
        ),
    )
    folded_bitmap = reduce(
        lambda a, b: a.bitwiseXOR(b),
        (F.col("bitmap")[word] for word in range(_BITMAP_WORDS)),
    )
    return tokens.withColumn("first", F.explode(first_tokens)).select(
        "first",
        "second",
        F.col("id").alias(f"id_{side}"),
        F.col("size").alias(f"size_{side}"),
        folded_bitmap.alias(f"folded_{side}"),
        (F.col("size") - position).alias(f"rest_{side}"),
        F.when(F.col("first") == _NO_TOKEN, F.col("bitmap")).alias(f"bitmap_{side}"),
    )


def _bitmap_hamming_distance() -> Column:
    """Return the Hamming distance between the joined bitmaps, a lower bound on the symmetric difference size."""
    xor_words = (
        F.col("bitmap_a")[word].bitwiseXOR(F.col("bitmap_b")[word])
        for word in range(_BITMAP_WORDS)
    )
    return F.coalesce(
        sum(map(F.bit_count, xor_words)),
        F.bit_count(F.col("folded_a").bitwiseXOR(F.col("folded_b"))),
    )


def _find_candidate_pairs(rows: DataFrame, threshold: float) -> DataFrame:
    """Find pairs that may reach the threshold; ``a`` is the smaller set, and its size determines the key type."""
    size = F.col("size")
    min_match_size = _ceil_with_tolerance(size * threshold)

    def uses_pair_keys(set_size: Column) -> Column:
        return (set_size <= TWO_TOKEN_SIZE) & (
            _min_overlap(set_size, set_size, threshold) >= 2
        )

    smaller = _build_join_keys(
        rows,
        _min_overlap(size, size, threshold),
        uses_pair_keys(size),
        ~uses_pair_keys(size),
        "a",
    )
    larger = _build_join_keys(
        rows,
        min_match_size,
        min_match_size <= TWO_TOKEN_SIZE,
        ~(uses_pair_keys(size) & uses_pair_keys(min_match_size)),
        "b",
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    max_overlap = F.when(F.col("first") == _NO_TOKEN, 1).otherwise(2) + F.least(
        "rest_a", "rest_b"
    )
    return (
        tiled_join(smaller, larger, ["first", "second"], "id_a", "id_b")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("id_a") < F.col("id_b")))
        )
        .filter(max_overlap >= _min_overlap(size_a, size_b, threshold))
        .filter(
            _bitmap_hamming_distance()
            <= size_a + size_b - 2 * _min_overlap(size_a, size_b, threshold)
        )
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
    )


def _verified(
    candidates: DataFrame, rows: DataFrame, threshold: float, row_tokens: int
) -> DataFrame:
    larger = rows.select(
        F.col("id").alias("id_b"), "part", F.col("tokens").alias("tokens_b")
    )
    smaller = rows.select(
        F.col("id").alias("id_a"), "part", F.col("tokens").alias("tokens_a")
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    return (
        candidates.join(larger, "id_b")
        .withColumn(
            "part", F.when(size_a <= row_tokens, _WHOLE).otherwise(F.col("part"))
        )
        .join(smaller, ["id_a", "part"])
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(F.sum(F.size(F.array_intersect("tokens_a", "tokens_b"))).alias("shared"))
        .select(
            "id_a",
            "id_b",
            "shared",
            jaccard(F.col("shared"), size_a, size_b).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def similar_pairs(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    row_tokens: int = TOKENS_PER_ROW,
) -> DataFrame:
    """Return pairs ``id_a < id_b`` with their exact ``shared`` token count and a ``similarity`` of at least ``threshold``.

    ``members`` must be materialized, with distinct ``id`` and ``token`` rows. Identical sets are deduplicated
    for the search and expanded afterwards with a tiled join, so a large duplicate group costs only its output rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    row_tokens = max(row_tokens, int(TWO_TOKEN_SIZE / threshold) + 1)
    set_mapping = _copies(members, min_size)
    rows = _build_token_rows(members, set_mapping, row_tokens)

    duplicate_sets = set_mapping.filter(F.col("is_first") & (F.col("copies") > 1))
    self_pairs = duplicate_sets.select("set_id", "set_id", "size", F.lit(1.0)).toDF(
        "id_a", "id_b", "shared", "similarity"
    )
    set_pairs = materialize(
        _verified(
            _find_candidate_pairs(rows, threshold), rows, threshold, row_tokens
        ).unionByName(self_pairs)
    )

    def select_ids(side: str) -> DataFrame:
        return set_mapping.select(
            F.col("set_id").alias(f"id_{side}"), F.col("id").alias(side)
        )

    expanded = tiled_join(
        set_pairs.join(select_ids("a"), "id_a"), select_ids("b"), ["id_b"], "a", "b"
    )
    return expanded.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        "shared",
        "similarity",
    )

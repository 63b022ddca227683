"""Near-duplicate detection by Jaccard similarity of word shingles, with no false negatives.

1. Identical texts are deduplicated into a single node.
2. Each node's parity sketch is split into blocks for its size band. Similar sets share many
   blocks, so the rarest suffice as blocking keys; the most frequent, typically boilerplate, are pruned.
3. Candidate pairs are filtered by sketch Hamming distance, then verified on their shingle sets.

Clustering skips pairs that are already connected. Every node is first compared with one leader
per block, which resolves a large group of near duplicates in linear time. Edges never cross
groups, so they are then counted with a tiled all-pairs comparison within each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.columns import (
    explode_salts,
    hash_salt,
    salt_bucket_count,
    coalesce_zero,
)
from topicloom.llm.corpus import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    WORD_PATTERN,
    Corpus,
    choose_bucket_count,
    apply_per_bucket,
    materialise,
    total,
)
from topicloom.llm.fingerprints import Occurrences, find_duplicate_fingerprints
from topicloom.llm.kernels.hashing import mix64
from topicloom.llm.kernels.parity import (
    SKETCH_WORDS,
    ShingleSets,
    build_folded_sketches,
    hamming_margins,
    build_shingle_sets,
    compute_size_bands,
    build_sketch_blocks,
)
from topicloom.llm.kernels.ragged import list_array, parent_indices, run_offsets
from topicloom.llm.kernels.texts import split_batches_by_bytes
from topicloom.operators.graphs import connected_components
from topicloom.operators.layout import semi_join
from topicloom.sources.scratch import materialize

#: Approximate number of nodes per tile side when comparing the nodes of a block.
TILE = 1024

#: Candidates verified per node and tile in the first pass, after which most others are already connected.
CLOSEST_FIRST = 4

_ROWS_PER_BUCKET = 20_000
_SHINGLES_PER_SALT_BUCKET = 500_000
_SHINGLES_PER_BATCH = 2048


def group_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add or replace the ``n_shingles``, ``component_id`` and ``n_links`` columns on every row of ``docs``.

    Each document is a set of distinct n-grams of ``shingle`` words, with ASCII letters lowercased;
    shorter texts form a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    ``n_links`` is the number of other rows linked to a row, including exact copies and duplicate rows.

    Texts that are null or have no words have an empty set and no links. IDs may be null or
    non-unique; a component with only null IDs has a null ``component_id``. Duplicate rows get the
    same result. Shingles are compared by their 64-bit hashes.
    """
    corpus = Corpus(docs)
    return corpus.restore(
        _with_group_representative(
            corpus.rows,
            _build_duplicate_groups(corpus, shingle, threshold, count_links=True),
        ),
        n_shingles=coalesce_zero("size"),
        component_id=F.nullif(F.col("first.id"), F.lit(NULL_ID_SENTINEL)),
        n_links=coalesce_zero("links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) from each ``group_near_duplicates`` group.

    Ties on ID are broken by text hash. Among duplicate rows, an arbitrary one is kept.
    """
    corpus = Corpus(docs)
    representatives = _build_duplicate_groups(corpus, shingle, threshold).filter(
        F.col("own") == F.col("first")
    )
    marked = corpus.rows.dropDuplicates(KEY_COLUMNS).join(
        representatives.select("own.*", "size"), KEY_COLUMNS, "left"
    )
    return corpus.restore(marked.filter(F.col("size").isNotNull() | ~_has_words()))


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _with_group_representative(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.withColumn("digest", _digest()).join(groups, "digest", "left")
    return joined.withColumn("first", F.coalesce("first", F.struct(*KEY_COLUMNS)))


def _build_duplicate_groups(
    corpus: Corpus, shingle: int, threshold: float, count_links: bool = False
) -> DataFrame:
    """Return one row per distinct text, with its ``digest`` and shingle set ``size``.

    ``own`` is the smallest document key for the text, and ``first`` is the smallest in its group.
    With ``count_links``, also return ``links``, the link count for each row with that text.
    """
    if shingle < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie between 0.01 and 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    def add_set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield batch.append_column(
                "size", pa.array(build_shingle_sets(batch["text"], shingle).sizes())
            )

    def build() -> DataFrame:
        texts = corpus.rows.filter(_has_words()).groupBy(_digest().alias("digest"))
        texts = texts.agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("own"),
            F.first("text").alias("text"),
            F.count("*").alias("copies"),
        )
        sized_texts = texts.mapInArrow(
            add_set_sizes, f"{texts.schema.toDDL()}, size bigint"
        )
        nodes = materialize(
            sized_texts.withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_connected_components(nodes, shingle, exact_threshold)
        labelled_nodes = materialize(
            _with_component_labels(nodes.drop("text"), components)
        )
        representatives = materialize(
            labelled_nodes.groupBy("component").agg(F.min("own").alias("first"))
        )
        groups = labelled_nodes.join(representatives, "component")
        columns = ["digest", "size", "own", "first"]
        if not count_links:
            return groups.select(*columns)
        near_counts = materialize(
            _count_near_duplicates(nodes, labelled_nodes, shingle, exact_threshold)
        )
        link_count = coalesce_zero("near") + F.col("copies") - 1
        return groups.join(near_counts, "node", "left").select(
            *columns, link_count.alias("links")
        )

    return materialise(corpus.spark, build)


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_connected_components(
    nodes: DataFrame, shingle: int, threshold: Fraction
) -> DataFrame:
    postings = materialise(
        nodes.sparkSession, lambda: _select_rarest_blocks(nodes, shingle, threshold)
    )
    shingle_sets = materialize(
        _build_shingle_sets(
            semi_join(nodes.select("node", "text"), postings, "node"), shingle
        )
    )

    edges = materialize(
        _verified(
            postings.select("node", F.col("leader").alias("partner")),
            shingle_sets,
            threshold,
        )
    )
    components = connected_components(edges, "node", "partner")
    for limit in (CLOSEST_FIRST, None):
        candidates = materialize(
            _find_candidate_pairs(
                materialize(_with_component_labels(postings, components)),
                shingle_sets,
                threshold,
                limit,
            )
        )
        new_edges = materialize(_verified(candidates, shingle_sets, threshold))
        if not new_edges.isEmpty():
            existing_edges = components.select(
                "node", F.col("component").alias("partner")
            )
            components = connected_components(
                existing_edges.unionByName(new_edges), "node", "partner"
            )
        if candidates.filter("has_more").isEmpty():
            break
    return components


def _select_rarest_blocks(
    nodes: DataFrame, shingle: int, threshold: Fraction
) -> DataFrame:
    """Return the ``block`` keys each ``node`` must probe for candidates, with each block's ``leader``.

    This is prefix filtering: two similar sets share at least ``needed`` blocks, so their rarest
    shared block remains after each set drops its ``needed - 1`` most frequent blocks.
    """
    band_upper_bounds = compute_size_bands(threshold)

    def extract_blocks(batch: pa.RecordBatch) -> Occurrences:
        blocks = build_sketch_blocks(
            build_shingle_sets(batch["text"], shingle), threshold, band_upper_bounds
        )
        payload = [batch["node"].to_numpy()[blocks.owner], blocks.band, blocks.needed]
        return Occurrences(blocks.keys, mix64(blocks.keys), payload)

    estimated_blocks = (
        int(total(nodes, "size") * min(4 * (1 - threshold), 2)) + nodes.count()
    )
    payload_schema = {"node": "bigint", "band": "int", "needed": "int"}
    node_band_window = Window.partitionBy("node", "band")
    shared_blocks = materialize(
        find_duplicate_fingerprints(
            nodes.select("node", "text"),
            extract_blocks,
            payload_schema,
            estimated_blocks,
        )
        .select(F.col("fingerprint").alias("block"), *payload_schema)
        .withColumn("spare", F.count("*").over(node_band_window) - F.col("needed"))
        .filter(F.col("spare") >= 0)
    )
    # Use the node with the most shared blocks as leader, since it is the most central in its group.
    leader = F.max(F.struct("spare", "node"))["node"].alias("leader")
    block_counts = materialize(
        shared_blocks.groupBy("block")
        .agg(F.count("*").alias("nodes"), leader)
        .filter(F.col("nodes") > 1)
    )
    frequency_rank = F.row_number().over(
        node_band_window.orderBy(F.desc("nodes"), "block")
    )
    ranked = shared_blocks.join(block_counts, "block").withColumn(
        "commonness", frequency_rank
    )
    return ranked.filter(F.col("commonness") >= F.col("needed")).select(
        "block", "node", "leader"
    )


def _build_shingle_sets(nodes: DataFrame, shingle: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle)
            sketches = build_folded_sketches(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "size": shingle_sets.sizes(),
                    "sketch": list_array(
                        SKETCH_WORDS * np.arange(len(sketches) + 1), sketches.ravel()
                    ),
                    "shingles": list_array(
                        shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
                    ),
                }
            )

    return nodes.mapInArrow(
        sketch_batches,
        "node bigint, size bigint, sketch array<bigint>, shingles array<bigint>",
    )


def _verified(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the similar (``node``, ``partner``) pairs, filtering on sketches before joining the full sets."""

    def join_both_sides(rows: DataFrame, *columns: str) -> DataFrame:
        for join_key, alias in (("node", "ours"), ("partner", "theirs")):
            rows = rows.join(
                shingle_sets.select(
                    F.col("node").alias(join_key),
                    F.struct("size", *columns).alias(alias),
                ),
                join_key,
            )
        return rows

    def is_within_threshold(distance: Column) -> Column:
        distance_factor = threshold.denominator + threshold.numerator
        size_factor = threshold.denominator - threshold.numerator
        return distance * distance_factor <= combined_size * size_factor

    combined_size = F.col("ours.size") + F.col("theirs.size")
    canonical_pair = F.least("node", "partner").alias("node"), F.greatest(
        "node", "partner"
    ).alias("partner")
    distinct_pairs = materialize(
        pairs.filter(F.col("node") != F.col("partner"))
        .select(*canonical_pair)
        .distinct()
    )
    xor_bit_counts = F.zip_with(
        "ours.sketch", "theirs.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(
        xor_bit_counts, F.lit(0).cast("bigint"), lambda acc, bits: acc + bits
    )
    candidates = (
        join_both_sides(distinct_pairs, "sketch")
        .filter(is_within_threshold(hamming_distance))
        .select("node", "partner")
    )
    symmetric_diff_size = combined_size - 2 * F.size(
        F.array_intersect("ours.shingles", "theirs.shingles")
    )
    return (
        join_both_sides(candidates, "shingles")
        .filter(is_within_threshold(symmetric_diff_size))
        .select("node", "partner")
    )


def _find_candidate_pairs(
    postings: DataFrame, shingle_sets: DataFrame, threshold: Fraction, limit: int | None
) -> DataFrame:
    """Return pairs of nodes from different components that share a block and pass the sketch filter.

    Only nodes outside a block's largest component probe for candidates. Each returns its ``limit``
    nearest candidates per tile, and ``has_more`` indicates that the list was truncated.
    """
    component_stats = postings.groupBy("block", "component").agg(
        F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    block_stats = component_stats.groupBy("block").agg(
        F.max(F.struct("nodes", "component")).alias("main"),
        F.sum("nodes").alias("nodes"),
        F.bit_xor("members").alias("members"),
    )
    probe_count = F.col("nodes") - F.col("main.nodes")
    # Deduplicate blocks with identical members, since they yield the same pairs.
    mixed_blocks = materialize(
        block_stats.filter(probe_count > 0)
        .groupBy("members", "nodes", "main")
        .agg(F.min("block").alias("block"))
        .withColumns(
            {
                "rows": salt_bucket_count(probe_count, TILE),
                "columns": salt_bucket_count(F.col("nodes"), TILE),
            }
        )
    )
    members = postings.join(mixed_blocks, "block").join(
        shingle_sets.drop("shingles"), "node"
    )

    def assign_tiles(
        rows: DataFrame, is_probe: bool, row: Column, column: Column
    ) -> DataFrame:
        tile_columns = [
            row.alias("row"),
            column.alias("column"),
            F.lit(is_probe).alias("seeks"),
        ]
        return rows.select(
            "block", *tile_columns, "node", "component", "size", "sketch"
        )

    probe_nodes = members.filter(F.col("component") != F.col("main.component"))
    tiles = assign_tiles(
        probe_nodes,
        True,
        hash_salt("node", F.col("rows")),
        explode_salts(F.col("columns")),
    ).unionByName(
        assign_tiles(
            members,
            False,
            explode_salts(F.col("rows")),
            hash_salt("node", F.col("columns")),
        )
    )
    total_rows = total(
        mixed_blocks, F.col("nodes") * F.col("rows") + probe_count * F.col("columns")
    )
    num_buckets = choose_bucket_count(
        postings.sparkSession, total_rows, _ROWS_PER_BUCKET
    )
    return apply_per_bucket(
        tiles.withColumn(
            "bucket", hash_salt(F.struct("block", "row", "column"), num_buckets)
        ),
        num_buckets,
        lambda bucket: _compare_tiles(bucket, threshold, limit),
        "node bigint, partner bigint, has_more boolean",
    )


def _compare_tiles(
    bucket: pa.Table, threshold: Fraction, limit: int | None
) -> pa.Table:
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("block", "row", "column", "node")]
    )
    node, component, size, is_probe = (
        bucket[name].to_numpy() for name in ("node", "component", "size", "seeks")
    )
    sketch = (
        bucket["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SKETCH_WORDS)
    )
    candidates = [(node[:0], node[:0], is_probe[:0])]
    for start, end in pairwise(
        run_offsets(*(bucket[name].to_numpy() for name in ("block", "row", "column")))
    ):
        left = start + np.flatnonzero(is_probe[start:end])
        right = start + np.flatnonzero(~is_probe[start:end])
        if len(left) and len(right):
            margins = hamming_margins(
                sketch[left], size[left], sketch[right], size[right], threshold
            )
            margins[component[left, None] == component[right]] = -1
            match_counts = (margins >= 0).sum(axis=1)
            left = left[match_counts > 0]
            margins = margins[match_counts > 0]
            match_counts = match_counts[match_counts > 0]
            nearest = np.argsort(-margins, axis=1)[:, :limit]
            row, rank = np.nonzero(np.take_along_axis(margins, nearest, axis=1) >= 0)
            candidates.append(
                (
                    node[left[row]],
                    node[right[nearest[row, rank]]],
                    match_counts[row] > nearest.shape[1],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*candidates))),
        names=["node", "partner", "has_more"],
    )


def _count_near_duplicates(
    nodes: DataFrame, labelled_nodes: DataFrame, shingle: int, threshold: Fraction
) -> DataFrame:
    """Count the rows with similar but non-identical text for each grouped ``node``, without emitting a row per pair."""
    num_salts = F.greatest(
        salt_bucket_count(F.count("*"), TILE),
        salt_bucket_count(F.sum("size"), _SHINGLES_PER_SALT_BUCKET),
    )
    component_sizes = labelled_nodes.groupBy("component").agg(
        F.count("*").alias("nodes"), num_salts.alias("lanes")
    )
    groups = materialize(component_sizes.filter(F.col("nodes") > 1))
    members = materialize(
        labelled_nodes.join(groups, "component").select(
            "node", "component", "copies", "size", "lanes"
        )
    )
    texts = semi_join(nodes.select("node", "text"), members, "node").join(
        members, "node"
    )
    salted = texts.select(
        "*",
        hash_salt("node", F.col("lanes")).alias("own"),
        explode_salts(F.col("lanes")).alias("other"),
    )
    tiles = salted.withColumns(
        {"row": F.least("own", "other"), "column": F.greatest("own", "other")}
    )
    num_buckets = choose_bucket_count(
        nodes.sparkSession,
        total(members, F.col("size") * F.col("lanes")),
        2 * _SHINGLES_PER_SALT_BUCKET,
    )
    partial_counts = apply_per_bucket(
        tiles.withColumn(
            "bucket", hash_salt(F.struct("component", "row", "column"), num_buckets)
        ),
        num_buckets,
        lambda bucket: _count_in_tiles(bucket, shingle, threshold),
        "node bigint, near bigint",
    )
    return partial_counts.groupBy("node").agg(F.sum("near").alias("near"))


def _count_in_tiles(bucket: pa.Table, shingle: int, threshold: Fraction) -> pa.Table:
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("component", "row", "column", "own")]
    )
    component, row, column, salt = (
        bucket[name].to_numpy() for name in ("component", "row", "column", "own")
    )
    texts = bucket["text"].combine_chunks()
    copies = bucket["copies"].to_numpy()
    near_counts = np.zeros(len(bucket), np.int64)
    for start, end in pairwise(run_offsets(component, row, column).tolist()):
        tile = slice(start, end)
        shingle_sets = build_shingle_sets(texts[start:end], shingle)
        left = np.flatnonzero(salt[tile] == row[tile])
        right = np.flatnonzero(salt[tile] == column[tile])
        intersection_sizes = _count_shared_shingles(shingle_sets, left, right)
        union_sizes = (
            shingle_sets.sizes()[left, None]
            + shingle_sets.sizes()[right]
            - intersection_sizes
        )
        is_linked = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ) & (left[:, None] != right)
        near_counts[start + left] = is_linked @ copies[start + right]
        near_counts[start + right] = copies[start + left] @ is_linked
    return pa.table({"node": bucket["node"], "near": near_counts})


def _count_shared_shingles(
    shingle_sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left-by-right intersection sizes by multiplying incidence matrices. Not valid for self-pairs."""
    order = np.argsort(shingle_sets.hashes)
    doc_freqs = np.diff(run_offsets(shingle_sets.hashes[order]))
    set_ids = parent_indices(shingle_sets.sizes())[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    shingle_ids = parent_indices(doc_freqs[doc_freqs > 1])
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start, end in pairwise(run_offsets(shingle_ids // _SHINGLES_PER_BATCH)):
        column_indices = shingle_ids[start:end] - shingle_ids[start]
        incidence = np.zeros(
            (len(shingle_sets.sizes()), column_indices[-1] + 1), np.float32
        )
        incidence[set_ids[start:end], column_indices] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes

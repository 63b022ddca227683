"""Top-k maximum inner product search that avoids scoring every query-item pair.

Queries have ``query`` and ``features``; items have ``item`` and ``features``. All values are
non-negative, which gives cheap upper bounds on the scores in any set of items.

Work is split into tiles, each pairing one cell of items with one bucket of the queries routed to it.
Both are bounded in size, no vector is broadcast, and a tile returns only its top ``k`` items per query.
Upper bounds prune most cells for a query, and a tree prunes most items within the cells that it probes.
Sparse queries probe every cell and use an inverted index by axis instead of the tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from topicloom.functions import kernels, vectors
from topicloom.functions.columns import hash_salt, long_array, coalesce_empty_array
from topicloom.operators.layout import Lookup, partitions_for
from topicloom.operators.ranking import number_rows
from topicloom.sources.schemas import empty_dataframe
from topicloom.sources.scratch import materialize

MIN_QUERIES_PER_BUCKET = 256
FEW_PROBES_THRESHOLD = 1 << 18

_MATCHES_SCHEMA = "query string, matches array<struct<item: string, score: double>>"


@dataclass(frozen=True)
class SearchParams:
    """Parameters for finding the top ``k`` items that score at least ``floor``, with scores rounded to ``digits``.

    The search is exact when ``tolerance`` is zero. Otherwise, any missed item scores below ``1 + tolerance``
    times the score of the last match.
    """

    k: int
    tolerance: float = 0.0
    #: Rounding makes identical vectors tie despite position-dependent floating-point error in BLAS.
    digits: int = 12
    floor: float = float("-inf")
    cell_items: int = 1 << 17
    lane_queries: int = 1 << 15
    #: Vectors are lists of ``axis`` (ascending) and ``weight`` (positive). A match must share an axis with its query.
    is_sparse: bool = False


def _with_exclusion_lists(
    queries: DataFrame, items: DataFrame, barred: DataFrame | None, num_probes: int
) -> DataFrame:
    """Add a ``barred`` column listing each query's excluded items in its cell. The cell size bounds the list.

    A few queries can each exclude many items, so with few probes, lists are built only for the probed cells.
    """
    if barred is None:
        return queries.withColumn("barred", F.array().cast("array<string>"))
    exclusions = barred.join(Lookup.of(items.select("item", "cell")).side, "item")
    if num_probes <= FEW_PROBES_THRESHOLD:
        exclusions = exclusions.join(
            Lookup.of(queries.select("query", "cell")).side,
            ["query", "cell"],
            "left_semi",
        )
    exclusion_lists = exclusions.groupBy("query", "cell").agg(
        F.collect_list("item").alias("barred")
    )
    return queries.join(exclusion_lists, ["query", "cell"], "left").withColumn(
        "barred", coalesce_empty_array("barred")
    )


def _score_tiles(
    queries: DataFrame, items: DataFrame, search: SearchParams, barred: DataFrame | None
) -> DataFrame:
    """Return each query's top ``k`` items in every ``cell`` it was routed to. Each tile runs as one task."""
    probes_by_cell = dict(queries.groupBy("cell").count().collect())
    if not probes_by_cell:
        return empty_dataframe(queries.sparkSession, _MATCHES_SCHEMA)
    num_probes = sum(probes_by_cell.values())
    num_tasks = partitions_for(queries.sparkSession, num_probes, search.lane_queries)
    bucket_size = max(math.ceil(num_probes / num_tasks), MIN_QUERIES_PER_BUCKET)
    bucket_counts = [
        math.ceil(probes_by_cell.get(cell, 0) / bucket_size)
        for cell in range(max(probes_by_cell) + 1)
    ]
    first_tile, num_buckets = (
        F.get(long_array(values), "cell")
        for values in (accumulate(bucket_counts, initial=0), bucket_counts)
    )

    query_tiles = _with_exclusion_lists(queries, items, barred, num_probes).withColumn(
        "tile", (first_tile + hash_salt("query", num_buckets)).cast("int")
    )
    item_tiles = items.filter(num_buckets > 0).select(
        "item",
        F.col("features").alias("item_features"),
        F.explode(
            F.sequence(first_tile, first_tile + num_buckets - 1).cast("array<int>")
        ).alias("tile"),
    )
    left, right = (
        df.repartitionById(sum(bucket_counts), "tile").groupBy("tile")
        for df in (query_tiles, item_tiles)
    )
    kernel_args = search.k, search.tolerance, search.digits, search.is_sparse
    return left.cogroup(right).applyInArrow(
        lambda bucket, cell: kernels.find_top_k_items(bucket, cell, *kernel_args),
        _MATCHES_SCHEMA,
    )


def _assign_cells(items: DataFrame, cell_items: int) -> DataFrame:
    """Assign the items with the largest norms to the first ``cell``, and group the rest by dominant factor.

    High-norm vectors dominate most top-k lists. Isolating them tightens the upper bounds of all other cells.
    """
    item_stats = items.select(
        "item",
        "features",
        vectors.top_factor_indices("features", 1)[0].alias("factor"),
        F.array_max("features").alias("amount"),
        vectors.norm("features").cast("float").alias("length"),
    )
    factor_order = ["factor", F.desc("amount"), "item"]
    ranked_by_norm = number_rows(
        item_stats, [F.desc("length"), *factor_order], "longer"
    )
    numbered = number_rows(
        ranked_by_norm, [F.col("longer") >= cell_items, *factor_order], "place"
    )
    return numbered.select(
        "item",
        "features",
        F.floor(F.col("place") / cell_items).cast("int").alias("cell"),
    )


def _build_router(
    cells: DataFrame, search: SearchParams
) -> Callable[[DataFrame, bool], DataFrame]:
    """Build a function that routes queries to cells. It holds only each cell's element-wise maximum and centroid."""
    cell_stats = cells.groupBy("cell").agg(
        vectors.vector_max("features"), vectors.vector_sum("features"), F.count("*")
    )
    _, maxima, sums, sizes = map(np.array, zip(*sorted(cell_stats.collect())))
    summary = (maxima, sums / sizes[:, None])
    precision = (search.tolerance, search.digits)

    def route(queries: DataFrame, home: bool) -> DataFrame:
        schema = StructType([*queries.schema, StructField("cell", IntegerType())])
        routed = queries.mapInArrow(
            lambda batches: kernels.route_queries(batches, summary, home, *precision),
            schema,
        )
        return materialize(routed)

    return route


def _route_to_all_cells(cells: int, queries: DataFrame, home: bool) -> DataFrame:
    return queries.withColumn(
        "cell", F.lit(0) if home else F.explode(F.sequence(F.lit(1), F.lit(cells - 1)))
    )


def _merge_matches(
    primary_matches: DataFrame, secondary_matches: DataFrame, k: int
) -> DataFrame:
    """Merge the match lists into each query's top ``k``. Only queries with secondary matches are regrouped."""
    secondary_matches = materialize(secondary_matches.filter(F.size("matches") > 0))
    queries_to_merge = Lookup.of(secondary_matches.select("query").distinct()).side
    match_lists = primary_matches.join(
        queries_to_merge, "query", "left_semi"
    ).unionByName(secondary_matches)
    candidates = match_lists.groupBy("query").agg(
        F.flatten(F.collect_list("matches")).alias("matches")
    )
    merged = candidates.mapInArrow(
        lambda batches: kernels.keep_top_k_matches(batches, k), _MATCHES_SCHEMA
    )
    return primary_matches.join(queries_to_merge, "query", "left_anti").unionByName(
        merged
    )


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    search: SearchParams,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Return each ``query`` with its top ``matches`` (``item``, ``score``), breaking ties by ascending item.

    The query-item pairs in ``barred`` are excluded before the top-k cutoff. When items span several cells,
    a query probes its most promising (primary) cell first. Its k-th score there is a lower bound, and it then
    probes only the cells whose upper bound reaches that score. Both inputs should be materialized.
    """
    item_count = items.count()
    if not item_count:
        return empty_dataframe(queries.sparkSession, _MATCHES_SCHEMA)
    initial_queries = queries.select(
        "query", "features", F.lit(search.floor).alias("floor")
    )
    if item_count <= search.cell_items:
        return _score_tiles(
            *[df.withColumn("cell", F.lit(0)) for df in (initial_queries, items)],
            search,
            barred,
        )

    if search.is_sparse:
        num_cells = math.ceil(item_count / search.cell_items)
        cells = number_rows(items, ["item"], "cell").withColumn(
            "cell", (F.col("cell") % num_cells).cast("int")
        )
        route = partial(_route_to_all_cells, num_cells)
    else:
        cells = _assign_cells(items, search.cell_items)
        route = _build_router(cells, search)
    primary_matches = materialize(
        _score_tiles(route(initial_queries, home=True), cells, search, barred)
    )
    lower_bounds = primary_matches.select(
        "query", F.get("matches.score", search.k - 1).alias("floor")
    )
    bounded_queries = (
        queries.join(lower_bounds, "query")
        .select("query", "features", "floor")
        .fillna({"floor": search.floor})
    )
    secondary_probes = route(bounded_queries, home=False)
    if barred is not None:
        barred = barred.join(
            secondary_probes.select("query").distinct(), "query", "left_semi"
        )
    return _merge_matches(
        primary_matches, _score_tiles(secondary_probes, cells, search, barred), search.k
    )


def explode_with_rank(lists: DataFrame) -> DataFrame:
    """Explode (id, array) rows into one row per entry with the id, the 1-based rank and the entry's fields."""
    id_col, array_col = lists.columns
    exploded = lists.select(id_col, F.posexplode(array_col).alias("index", "entry"))
    return exploded.select(id_col, F.col("index") + 1, "entry.*")

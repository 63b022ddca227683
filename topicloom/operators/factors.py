"""Implicit-feedback matrix factorization: input preparation, training, updates and recommendations."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.config import AlsSettings
from topicloom.functions import vectors
from topicloom.functions.columns import stable_uniform
from topicloom.operators import nearest
from topicloom.operators.layout import Lookup, semi_join
from topicloom.operators.least_squares import VECTOR_SCHEMA, AlsSides, run_als
from topicloom.operators.ranking import number_rows
from topicloom.operators.viewing import active_users, drop_null_titles
from topicloom.sources.schemas import empty_dataframe
from topicloom.sources.scratch import materialize

_INDEX_LIMIT = 2**31


@dataclass(frozen=True)
class Interactions:
    """Active users' distinct user-title pairs, plus user and title tables with a dense index and ``interactions``."""

    pairs: DataFrame
    users: DataFrame
    titles: DataFrame

    @classmethod
    def of(cls, distinct_entries: DataFrame, settings: AlsSettings) -> Interactions:
        """Assign dense indexes to the ids in byte order. Unlike hashes, these indexes cannot collide."""
        users = _add_dense_index(
            active_users(distinct_entries, settings.min_titles), "user"
        )
        user_indexes = Lookup.of(users.select("user_id", "user_index")).side
        pairs = materialize(
            drop_null_titles(distinct_entries)
            .join(user_indexes, "user_id")
            .select("user_id", "title_id", "user_index")
        )
        return cls(
            pairs,
            users,
            _add_dense_index(
                pairs.groupBy("title_id").agg(F.count("*").alias("interactions")),
                "title",
            ),
        )

    @property
    def indexed(self) -> DataFrame:
        return self.pairs.join(self.titles, "title_id").select(
            "user_id",
            "title_id",
            "user_index",
            "title_index",
            F.lit(1).alias("interaction"),
        )


def filter_active_user_pairs(
    distinct_entries: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Return materialized user-title pairs for users with enough distinct entries."""
    active = active_users(distinct_entries, settings.min_titles)
    return materialize(
        semi_join(drop_null_titles(distinct_entries), active, "user_id").select(
            "user_id", "title_id"
        )
    )


def _add_dense_index(ids: DataFrame, entity: str) -> DataFrame:
    index = F.col(f"{entity}_index")
    checked_index = F.when(index < _INDEX_LIMIT, index).otherwise(
        F.raise_error(f"too many {entity}s for 32-bit indexes")
    )
    return number_rows(ids, [f"{entity}_id"], f"{entity}_index").withColumn(
        f"{entity}_index", checked_index.cast("int")
    )


@dataclass(frozen=True)
class FactorModel:
    """Materialized user and title vectors, each as ``id, interactions, features`` keyed by the original id."""

    users: DataFrame
    titles: DataFrame

    def for_users(self, df: DataFrame) -> FactorModel:
        """Return the model restricted to users whose ``user_id`` is in ``df``."""
        user_ids = df.select(F.col("user_id").alias("id")).distinct()
        return FactorModel(
            materialize(self.users.join(user_ids, "id", "left_semi")), self.titles
        )


def train(
    pairs: DataFrame, settings: AlsSettings, warm_start_titles: DataFrame | None = None
) -> FactorModel:
    """Fit non-negative vectors to materialized, distinct user-title pairs by alternating least squares.

    Title vectors are initialized from ``warm_start_titles`` or else from a hash of the id and seed, and each
    step has a unique solution. The model therefore depends only on the inputs and settings, not on
    the cluster. Users are solved last, so their vectors match the output of ``fold_in``.
    """
    return _fit_model(AlsSides.of(pairs), settings, warm_start_titles)


def train_grid(
    pairs: DataFrame, grid: Iterable[AlsSettings]
) -> dict[AlsSettings, FactorModel]:
    """Fit a model as ``train`` does for each entry in ``grid``, building the block layout only once."""
    sides = AlsSides.of(pairs)
    return {settings: _fit_model(sides, settings) for settings in grid}


def _fit_model(
    sides: AlsSides, settings: AlsSettings, warm_start_titles: DataFrame | None = None
) -> FactorModel:
    ids = sides.title_ids
    previous_vectors = (
        empty_dataframe(ids.sparkSession, VECTOR_SCHEMA)
        if warm_start_titles is None
        else warm_start_titles
    )
    reused_vectors = previous_vectors.select("id", "features").join(
        ids, "id", "left_semi"
    )
    initial_vectors = reused_vectors.unionByName(
        _random_vectors(ids.join(previous_vectors, "id", "left_anti"), settings)
    )
    return FactorModel(*run_als(sides, materialize(initial_vectors), settings))


def _random_vectors(ids: DataFrame, settings: AlsSettings) -> DataFrame:
    """Generate initial ``features`` of roughly unit norm for each ``id``, deterministic for a given seed."""
    scale = math.sqrt(3 / settings.factors)
    samples = F.transform(
        F.sequence(F.lit(1), F.lit(settings.factors)),
        lambda dim: stable_uniform(settings.seed, "id", dim) * scale,
    )
    return ids.select("id", samples.cast("array<float>").alias("features"))


def fold_in(pairs: DataFrame, titles: DataFrame, settings: AlsSettings) -> DataFrame:
    """Compute vectors for the users in the materialized ``pairs``, holding the title vectors fixed.

    Titles without a vector are dropped, as are users who watched only such titles.
    """
    sides = AlsSides.of(
        materialize(
            semi_join(pairs, titles.select(F.col("id").alias("title_id")), "title_id")
        )
    )
    return sides.users.solve(
        sides.titles.holding(titles, settings.factors), settings
    ).vectors


def fold_in_new_users(
    model: FactorModel, pairs: DataFrame, settings: AlsSettings
) -> FactorModel:
    """Return a model for the users in ``pairs`` who are missing from ``model`` but watched enough of its titles."""
    new_user_pairs = pairs.join(
        model.users, F.col("user_id") == F.col("id"), "left_anti"
    )
    known_title_pairs = materialize(
        new_user_pairs.join(model.titles, F.col("title_id") == F.col("id"), "left_semi")
    )
    return FactorModel(
        fold_in(
            filter_active_user_pairs(known_title_pairs, settings),
            model.titles,
            settings,
        ),
        model.titles,
    )


def _search_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    barred: DataFrame | None,
    tolerance: float = 0.0,
) -> DataFrame:
    sides = (
        df.select(F.col("id").alias(role), "features")
        for role, df in (("query", queries), ("item", items))
    )
    barred = None if barred is None else barred.toDF("query", "item")
    return nearest.find_top_matches(*sides, nearest.SearchParams(k, tolerance), barred)


def recommend(
    model: FactorModel, watched: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Return each ``user_id`` with its top ``titles`` (``title_id``, ``score``), by descending score.

    If ``settings.exclude_watched`` is set, the ``watched`` user-title pairs are excluded before top-k selection.
    """
    excluded_pairs = (
        watched.select("user_id", "title_id") if settings.exclude_watched else None
    )
    matches = _search_top_k(
        model.users,
        model.titles,
        settings.titles_per_user,
        excluded_pairs,
        settings.search_tolerance,
    )
    titles = F.col("matches").cast("array<struct<title_id: string, score: double>>")
    return matches.select(F.col("query").alias("user_id"), titles.alias("titles"))


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode recommendation lists into one row per user and title."""
    return nearest.explode_with_rank(recommendations).toDF(
        "user_id", "title_rank", "title_id", "score"
    )


def explode_with_descriptions(
    recommendations: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Explode recommendation lists and left join ``descriptions`` on ``title_id``.

    Recommendations concentrate on few titles. If the catalog is too large to broadcast, the recommended
    subset may still fit, which avoids shuffling and sorting the exploded rows.
    """
    lookup = Lookup.of(descriptions)
    if not lookup.is_small:
        recommendations = materialize(recommendations)
        lookup = Lookup.of(
            semi_join(lookup.rows, explode_recommendations(recommendations), "title_id")
        )
    exploded = explode_recommendations(recommendations)
    return exploded.join(lookup.side, "title_id", "left").select(
        *exploded.columns, *descriptions.drop("title_id").columns
    )


def similar_titles(model: FactorModel, k: int) -> DataFrame:
    """Return each title's ``k`` nearest neighbours by cosine similarity, excluding the title itself."""
    with_norms = model.titles.withColumn("length", vectors.norm("features"))
    unit_vectors = materialize(
        with_norms.select(
            "id",
            vectors.normalise_vector("features", F.col("length")).alias("features"),
        )
    )
    matches = _search_top_k(
        unit_vectors,
        unit_vectors,
        k,
        barred=unit_vectors.select("id", F.col("id").alias("itself")),
    )
    neighbors = nearest.explode_with_rank(matches).toDF(
        "title_id", "neighbor_rank", "neighbor_id", "similarity"
    )
    return neighbors.withColumn("similarity", F.least("similarity", F.lit(1.0)))


def find_lookalike_users(
    model: FactorModel, title_tags: DataFrame, audiences: DataFrame, k: int
) -> DataFrame:
    """For each ``tag``, return the ``k`` users outside its audience with the highest mean score for its titles."""
    feature_sum = vectors.vector_sum("features").alias("total")
    title_count = F.count("*").alias("titles")
    tag_centroids = materialize(
        title_tags.join(model.titles, F.col("title_id") == F.col("id"))
        .groupBy("tag")
        .agg(feature_sum, title_count)
        .select(
            F.col("tag").alias("id"),
            F.transform("total", lambda x: x / F.col("titles")).alias("features"),
        )
    )
    matches = _search_top_k(
        tag_centroids, model.users, k, barred=audiences.select("tag", "user_id")
    )
    return nearest.explode_with_rank(matches).toDF(
        "tag", "user_rank", "user_id", "score"
    )

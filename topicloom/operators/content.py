"""Content-based recommendations from tags alone, which also cover cold-start titles with no views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators import nearest
from topicloom.operators.layout import Lookup
from topicloom.operators.ranking import number_rows
from topicloom.sources.scratch import materialize

SIMILARITY_DIGITS = 6
#: Number of titles searched per task. Higher than for factor vectors because tag vectors are sparse.
CELL_TITLES = 1 << 19


def recommend_by_content(
    user_tags: DataFrame, title_tags: DataFrame, watched: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unwatched titles by rounded cosine similarity.

    Only similarities above zero are kept, and ties are broken by ascending title id.
    ``user_tags`` has ``user_id`` and ``title_tags`` has ``title_id``, each with a ``topic`` and its
    ``weight``. A topic's weights have the same sign on both sides, so only their magnitudes matter.
    """
    topic_index = Lookup.of(
        number_rows(
            title_tags.filter(F.col("weight") != 0).select("topic").distinct(),
            ["topic"],
            "axis",
        )
    )

    def build_unit_vectors(tags: DataFrame, id_col: str, id_alias: str) -> DataFrame:
        entry = F.struct(
            F.col("axis").cast("int").alias("axis"), F.abs("weight").alias("weight")
        )
        weights = F.sort_array(
            F.collect_list(F.when(F.col("weight") != 0, entry))
        ).alias("weights")
        norm = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
        vectors = (
            tags.join(topic_index.side, "topic")
            .groupBy(F.col(id_col).alias(id_alias))
            .agg(weights, norm)
        )
        normalized = F.transform(
            "weights", lambda x: x.withField("weight", x["weight"] / F.col("length"))
        )
        return materialize(vectors.select(id_alias, normalized.alias("features")))

    min_similarity = 0.5 / 10**SIMILARITY_DIGITS
    params = nearest.SearchParams(
        k,
        digits=SIMILARITY_DIGITS,
        floor=min_similarity,
        cell_items=CELL_TITLES,
        is_sparse=True,
    )
    unit_vectors = build_unit_vectors(
        user_tags, "user_id", "query"
    ), build_unit_vectors(title_tags, "title_id", "item")
    matches = nearest.find_top_matches(
        *unit_vectors,
        params,
        watched.select("user_id", "title_id").toDF("query", "item"),
    )
    return nearest.explode_with_rank(matches).toDF(
        "user_id", "title_rank", "title_id", "similarity"
    )

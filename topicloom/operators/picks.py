"""Select each model's top topics (picks) per viewer and format them for publishing.

Picks have the columns ``user_id, topic, kind, name, rank, tag_score``. ``rank`` is 1-based within
each viewer and kind. Ranking uses unrounded scores and breaks ties by ascending name.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.config import PERSON, SCORE_DECIMALS, TAG, TIE_DECIMALS, VERSION, Rules
from topicloom.functions import topic_sums
from topicloom.functions.columns import is_person, is_tag, value_by_kind
from topicloom.operators import profiles
from topicloom.operators.index import TopicIndex
from topicloom.operators.layout import Lookup
from topicloom.operators.ranking import rank_within, top_k
from topicloom.operators.topics import select_metadata
from topicloom.sources.schemas import PUBLISHED_TOPICS

VIEWER_KIND_KEY = ("user_id", "kind")
PICK_KEY = ("user_id", "kind", "name")

# Section IDs for the three rankings used by the TF-IDF models.
RECENT_TAGS, TAGS, PEOPLE = range(3)

_PICK_COLUMNS = ("user_id", "topic", "kind", "name")
_VIEWER_SECTION_KEY = ("user_id", "section")


def round_score(score: str | Column) -> Column:
    return F.round(score, SCORE_DECIMALS)


def in_section(section: int) -> Column:
    return F.col("section") == section


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("name")]


def select_top_tags(tag_profile: DataFrame, count: int) -> DataFrame:
    """Return each viewer's top tags as ``user_id, tag_rank, tag, tf, tag_score``."""
    top_tags = top_k(
        tag_profile, ["user_id"], _ranking_order(), count, "tag_rank"
    ).withColumnRenamed("name", "tag")
    return top_tags.select(
        "user_id", "tag_rank", "tag", "tf", round_score("score").alias("tag_score")
    )


def leaders(profile: DataFrame, rules: Rules) -> DataFrame:
    """Return the top topics per viewer and ``section``, with ``score`` and ``rank``.

    Both TF-IDF models pick from this small result, so the scored profile is sorted only once.
    """
    tag_sections = F.when(F.col("recent_tf") > 0, F.lit([RECENT_TAGS, TAGS])).otherwise(
        F.lit([TAGS])
    )
    sections = value_by_kind(tag_sections, F.lit([PEOPLE]))
    score = F.when(in_section(RECENT_TAGS), F.col("recent_score")).otherwise(
        F.col("score")
    )
    candidates = profile.withColumn("section", F.explode(sections)).withColumn(
        "score", score
    )

    section_limit = F.get(
        F.lit([rules.recent_tags, rules.ranked_tags, rules.people]), "section"
    )
    kind = F.when(in_section(PEOPLE), PERSON).otherwise(TAG)
    return (
        top_k(
            candidates,
            _VIEWER_SECTION_KEY,
            _ranking_order(),
            max(rules.ranked_tags, rules.people),
            "rank",
        )
        .filter(F.col("rank") <= section_limit)
        .select(
            "user_id",
            "section",
            "topic",
            kind.alias("kind"),
            "name",
            "rank",
            "score",
            "tf",
            "titles",
        )
    )


def top_topics_from_viewing(
    user_titles: DataFrame,
    index: TopicIndex,
    tag_weights: DataFrame,
    rules: Rules,
    size: int,
) -> DataFrame:
    """Compute ``leaders`` for eligible viewers without building their full profiles.

    If the topic names and weights are small enough to broadcast, each viewer is aggregated and ranked in one task.
    """
    weight_lookup = Lookup.of(
        profiles.with_idf(index.names.select("topic"), index, tag_weights)
    )
    if not weight_lookup.is_small:
        return leaders(
            profiles.build_candidate_profile(
                user_titles, index, tag_weights, rules, size
            ),
            rules,
        )

    def rank_full_profiles(rows: DataFrame) -> DataFrame:
        return leaders(profiles.build_scored_profile(rows, index, tag_weights), rules)

    pairs = user_titles.select("user_id", "title_id", "is_recent")
    regular_pairs, skewed_pairs = profiles.join_topics_by_viewer(
        pairs, index, size, rules.min_titles
    )
    topics = weight_lookup.rows.withColumn("is_tag", is_tag()).toArrow().sort_by("name")
    rank_batch = partial(
        topic_sums.leaders,
        topics=topics,
        places=(rules.recent_tags, rules.ranked_tags, rules.people),
    )
    ranked = profiles.map_viewer_batches(
        regular_pairs, rank_batch, rank_full_profiles(regular_pairs).schema
    )
    return (
        ranked
        if skewed_pairs is None
        else ranked.unionByName(rank_full_profiles(skewed_pairs))
    )


def tfidf_picks(leading: DataFrame, rules: Rules) -> DataFrame:
    """Select the top tags by TF-IDF and the most frequent people (scored 1), with their ``tf`` and ``titles``."""
    picked = leading.filter(~in_section(RECENT_TAGS)).filter(
        is_person() | (F.col("rank") <= rules.tags)
    )
    return picked.select(
        *_PICK_COLUMNS,
        "rank",
        value_by_kind(round_score("score"), 1.0).alias("tag_score"),
        "tf",
        "titles",
    )


def recency_picks(leading: DataFrame, rules: Rules) -> DataFrame:
    """Select the top recent tags, then the top remaining tags, and the most frequent people (scored by tf).

    An underfilled section is not padded from another. Viewers with no recent tag get no picks
    unless ``rules.keep_idle_viewers`` is set.
    """
    recent_topics = F.collect_list(
        F.when(in_section(RECENT_TAGS), F.col("topic"))
    ).over(Window.partitionBy("user_id"))
    picked = (
        leading.withColumn("recent", recent_topics)
        .filter((F.size("recent") > 0) | F.lit(rules.keep_idle_viewers))
        .filter(~(in_section(TAGS) & F.array_contains("recent", F.col("topic"))))
        .withColumn("rank", rank_within(_VIEWER_SECTION_KEY, _ranking_order()))
        .filter(~in_section(TAGS) | (F.col("rank") <= rules.further_tags))
    )
    rank = F.col("rank") + F.when(in_section(TAGS), F.size("recent")).otherwise(0)
    return picked.select(
        *_PICK_COLUMNS, rank.alias("rank"), round_score("score").alias("tag_score")
    )


def _best_distinct_sums(sums: DataFrame, rules: Rules) -> DataFrame:
    quantized_score = F.rint(F.col("score") * 10**TIE_DECIMALS)
    return (
        sums.withColumn(
            "rank",
            F.dense_rank().over(
                Window.partitionBy(*VIEWER_KIND_KEY).orderBy(quantized_score.desc())
            ),
        )
        .filter(F.col("rank") <= max(rules.tags, rules.people))
        .filter(F.col("rank") <= value_by_kind(rules.tags, rules.people))
        .withColumn("place", rank_within([*VIEWER_KIND_KEY, "rank"], ["name"]))
        .filter(F.col("place") == 1)
        .select(
            *_PICK_COLUMNS, "rank", round_score("score").alias("tag_score"), "score"
        )
    )


def roll_up_title_scores(
    title_scores: DataFrame, index: TopicIndex, rules: Rules, size: int
) -> DataFrame:
    """Aggregate any model's ``score`` per user and title into picks, keeping the unrounded sum in ``score``.

    A title's score counts once for each of its tags and people. Topics that always co-occur have
    equal sums and would fill a viewer's picks with a single interest, so topics are deduplicated by
    sum, keeping the name that sorts first. ``size`` is the approximate number of scores.
    """
    tags = index.names.filter(is_tag()).select("topic").toArrow()
    limits = (rules.tags, rules.people)
    select_candidates = partial(
        topic_sums.leading_scores, tags=tags, places=limits, decimals=TIE_DECIMALS
    )
    scores = title_scores.select("user_id", "title_id", F.col("score").cast("double"))
    sums = profiles.aggregate_topics(
        scores, index, {"score": F.sum("score")}, size, leading=select_candidates
    )
    return _best_distinct_sums(index.named(sums), rules)


def roll_up_lists(
    lists: DataFrame, index: TopicIndex, rules: Rules, size: int
) -> DataFrame:
    """Like ``roll_up_title_scores``, but for one row per user with a short list of scored ``titles``."""
    sums = profiles.aggregate_topics_from_lists(
        lists, index, {TAG: rules.tags, PERSON: rules.people}, size
    )
    return _best_distinct_sums(index.named(sums), rules)


def popular_topics(
    recent_pairs: DataFrame, index: TopicIndex, rules: Rules, size: int
) -> DataFrame:
    """Return the top tags and people, scored by distinct viewer count. The result has no ``user_id``."""
    reach = profiles.reach(recent_pairs, index, size).withColumn(
        "score", F.col("viewers").cast("double")
    )
    return (
        top_k(reach, ["kind"], _ranking_order(), max(rules.tags, rules.people), "rank")
        .filter(F.col("rank") <= value_by_kind(rules.tags, rules.people))
        .select("topic", "kind", "name", "rank", F.col("score").alias("tag_score"))
    )


def cross_join_small(rows: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``small_df``, a top-k result attached as one array through a scalar subquery."""
    return rows.select(
        "*", F.inline(small_df.select(F.collect_list(F.struct("*"))).scalar())
    )


def publish(picks: DataFrame, topics: DataFrame, model: str, rules: Rules) -> DataFrame:
    """Left join topic metadata by name, returning one row per pick and matching topic in the published schema."""
    join_condition = F.col("name") == F.col("tag_name")
    if rules.match_topic_type:
        topic_type = F.col("type")
        join_condition &= value_by_kind(
            topic_type == rules.tag_type, topic_type.isin(*rules.person_types)
        )
    labels = {
        "tag_name": F.col("name"),
        "model": F.lit(model),
        "version": F.lit(VERSION),
    }
    return (
        picks.join(select_metadata(topics), join_condition, "left")
        .withColumns(labels)
        .select(*PUBLISHED_TOPICS.names)
    )


def collect_pick_lists(picks: DataFrame) -> DataFrame:
    """Collect one ordered list of ``picks`` per viewer: tags by rank, then people by rank."""
    pick = F.struct(F.col("name").alias("tag_name"), "tag_score")
    sortable_pick = F.struct(is_person().alias("is_person"), "rank", pick.alias("pick"))
    return picks.groupBy("user_id").agg(
        F.sort_array(F.collect_list(sortable_pick))["pick"].alias("picks")
    )


def pivot_ranks(picks: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per viewer and picked topic, with each input's rank in a column named after its key.

    The union is repartitioned by viewer, so downstream per-viewer steps need no shuffle.
    """
    rank_dfs = [
        df.select(*PICK_KEY, F.col("rank").alias(column))
        for column, df in picks.items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rank_dfs
    )
    return (
        combined.repartition("user_id")
        .groupBy(*PICK_KEY)
        .agg(*[F.max(column).alias(column) for column in picks])
    )

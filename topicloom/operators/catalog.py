"""Extracts each title's tags and people from nested catalog rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.config import KINDS, Rules
from topicloom.functions.columns import (
    is_person,
    is_tag,
    coalesce_empty_array,
    collect_sorted_set,
)
from topicloom.operators import topics as topic_ops
from topicloom.operators.viewing import drop_null_titles


def relevant_tags(catalog: DataFrame, rules: Rules) -> DataFrame:
    """Explode catalog entries into one ``tag`` row each, keeping those with a relevant grade."""
    exploded = catalog.select("*", F.inline("entries")).drop("entries")
    return exploded.filter(F.col("relevance").isin(*rules.relevant_grades)).drop(
        "relevance"
    )


def leading_people(rules: Rules) -> Column:
    """Return the distinct leading actors and directors; null if either list is null, unless ``null_credits_as_empty``."""
    credits = [
        coalesce_empty_array(name) if rules.null_credits_as_empty else F.col(name)
        for name in ("actors", "directors")
    ]
    return F.array_union(
        *[F.slice(names, 1, rules.leading_credits) for names in credits]
    )


def flatten(catalog: DataFrame, rules: Rules) -> DataFrame:
    """Return one pairing per catalog row, relevant tag entry and leading person, without deduplicating."""
    with_people = catalog.select(
        "title_id", "title", "entries", leading_people(rules).alias("people")
    )
    return relevant_tags(with_people, rules).select(
        "title_id", "title", "tag", F.explode("people").alias("person")
    )


def filter_publishable(
    pairings: DataFrame, topics: DataFrame, rules: Rules
) -> DataFrame:
    """Keep pairings that have a publishable tag, a known person and a non-null title id."""
    return (
        drop_null_titles(pairings)
        .join(topic_ops.tag_names(topics, rules), "tag", "left_semi")
        .join(topic_ops.person_names(topics, rules), "person", "left_semi")
        .select(*pairings.columns)
    )


def explode_topics(pairings: DataFrame) -> DataFrame:
    """Unpivot each pairing into a tag row and a person row, with ``title_id``, ``kind`` and ``name``."""
    topics = [
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in KINDS
    ]
    return pairings.select("title_id", F.inline(F.array(*topics)))


def title_sets(pairings: DataFrame) -> DataFrame:
    """Return one row per usable title, with its lexicographically first name and its sorted tags and people."""
    return pairings.groupBy("title_id").agg(
        F.min("title").alias("title"),
        collect_sorted_set("tag").alias("tags"),
        collect_sorted_set("person").alias("people"),
    )


def collect_title_names(pairings: DataFrame) -> DataFrame:
    """Return one row per usable title, with the sorted distinct ``names`` from its catalog rows."""
    return (
        pairings.select("title_id", "title")
        .distinct()
        .groupBy("title_id")
        .agg(collect_sorted_set("title").alias("names"))
    )


def diff_title_topics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of publishable pairings and return the added and removed topics per changed title."""
    combined = (
        explode_topics(old)
        .withColumn("is_new", F.lit(False))
        .unionByName(explode_topics(new).withColumn("is_new", F.lit(True)))
    )
    presence = combined.groupBy("title_id", "kind", "name").agg(
        F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old")
    )
    added = ~F.col("in_old")
    removed = ~F.col("in_new")
    change = F.when(F.bool_and(added), "added").when(F.bool_and(removed), "removed")
    return (
        presence.groupBy("title_id")
        .agg(
            change.when(F.bool_or(added | removed), "changed").alias("change"),
            collect_sorted_set(F.when(is_tag() & added, F.col("name"))).alias(
                "tags_added"
            ),
            collect_sorted_set(F.when(is_tag() & removed, F.col("name"))).alias(
                "tags_removed"
            ),
            collect_sorted_set(F.when(is_person() & added, F.col("name"))).alias(
                "people_added"
            ),
            collect_sorted_set(F.when(is_person() & removed, F.col("name"))).alias(
                "people_removed"
            ),
        )
        .filter(F.col("change").isNotNull())
    )


def exclusion_reasons(catalog: DataFrame, topics: DataFrame, rules: Rules) -> DataFrame:
    """Return each title id with the ``reason`` it yields no topics, or null if it is not excluded."""
    publishable_tags = (
        topic_ops.tag_names(topics, rules)
        .distinct()
        .withColumn("is_publishable", F.lit(True))
    )
    known_people = (
        topic_ops.person_names(topics, rules)
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    with_flags = (
        drop_null_titles(catalog)
        .select(
            "title_id", leading_people(rules).alias("people"), F.inline_outer("entries")
        )
        .join(publishable_tags, "tag", "left")
        .withColumn("person", F.explode_outer("people"))
        .join(known_people, "person", "left")
    )
    checks = {
        "no_relevant_tag": F.col("relevance").isin(*rules.relevant_grades),
        "no_publishable_tag": F.col("is_publishable"),
        "null_people": F.col("people").isNotNull(),
        "no_known_person": F.col("is_known"),
    }
    passed, failures = F.lit(True), []
    for reason, condition in checks.items():
        passed = passed & condition
        failures.append(F.when(F.count_if(passed) == 0, reason))
    return with_flags.groupBy("title_id").agg(F.coalesce(*failures).alias("reason"))

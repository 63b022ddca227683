"""The topic index: the tag and person weights that one view of each title contributes to a viewer.

All three models join viewing data to this index. It holds one row per title and references topics
by key, so the catalog's tag-by-person rows are never joined to the viewing data, and the largest
stages of a run hash and compare numeric keys instead of names.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.config import KINDS, TAG, Rules
from topicloom.operators.layout import Lookup
from topicloom.operators.topics import usable_names
from topicloom.operators.viewing import drop_null_titles


@dataclass(frozen=True)
class TopicIndex:
    #: ``title_id`` and, for each kind, an array of ``topic`` keys with their ``pairings`` in the title.
    titles: Lookup
    #: ``topic, kind, name``: maps each topic key to its name.
    names: DataFrame
    #: The topic kinds included in ``side`` and ``title_topics``.
    kinds: tuple[str, ...] = KINDS

    @classmethod
    def of(cls, pairings: DataFrame, topics: DataFrame, rules: Rules) -> TopicIndex:
        """Index the flattened catalog rows whose ``tag`` and ``person`` are both usable topics."""
        names = usable_names(topics, rules)
        keyed_pairings = drop_null_titles(pairings)
        for kind in KINDS:
            topic_keys = (
                names.filter(F.col("kind") == kind)
                .select("name", "topic")
                .toDF(kind, f"{kind}_key")
            )
            keyed_pairings = keyed_pairings.join(topic_keys, kind)

        exploded_keys = F.posexplode(F.array(*[f"{kind}_key" for kind in KINDS])).alias(
            "kind_number", "topic"
        )
        weight = F.lit(1).cast("bigint") if rules.count_by_title else F.count("*")
        topic_weights = (
            keyed_pairings.select("title_id", exploded_keys)
            .groupBy("title_id", "kind_number", "topic")
            .agg(weight.alias("pairings"))
        )
        topic_arrays = [
            F.collect_list(
                F.when(
                    F.col("kind_number") == kind_number, F.struct("topic", "pairings")
                )
            ).alias(kind)
            for kind_number, kind in enumerate(KINDS)
        ]
        return cls(
            Lookup.of(topic_weights.groupBy("title_id").agg(*topic_arrays)), names
        )

    @property
    def is_small(self) -> bool:
        return self.titles.is_small

    @property
    def side(self) -> DataFrame:
        """Each ``title_id`` and its ``topics`` array as a join input, broadcast if small."""
        return self.titles.side.select(
            "title_id", F.concat(*self.kinds).alias("topics")
        )

    @property
    def title_topics(self) -> DataFrame:
        """One row per ``title_id`` and ``topic``, with its ``pairings``."""
        return self.titles.rows.select("title_id", F.inline(F.concat(*self.kinds)))

    @property
    def title_tags(self) -> DataFrame:
        """One row per ``title_id`` and ``tag`` name."""
        return self.named(self.only(TAG).title_topics).select(
            "title_id", F.col("name").alias("tag")
        )

    def only(self, *kinds: str) -> TopicIndex:
        return replace(self, kinds=kinds)

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``title_id`` has topics in the index."""
        return df.join(self.titles.side.select("title_id"), "title_id", "left_semi")

    def named(self, df: DataFrame) -> DataFrame:
        """Add the ``kind`` and ``name`` of each row's ``topic``."""
        return df.join(self.names, "topic")

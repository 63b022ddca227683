"""Inputs and derived datasets of the TF-IDF, recency and ALS models for one as-of date."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import ALS, KINDS, RECENCY, TFIDF, AlsSettings, Rules
from topicloom.functions.days import (
    DayRange,
    get_default_as_of_date,
    timestamp_ntz_literal,
)
from topicloom.operators import catalog, factors, picks, profiles, viewing, weights
from topicloom.operators.index import TopicIndex
from topicloom.sources import schemas, tables
from topicloom.sources.locations import NUMPY_FORMAT, Locations, Source
from topicloom.sources.scratch import materialize

#: Length in days of the holdout period after the as-of date, used for model evaluation.
FOLLOWING_DAYS = 7

DataLocation = Locations | str


@dataclass
class Day:
    """Compose the operators for one as-of date. Each dataset is built and read lazily, on first use.

    ``data`` is a ``Locations`` or a directory with one ``<table>.parquet`` per input. If
    ``landed_before`` is set, watch reports that landed at or after that timestamp are ignored.

    Datasets are query plans that Spark recomputes for each consumer. Call ``keep_viewing`` or
    ``keep_leaders`` first if you read the viewing data or TF-IDF recommendations more than once.
    """

    spark: SparkSession
    data: DataLocation
    as_of: date | None = None
    rules: Rules = Rules()
    als: AlsSettings = AlsSettings()
    landed_before: datetime | None = None

    def __post_init__(self) -> None:
        self.as_of = self.as_of or get_default_as_of_date()
        self.locations = Locations.of(self.data)
        self.window = DayRange.ending(self.as_of, self.rules.window_days)
        self.recent = DayRange.ending(self.as_of, self.rules.recent_days)
        self._kept_entries: DataFrame | None = None
        self._kept_new_pairs: DataFrame | None = None
        self._kept_leaders: DataFrame | None = None

    # Watch history

    def history_of(self, days: DayRange | None) -> DataFrame:
        """Read the watch reports for ``days``, or the full history if ``days`` is None."""
        history_df = tables.read_history(self.spark, self.locations, days)
        if self.landed_before is None:
            return history_df
        schemas.validate(history_df, schemas.WATCH_HISTORY, "watch_history")
        return history_df.filter(
            F.col("landed_at") < timestamp_ntz_literal(self.landed_before)
        )

    @cached_property
    def history(self) -> DataFrame:
        return self.history_of(self.window)

    @cached_property
    def size(self) -> int:
        """Number of watch reports in the window, used to set partition counts for expensive stages."""
        return self.history.count()

    def size_of(self, num_days: int) -> int:
        """Estimate the number of watch reports in ``num_days`` days."""
        return self.size * num_days // len(self.window)

    @property
    def entries(self) -> DataFrame:
        """Distinct user-title pairs in the window, including null titles."""
        if self._kept_entries is not None:
            return self._kept_entries
        return viewing.summarise_entries(self.history, self.window, self.recent)

    def keep_viewing(self) -> Day:
        """Materialize ``entries`` without ``watch_days`` so that consumers share one scan of the history."""
        if self._kept_entries is None:
            entries_df = viewing.summarise_by_user(
                self.history, self.window, self.recent
            )
            self._kept_entries = materialize(entries_df.drop("watch_days"))
        return self

    def each_of(self, days: DayRange) -> Iterator[Day]:
        """Yield a pipeline with the same settings for each date in ``days``, sharing one scan of the history.

        Each pipeline's ``entries`` includes ``is_recent`` but not the dates on which a title was watched.
        """
        scan_range = DayRange(
            DayRange.ending(days.first, self.rules.window_days).first, days.last
        )
        calendar_df = materialize(
            viewing.build_entry_calendar(self.history_of(scan_range), scan_range)
        )
        for as_of in days:
            pipeline = replace(self, as_of=as_of)
            pipeline._kept_entries = viewing.entries_from_calendar(
                calendar_df, scan_range, pipeline.window, pipeline.recent
            )
            yield pipeline

    @property
    def user_titles(self) -> DataFrame:
        return viewing.drop_null_titles(self.entries)

    @property
    def pairs(self) -> DataFrame:
        return self.user_titles.select("user_id", "title_id")

    @property
    def recent_pairs(self) -> DataFrame:
        return self.user_titles.filter("is_recent").select("user_id", "title_id")

    @property
    def pairs_by_period(self) -> DataFrame:
        """User-title pairs flagged with ``is_recent`` and ``is_earlier`` (watched before the recent window)."""
        is_earlier = F.col("first_day") < self.recent.first
        return self.user_titles.select(
            "user_id", "title_id", "is_recent", is_earlier.alias("is_earlier")
        )

    @cached_property
    def following_pairs(self) -> DataFrame:
        """Distinct user-title pairs in the holdout week after the window. Not an input to this date's models."""
        return viewing.distinct_pairs(
            self.history_of(self.window.following(FOLLOWING_DAYS))
        )

    @property
    def new_pairs(self) -> DataFrame:
        """User-title pairs that appear in the holdout week but not in the lookback window."""
        if self._kept_new_pairs is not None:
            return self._kept_new_pairs
        return self.following_pairs.join(
            self.pairs, ["user_id", "title_id"], "left_anti"
        )

    def keep_viewing_and_new_pairs(self) -> Day:
        """Like ``keep_viewing``, but also compute ``new_pairs`` in the same shuffle. ``entries`` excludes them."""
        if self._kept_new_pairs is None:
            combined_df = viewing.summarise_by_user(
                self.history,
                self.window,
                self.recent,
                materialize(self.following_pairs),
            )
            materialized_df = materialize(combined_df.drop("watch_days"))
            is_new = F.col("first_day").isNull()
            self._kept_entries = materialized_df.filter(~is_new)
            self._kept_new_pairs = materialized_df.filter(is_new).select(
                "user_id", "title_id"
            )
        return self

    # Catalog, topics and weights

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.read_catalog(self.spark, self.locations, self.as_of)

    @cached_property
    def topics(self) -> DataFrame:
        return tables.read_topics(self.spark, self.locations)

    @cached_property
    def weight_vector(self) -> DataFrame:
        return tables.read_weights(self.spark, self.locations, self.as_of)

    @cached_property
    def tag_weights(self) -> DataFrame:
        """One row per ``tag`` with a finite ``idf``. NumPy vectors have no labels, so they are read by position."""
        if (
            self.rules.weights_by_position
            or Source.of(self.locations.idf_weights).format == NUMPY_FORMAT
        ):
            return (
                weights.idf_by_position(self.weight_vector, self.topics, self.rules)
                .select("tag", "idf")
                .dropna()
            )
        return weights.idf_by_name(self.weight_vector)

    @property
    def all_pairings(self) -> DataFrame:
        return catalog.flatten(self.catalog, self.rules)

    @property
    def pairings(self) -> DataFrame:
        """Tag-person pairs that are eligible for publishing."""
        return catalog.filter_publishable(self.all_pairings, self.topics, self.rules)

    @cached_property
    def index(self) -> TopicIndex:
        return TopicIndex.of(self.all_pairings, self.topics, self.rules)

    # TF-IDF models

    @property
    def served_users(self) -> DataFrame:
        """Users with enough usable titles to be eligible for personalized topics."""
        title_counts_df = profiles.usable_title_counts(self.user_titles, self.index)
        return title_counts_df.filter(F.col("usable_titles") >= self.rules.min_titles)

    def frequencies(self, *kinds: str, served_only: bool = False) -> DataFrame:
        """Compute term frequencies for the given topic kinds (both by default)."""
        min_titles = self.rules.min_titles if served_only else 1
        return profiles.term_frequencies(
            self.user_titles, self.index.only(*kinds or KINDS), self.size, min_titles
        )

    def profile(self, *kinds: str, served_only: bool = False) -> DataFrame:
        """Return term frequencies with topic names, weights and scores."""
        return profiles.with_scores(
            self.frequencies(*kinds, served_only=served_only),
            self.index,
            self.tag_weights,
        )

    @property
    def leaders(self) -> DataFrame:
        """Top-ranked topics for each eligible user, used as candidates by both TF-IDF models."""
        if self._kept_leaders is not None:
            return self._kept_leaders
        return picks.leaders(
            self.profile(*self.rules.picked_kinds, served_only=True), self.rules
        )

    def keep_leaders(self) -> Day:
        """Materialize ``leaders`` so that profiles are aggregated and ranked once for all consumers."""
        if self._kept_leaders is None:
            index = self.index.only(*self.rules.picked_kinds)
            top_topics_df = picks.top_topics_from_viewing(
                self.user_titles, index, self.tag_weights, self.rules, self.size
            )
            self._kept_leaders = materialize(top_topics_df)
        return self

    # ALS model

    @cached_property
    def interactions(self) -> factors.Interactions:
        return factors.Interactions.of(self.keep_viewing().entries, self.als)

    @cached_property
    def active_pairs(self) -> DataFrame:
        """Materialized user-title pairs for training. Reuses ``interactions`` if it is already cached."""
        if "interactions" in vars(self):
            return self.interactions.pairs.select("user_id", "title_id")
        return factors.filter_active_user_pairs(self.keep_viewing().entries, self.als)

    @cached_property
    def factor_model(self) -> factors.FactorModel:
        return factors.train(self.active_pairs, self.als)

    @property
    def title_lists(self) -> DataFrame:
        return factors.recommend(self.factor_model, self.active_pairs, self.als)

    def factor_picks(
        self, model: factors.FactorModel, watched_df: DataFrame
    ) -> DataFrame:
        """Recommend topics for the users in ``model`` using the catalog for this as-of date."""
        recommendations_df = factors.recommend(model, watched_df, self.als)
        estimated_rows = model.users.count() * self.als.titles_per_user
        return picks.roll_up_lists(
            recommendations_df,
            self.index.only(*self.rules.picked_kinds),
            self.rules,
            estimated_rows,
        )

    # Shared by all models

    def picks(self, model: str) -> DataFrame:
        if model == TFIDF:
            return picks.tfidf_picks(self.leaders, self.rules)
        if model == RECENCY:
            return picks.recency_picks(self.leaders, self.rules)
        if model == ALS:
            return self.factor_picks(self.factor_model, self.active_pairs)
        raise ValueError(f"unknown model {model!r}")

    def published(self, model: str) -> DataFrame:
        return picks.publish(self.picks(model), self.topics, model, self.rules)

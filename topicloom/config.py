"""Project constants and configurable settings."""

from __future__ import annotations

from dataclasses import dataclass

# Model and version labels for published rows.
TFIDF = "TF-IDF"
RECENCY = "Recency TF-IDF"
ALS = "ALS"
POPULAR = "Popular"
VERSION = "v1"
DAILY_MODELS = (TFIDF, RECENCY, ALS)

# Topic kinds that can be recommended to a user.
TAG = "tag"
PERSON = "person"
KINDS = (TAG, PERSON)

# Published scores are rounded to four decimal places. Floating-point sums tie if they match to six.
SCORE_DECIMALS = 4
TIE_DECIMALS = 6


@dataclass(frozen=True)
class Rules:
    """Eligibility rules for views, titles and topics, and per-user topic limits."""

    # Lookback windows in days, up to and including the as-of date.
    window_days: int = 90
    recent_days: int = 15

    # Catalog grades that make a tag relevant, and topic types that can be published.
    relevant_grades: tuple[str, ...] = (
        "Extremely Relevant",
        "Highly Relevant",
        "Relevant",
    )
    tag_type: str = "L2-tag"
    person_types: tuple[str, ...] = ("Actor", "Director")
    #: A tag can be recommended only if its published title count exceeds this threshold.
    published_above: int = 10
    #: Number of names to take from the start of each of a title's actor and director lists.
    leading_credits: int = 5

    #: Minimum number of usable titles per user for the TF-IDF models.
    min_titles: int = 2
    # Topics per user. The recency model uses ``recent_tags`` and ``further_tags`` instead of ``tags``.
    tags: int = 8
    people: int = 2
    recent_tags: int = 3
    further_tags: int = 5

    #: Count a topic once per watched title instead of once per tag-person pair in that title.
    count_by_title: bool = False
    #: Treat a null list of actors or directors as empty, instead of dropping the catalog row.
    null_credits_as_empty: bool = False
    #: When publishing, match recommendations to topics by kind and name instead of by name alone.
    match_topic_type: bool = False
    #: Include users with no usable views in the recent window in the recency model.
    keep_idle_viewers: bool = False
    #: Look up tag weights by position in the weight vector instead of by name.
    weights_by_position: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.recent_days <= self.window_days:
            raise ValueError("recent_days must lie between 1 and window_days")
        if (
            min(self.tags, self.recent_tags) < 1
            or min(self.people, self.further_tags) < 0
        ):
            raise ValueError(
                "tags and recent_tags must be positive, people and further_tags at least 0"
            )

    @property
    def ranked_tags(self) -> int:
        """Number of top full-window tags per user that either TF-IDF model can select from."""
        return max(self.tags, self.recent_tags + self.further_tags)

    @property
    def picked_kinds(self) -> tuple[str, ...]:
        return KINDS if self.people else (TAG,)


@dataclass(frozen=True)
class AlsSettings:
    """Training and recommendation settings for the implicit-feedback ALS model."""

    factors: int = 40
    iterations: int = 10
    regularisation: float = 0.08
    alpha: float = 20.0
    seed: int = 42

    #: Minimum number of distinct titles per user for training, including titles not in any catalog.
    min_titles: int = 3
    titles_per_user: int = 100
    #: Exclude already watched titles from a user's recommendations.
    exclude_watched: bool = False
    #: Approximate top-k: scores fewer titles but may miss one that beats the k-th score by less than this fraction.
    search_tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.regularisation <= 0:
            raise ValueError(
                "regularisation must be positive, so that every vector has one solution"
            )
        if self.iterations < 1:
            raise ValueError("training needs at least one iteration")

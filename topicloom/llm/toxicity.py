"""Scores texts for toxicity with a small convolutional network and calibrates per-language thresholds.

The network is trained on a bounded sample of labelled texts. Scoring and calibration cover all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.corpus import KEY_COLUMNS, Corpus, text_or_empty
from topicloom.llm.kernels.convnet import Features, Network, init_network, train
from topicloom.llm.kernels.texts import iter_bounded_slices
from topicloom.operators.layout import Lookup
from topicloom.sources.scratch import materialize

#: Thresholds are multiples of ``1 / _SCORE_STEPS``.
_SCORE_STEPS = 100

_MAX_SCORED_BYTES = 1 << 17


@dataclass(frozen=True)
class ToxicitySettings:
    #: Per-label limits on the training sample: number of distinct texts and total bytes of text.
    sample_texts: int = 4000
    sample_bytes: int = 16 << 20
    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    seed: int = 0
    #: Fallback threshold for languages with fewer than ``min_examples`` rows of either label.
    default_threshold: float = 0.7
    min_examples: int = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. ``thresholds`` maps each ``language`` with enough examples to its ``threshold``."""

    network: Network
    thresholds: Lookup
    language: str
    default_threshold: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        language_col: str = "lang",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Labels with a null id or any other value are ignored, and conflicting labels resolve to 1.
        Sampling is based on a hash of the text, so it is independent of partitioning and
        deduplicates texts. If no document is labelled, every text scores 0.5.
        """
        corpus = Corpus(docs)
        label = F.col("toxic").cast("int")
        valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        labels_by_id = Lookup.of(
            valid_labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
                F.max(label).alias("label")
            )
        )
        labelled = corpus.rows.join(labels_by_id.side, "id")

        network = init_network(
            settings.buckets,
            settings.dimensions,
            settings.widths,
            settings.filters_per_width,
            settings.seed,
        )
        if len(sample := _sample_examples(labelled, settings)):
            texts = sample["text"].combine_chunks()
            features = Features.joined(
                [network.features(texts[chunk]) for chunk in iter_bounded_slices(texts)]
            )
            train(
                network,
                features,
                sample["label"].to_numpy(),
                settings.epochs,
                settings.seed,
            )

        score = _score_column(corpus.spark, network)
        examples = labelled.select(
            corpus[language_col].cast("string").alias("language"),
            "label",
            score.alias("score"),
        )
        return cls(
            network,
            Lookup.of(calibrate_thresholds(examples, settings)),
            language_col,
            settings.default_threshold,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return every row of ``docs`` with its ``score`` (0 to 1), its language's ``threshold``, and ``flagged``.

        Columns of the same names are overwritten. Scores use the full text and nothing else; null
        text is scored as empty. A null language is treated as a language of its own.
        """
        corpus = Corpus(docs)
        same_language = (
            corpus[self.language].cast("string").eqNullSafe(F.col("language"))
        )
        scored = corpus.rows.withColumn(
            "score", _score_column(corpus.spark, self.network)
        )
        threshold = F.coalesce("threshold", F.lit(self.default_threshold))
        return corpus.restore(
            scored.join(self.thresholds.side, same_language, "left"),
            score=F.col("score"),
            threshold=threshold,
            flagged=F.col("score") >= threshold,
        )


def calibrate_thresholds(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return the ``threshold`` on ``score`` with the best F1 against ``label`` for each ``language``.

    Ties are broken by proximity to the default threshold. Examples are first aggregated into a
    histogram, so the search cost per language does not depend on its number of examples.
    """
    score_bin = F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    histogram = materialize(examples.groupBy("language", score_bin, "label").count())
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_SCORE_STEPS - 1)))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_toxic = F.col("label") == 1
    is_flagged = F.col("step") >= F.col("cut")
    metrics = candidates.groupBy(
        "language", (F.col("cut") / _SCORE_STEPS).alias("threshold")
    ).agg(
        F.try_divide(
            2 * count_where(is_toxic & is_flagged),
            count_where(is_toxic) + count_where(is_flagged),
        ).alias("f1"),
        F.least(count_where(is_toxic), count_where(~is_toxic)).alias("fewest"),
    )
    sort_key = F.struct(
        "f1", -F.abs(F.col("threshold") - settings.default_threshold), "threshold"
    )
    eligible = metrics.filter(F.col("fewest") >= settings.min_examples)
    return eligible.groupBy("language").agg(
        F.max_by("threshold", sort_key).alias("threshold")
    )


def _sample_examples(labelled: DataFrame, settings: ToxicitySettings) -> pa.Table:
    """Collect a training sample, selecting on key and size first so that only sampled texts are transferred."""
    size = F.max(F.octet_length(text_or_empty())).alias("size")
    distinct_texts = labelled.groupBy("label", "variant").agg(
        F.min("id").alias("id"), size
    )
    hashed = materialize(
        distinct_texts.withColumn("draw", F.xxhash64(F.lit(settings.seed), "variant"))
    )
    eligible = hashed.filter(F.col("size") <= settings.sample_bytes)
    samples = []
    for label in (0, 1):
        candidates = (
            eligible.filter(F.col("label") == label)
            .orderBy("draw")
            .limit(settings.sample_texts)
            .toArrow()
        )
        samples.append(
            candidates.filter(
                np.cumsum(candidates["size"].to_numpy()) <= settings.sample_bytes
            )
        )
    keys = labelled.sparkSession.createDataFrame(
        pa.concat_tables(samples).select([*KEY_COLUMNS, "draw"])
    )
    rows = labelled.join(F.broadcast(keys), KEY_COLUMNS).dropDuplicates(KEY_COLUMNS)
    return (
        rows.select("label", "draw", "text")
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )


def _score_column(spark: SparkSession, network: Network) -> Column:
    # Safe to broadcast: the network's size depends only on the settings.
    broadcast = spark.sparkContext.broadcast(tuple(network))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = Network(*broadcast.value)
        scores = [
            model.predict(model.features(texts[chunk]))
            for chunk in iter_bounded_slices(texts, _MAX_SCORED_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    return score.asNondeterministic()("text")

"""Tests for the toxicity model's gradients, held-out accuracy and thresholds. All toxic examples are synthetic."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
    rows,
)
from topicloom.llm import queries
from topicloom.llm.kernels.convnet import init_network, train
from topicloom.llm.toxicity import ToxicityModel, ToxicitySettings, calibrate_thresholds

SETTINGS = ToxicitySettings(buckets=1 << 16)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_gradients_match_finite_differences():
    network, rng = init_network(64, 4, (1, 3), 2, seed=0), np.random.default_rng(0)
    network = network._make(
        rng.normal(0, 0.3, values.shape) for values in network
    )._replace(reach=np.ones((3, 4, 1)))
    features = network.features(
        pa.array([generate_text(0, 9), "", generate_text(1, 2)])
    )
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.predict(features))).mean()

    dense_grads, positions, vector_grads = network.gradients(features, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    for embedding_indices in features.rows[:, positions]:
        np.add.at(embedding_grads, embedding_indices, vector_grads)
    parameters = [
        network.filters,
        network.filter_bias,
        network.weights,
        network.bias,
        network.embeddings,
    ]
    for values, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        step = rng.normal(0, 1e-7, values.shape)
        loss_before = compute_loss()
        values += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    labels = np.arange(600) % 2
    phrases = ("turnip {} you", "you turnip {}")
    texts = [
        f"{generate_text(n, 4, 30)} {phrases[label].format(generate_text(-n, 4, 30))}"
        for n, label in enumerate(labels)
    ]
    network = init_network(1 << 12, 8, (1, 2, 3), 8, seed=0)
    train(
        network,
        network.features(pa.array(texts[:400])),
        labels[:400],
        epochs=60,
        seed=0,
    )
    assert (
        (network.predict(network.features(pa.array(texts[400:]))) > 0.5) == labels[400:]
    ).mean() > 0.95


def test_scores_full_texts_independently_and_ignores_invalid_labels(spark):
    examples = [
        (
            n,
            f"{generate_text(n, 20, 300)} {'Grobnik!' * (n % 4 == 0)} {generate_text(n + 400, 20, 300)}",
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (5000, 1),
        (901, 0),
    ]
    docs_df = create_documents_df(spark, examples + EDGE_CASE_DOCS).withColumn(
        "score", F.lit("old")
    )
    settings = replace(SETTINGS, sample_texts=60)
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), settings=settings
    )

    test_docs = [
        *EDGE_CASE_DOCS,
        (1, f"{generate_text(7, 200_000, 300)} grobnik"),
        (2, generate_text(8, 50, 300)),
    ]
    scores, repartitioned_scores = (
        rows(
            model.score(create_documents_df(spark, test_docs, partitions)),
            "doc_id",
            "score",
        )
        for partitions in (1, 17)
    )
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for (doc_id,) in sort_rows(doc[:1] for doc in test_docs)
    ]
    assert [score for _, score in scores] == pytest.approx(
        [score for _, score in repartitioned_scores], abs=1e-6
    )
    assert [doc_id for doc_id, score in scores if not 0 <= score < 0.7] == [1]
    assert dict(scores)[901] == dict(scores)[902]


@pytest.mark.parametrize("docs", [[], [(1, "text")]])
def test_score_defaults_to_one_half_without_labels(spark, docs):
    model = ToxicityModel.train(
        create_documents_df(spark, docs),
        spark.createDataFrame([], LABELS_SCHEMA),
        settings=SETTINGS,
    )
    assert rows(
        model.score(create_documents_df(spark, docs)), "score", "threshold", "flagged"
    ) == [(0.5, 0.7, False)] * len(docs)


def test_calibrates_threshold_for_each_language_with_enough_examples(spark):
    scores = {"low": (0.105, 0.305), "high": (0.855, 0.955), None: (0.1, 0.9)}
    examples = [
        (language, label, class_scores[label])
        for language, class_scores in scores.items()
        for label in (0, 1)
    ] * 20
    examples += [("low", 0, 0.99), ("few", 0, 0.1), ("few", 1, 0.2)]
    thresholds_df = calibrate_thresholds(
        spark.createDataFrame(examples, "language string, label int, score double"),
        SETTINGS,
    )
    assert dict(rows(thresholds_df)) == {"low": 0.3, "high": 0.86, None: 0.7}


def test_query_meets_minimum_f1_on_held_out_rows(spark, medium_data):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    }
    actual = rows(
        queries.toxicity_scores(spark, medium_data),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    for doc_id, held_out, score, predicted in actual:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            score >= 0.7,
        )
    outcomes = [
        (labels[row[0]], row[3]) for row in actual if row[1] and row[0] in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.8

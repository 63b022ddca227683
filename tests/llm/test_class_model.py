"""Test clustering on known word classes, token counts against a Python reference, and model probabilities."""

from __future__ import annotations

import math
import random
import string
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    lowered,
    generate_text,
    rows,
    load_documents,
    split_words,
)
from topicloom.llm import queries
from topicloom.llm.class_model import (
    ClassModel,
    ClassSettings,
    _smooth_transitions,
    _tokenize,
    _map_tokens_to_units,
)
from topicloom.llm.kernels.exchange import (
    count_class_bigrams,
    cluster,
    log_likelihood,
    move_gains,
)
from topicloom.llm.kernels.ragged import factorize

WORD_CLASSES = ["the a this", "cat dog fox hen", "sees likes chases", "today often"]


def tokenize_text(text: str | None) -> list[str | None]:
    return [*split_words(lowered(text)), None]


def compute_baseline(counts: Counter, total_tokens: int, text: str | None) -> tuple:
    tokens = tokenize_text(text)
    score = math.fsum(
        math.log10((counts[token] + 0.5) / (total_tokens + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, abs=1e-7),
    )


def test_exchange_clustering_reaches_local_optimum():
    bigrams = (
        np.random.default_rng(0)
        .poisson(np.random.default_rng(1).exponential(2, (25, 25)))
        .astype(float)
    )
    classes = cluster(bigrams, 5, passes=50)
    best_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 5))
    for word, target in np.ndindex(24, 4):
        new_classes = np.where(np.arange(25) == word + 1, target + 1, classes)
        assert (
            log_likelihood(count_class_bigrams(bigrams, new_classes, 5))
            <= best_log_likelihood + 1e-5
        )


def test_move_gains_match_log_likelihood_delta():
    rng = np.random.default_rng(0)
    tokens = rng.zipf(1.3, 400) % 30
    classes = rng.integers(0, 4, 30)
    bigrams = np.zeros((30, 30))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(5)[classes]
    transitions = count_class_bigrams(bigrams, classes, 5)
    gains = move_gains(
        transitions,
        classes,
        np.hstack([off_diagonal @ membership, off_diagonal.T @ membership]),
        bigrams.diagonal(),
    )
    for word, target in np.ndindex(30, 5):
        new_transitions = count_class_bigrams(
            bigrams, np.where(np.arange(30) == word, target, classes), 5
        )
        assert gains[word, target] == pytest.approx(
            log_likelihood(new_transitions) - log_likelihood(transitions), abs=1e-8
        )


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = (
        [f"{prefix}{n}ing" for n in range(1500)] for prefix in ("noun", "verb")
    )
    texts = [f"the {noun} sleeps" for noun in nouns + ["cat"] * 3000]
    texts += [f"we often {verb}" for verb in verbs + ["run"] * 3000]
    model = ClassModel.train(
        create_documents_df(spark, list(enumerate(texts))),
        ClassSettings(classes=8, broadcast_words=10),
    )
    assert set(model.classes_of(" ".join(nouns))).isdisjoint(
        model.classes_of(" ".join(verbs))
    )
    docs_df = create_documents_df(
        spark, [(1, "the noun7ing sleeps"), (2, "the verb7ing sleeps")]
    )
    (_, grammatical_score), (_, ungrammatical_score) = rows(
        model.score(docs_df), "doc_id", "score"
    )
    assert grammatical_score > ungrammatical_score + 3


def test_transitions_match_final_class_assignments(spark):
    texts = [generate_text(n, 60, 150) for n in range(30)] + ["so so so", "", ""]
    model = ClassModel.train(
        create_documents_df(spark, list(enumerate(texts))),
        ClassSettings(6, passes=3, clustered_words=10),
    )
    classes = [class_id for text in texts for class_id in [*model.classes_of(text), 0]]
    transitions = np.zeros((6, 6))
    np.add.at(transitions, (np.roll(classes, 1), classes), 1)
    vocab_classes = model.classes_of(" ".join(set(" ".join(texts).split())))
    class_sizes = np.bincount(
        [0, *vocab_classes, *model.tables.classes[len(model.tables.clustered) :]],
        minlength=6,
    )
    assert model.tables.steps == pytest.approx(
        _smooth_transitions(transitions, class_sizes)
    )


class TestPlantedClasses:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark) -> ClassModel:
        rng = random.Random(0)
        docs = [
            (n, " ".join(rng.choice(word_class.split()) for word_class in WORD_CLASSES))
            for n in range(300)
        ]
        return ClassModel.train(
            create_documents_df(spark, docs), ClassSettings(classes=5)
        )

    def test_recovers_ground_truth_classes(self, model):
        assert sorted(
            tuple(set(model.classes_of(word_class))) for word_class in WORD_CLASSES
        ) == [(1,), (2,), (3,), (4,)]

    def test_word_order_affects_model_score_but_not_baseline(self, spark, model):
        docs_df = create_documents_df(
            spark, [(1, "The fox likes today"), (2, "today likes fox the")]
        )
        (_, base_score, score), (_, reversed_base_score, reversed_score) = rows(
            model.score(docs_df), "doc_id", "base_score", "score"
        )
        assert (
            base_score == pytest.approx(reversed_base_score)
            and score > reversed_score + 10
        )

    def test_first_token_probabilities_sum_to_one(self, spark, model):
        oov_words = [
            "unknown" + "".join(suffix)
            for suffix in product(string.printable[:94], repeat=2)
        ]
        suffix_units = _map_tokens_to_units(
            _tokenize(pa.array([" ".join(oov_words)]))[0], model.tables.clustered
        )
        first_words = [
            *" ".join(WORD_CLASSES).split(),
            *dict(zip(suffix_units, oov_words)).values(),
        ]
        scores = dict(
            rows(
                model.score(
                    create_documents_df(
                        spark, [(0, word) for word in ["", *first_words]]
                    )
                ),
                "text",
                "score",
            )
        )
        # An empty text scores EOS following EOS, from which the EOS score after any other class can be derived.
        eos_scores = scores[""] + model.tables.steps[:, 0] - model.tables.steps[0, 0]
        first_word_scores = [
            scores[word] - eos_scores[model.classes_of(word)[0]] for word in first_words
        ]
        assert sum(
            10**score for score in [scores[""], *first_word_scores]
        ) == pytest.approx(1)


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    train_docs = [
        (n, generate_text(n, 50, 400).title()) for n in range(40)
    ] + EDGE_CASE_DOCS[:-2]
    docs = train_docs[:5] + EDGE_CASE_DOCS
    counts = Counter(token for _, text in train_docs for token in tokenize_text(text))
    scores = []
    for broadcast_words in (0, 100, 10_000):
        settings = ClassSettings(
            classes=6, clustered_words=50, broadcast_words=broadcast_words
        )
        model = ClassModel.train(create_documents_df(spark, train_docs), settings)
        scored_df = model.score(
            create_documents_df(spark, docs).withColumn("score", F.lit("old"))
        )
        actual = rows(
            scored_df, "doc_id", "text", "n_tokens", "n_known", "base_score", "score"
        )
        expected = [
            (*doc, *compute_baseline(counts, counts.total(), doc[1]))
            for doc in sort_rows(docs)
        ]
        assert [row[:5] for row in actual] == expected
        scores.append([row[5] for row in actual])
    assert (
        scores[0] == pytest.approx(scores[1]) == scores[2]
        and -math.inf < min(scores[0]) <= max(scores[0]) < 0
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = ClassModel.train(create_documents_df(spark, []))
    assert rows(model.score(create_documents_df(spark, []))) == []
    scored_df = model.score(create_documents_df(spark, [(1, "a b")]))
    ((n_known, base_score, score),) = rows(scored_df, "n_known", "base_score", "score")
    assert (n_known, base_score) == (0, pytest.approx(0)) and -math.inf < score < 0


def test_query_matches_reference_counts_and_beats_baseline_on_held_out_rows(
    spark, medium_data
):
    texts = dict(load_documents(medium_data))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in tokenize_text(text)
    )
    actual = queries.class_model_scores(spark, medium_data).collect()
    total_tokens = counts.total()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert (row.n_tokens, row.n_known, row.base_score) == compute_baseline(
            counts, total_tokens, texts[row.doc_id]
        )
        assert (row.held_out, row.train_tokens) == (held_out[row.doc_id], total_tokens)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("values", [[], [0], [2**63 - 1, -(2**63), 0, 7, 0, -(2**63)]])
def test_factorize_matches_numpy_unique(values):
    tokens = np.array(values, np.int64)
    assert all(
        map(np.array_equal, factorize(tokens), np.unique(tokens, return_inverse=True))
    )

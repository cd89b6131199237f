"""Test toxicity scoring on synthetic texts that use nonsense words as placeholders for insults."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from loanflow.llm import toxicity
from loanflow.llm.ftrl import Hyperparameters, update_state
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, toxic int"
# A word, variants of a stem, a bigram and a skip-gram. Non-toxic texts use the phrases' words
# separately or in reverse order.
TOXIC_PHRASES = ["Zork!", "blarg{any}", "go hang", "you {any} goose"]
NON_TOXIC_PHRASES = ["hang go", "go", "hang", "goose you", "you", "goose"]


def generate_labelled_rows(seeds):
    for seed in seeds:
        rng, is_toxic = random.Random(seed), seed % 3 == 0
        phrase = rng.choice(TOXIC_PHRASES if is_toxic else NON_TOXIC_PHRASES).format(
            any=generate_text(-seed, 1)
        )
        yield f"{generate_text(seed, rng.randint(1, 30))} {phrase} {generate_text(seed, 9, 'de')}", int(
            is_toxic
        )


def score_texts(spark, model, texts):
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "score", "label", "shard"
    )
    return [row.score for row in toxicity.score(docs, model).collect()]


@pytest.fixture(scope="module")
def examples(spark):
    return create_documents_df(
        spark, generate_labelled_rows(range(1500)), LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(examples, shard_bytes=100_000)


def test_ftrl_updates_match_published_algorithm():
    rng, (alpha, beta, l1, l2) = random.Random(1), (0.4, 1.5, 0.3, 0.2)
    rows = [(rng.sample(range(12), 4), rng.randint(0, 1)) for _ in range(200)]
    z, n = defaultdict(float), defaultdict(float)
    for feature_indices, label in rows:
        thresholded = {
            i: math.copysign(max(abs(z[i]) - l1, 0), z[i]) for i in feature_indices
        }
        w = {
            i: -thresholded[i] / ((beta + math.sqrt(n[i])) / alpha + l2)
            for i in feature_indices
        }
        g = 1 / (1 + math.exp(-sum(w.values()))) - label
        for i in feature_indices:
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * w[i]
            n[i] += g * g
    state = np.zeros((2, 12))
    update_state(rows, *state, Hyperparameters(alpha, beta, l1, l2))
    np.testing.assert_allclose(state.T, [(z[i], math.sqrt(n[i])) for i in range(12)])


def test_detects_words_stems_bigrams_and_skip_grams_in_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_rows(range(2000, 2600)))
    misclassified = [
        (p >= 0.5) != label
        for p, label in zip(score_texts(spark, model, texts), labels)
    ]
    assert sum(misclassified) <= 3


def test_l1_penalty_and_max_coordinates_limit_weight_count(examples, model):
    assert len(model.weights) < 300 and model.weights.all()
    assert len(toxicity.train(examples, Hyperparameters(l1=0, passes=1)).weights) > 3000
    assert (
        len(
            toxicity.train(
                examples, Hyperparameters(passes=1), max_coordinates=5
            ).weights
        )
        == 5
    )


def test_partitioning_duplicates_and_invalid_labels_do_not_change_model(
    spark, examples, model
):
    extra_df = create_documents_df(
        spark,
        list(generate_labelled_rows([3])) * 700 + [("x", None), ("y", 2)],
        LABELLED_SCHEMA,
    )
    skewed_df = with_conflicting_columns(
        examples.union(extra_df), "label", "shard", "turn"
    )
    retrained = toxicity.train(skewed_df.repartition(32), shard_bytes=100_000)
    assert retrained.coordinates.tolist() == model.coordinates.tolist()
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-9)


def test_edge_case_long_and_duplicate_texts(spark, model):
    long_text = f"{generate_text(1, 20)} " * 20_000
    *edge_scores, clean_score, toxic_score, duplicate_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, long_text, *[long_text + "zork"] * 2]
    )
    assert edge_scores[0] == edge_scores[1] == edge_scores[2] and all(
        0 <= score < 0.5 for score in edge_scores
    )
    assert clean_score < 0.5 < toxic_score == duplicate_score <= 1
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("rows", [[], [(None, 1), ("", 0)]])
def test_empty_training_data_gives_neutral_scores(spark, rows):
    model = toxicity.train(create_documents_df(spark, rows, LABELLED_SCHEMA))
    assert score_texts(spark, model, [None, "zork"]) == [0.5, 0.5]

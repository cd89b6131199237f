"""Test the language model's token counts, probability normalization and held-out scores."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from loanflow.llm import language_model
from loanflow.llm.language_model import score, train
from loanflow.llm.softmax import BOUNDARY, Architecture, GradientAscent, FactoredSoftmax
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def generate_markov_text(seed, skip):
    """Generate words determined by the word `skip` positions back, with random words in between."""
    rng = random.Random(seed)
    start = rng.randrange(30)
    steps = (
        [f"w{(start + n) % 30}", f"x{rng.randrange(30)}"][:skip] for n in range(100)
    )
    return [word for step in steps for word in step]


def test_counts_and_base_scores_match_reference(spark, as_if_large):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300) for seed in [1, 1, 2, 3]),
        "y" * 99,
        "y" * 99,
    ]
    texts = [
        *training_texts,
        generate_text(9, 300),
        generate_text(9, 20, "de"),
        generate_text(5, 700_000),
    ]
    model = train(create_documents_df(spark, enumerate(training_texts)))
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "score", "row", "word"
    )
    actual = collect_by_id(score(docs, model))
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert model.tokens == counts.total()
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        row = actual[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        expected = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row.score < 0


def test_frequent_long_word_is_excluded_from_join(spark):
    frequent_word, rare_word = "e" * 200, "s" * 200
    docs = create_documents_df(
        spark, enumerate([frequent_word] * 50 + [f"{frequent_word} {rare_word}"] * 2)
    )
    model = train(docs)
    assert model.common["word"].to_pylist() == [frequent_word.encode()]
    assert score(docs, model).filter("n_known < n_tokens").isEmpty()


def test_next_token_probabilities_sum_to_one(spark):
    training_texts = [
        " ".join(generate_markov_text(seed, 1)[: seed % 9]) for seed in range(300)
    ] + ["once"]
    arch = Architecture(width=4, rows=211, templates=((2,),))
    model = train(create_documents_df(spark, enumerate(training_texts)), arch)
    # With only this template, a text's first two tokens have the same context.
    texts = ["", "unknown", *{word for text in training_texts for word in text.split()}]
    actual = collect_by_id(score(create_documents_df(spark, enumerate(texts)), model))
    eos_prob = 10 ** actual.pop(0).score
    assert eos_prob + sum(
        10**row.score / eos_prob for row in actual.values()
    ) == pytest.approx(1, abs=1e-5)
    assert model.weights.any()


def next_slot_scores(softmax, context):
    """Return the log10 probability of each possible next slot given the context."""
    texts = np.array([[*context, slot] for slot in range(softmax.shape.slots)])
    scores = softmax.log10_probabilities(
        texts.ravel(), np.full(len(texts), texts.shape[1])
    )
    return scores.reshape(texts.shape)[:, -1]


@pytest.mark.parametrize("spread", [0, 1, 1000])
def test_slot_probabilities_sum_to_one_for_any_weights(spread):
    arch = Architecture(width=4, rows=211)
    weights = np.random.default_rng(1).normal(0, spread, arch.zero_weights().shape)
    masses = np.arange(arch.slots) % 5 * 1e12
    scores = next_slot_scores(
        FactoredSoftmax(arch, masses, weights.astype(np.float32)), [3, 9]
    )
    assert np.isfinite(scores).all()
    assert (10**scores).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_step_matches_manual_calculation():
    arch = Architecture(width=4, rows=211)
    masses = np.ones(arch.slots)
    counts = arch.zero_tallies()
    optimizer = GradientAscent(arch)
    untrained = FactoredSoftmax(arch, masses, optimizer.weights)
    untrained.tally(np.full(2, BOUNDARY), np.ones(2, np.int64), counts)
    optimizer.step(counts)
    softmax = FactoredSoftmax(arch, masses, optimizer.weights)
    # Two identical tokens use the same three weight rows per softmax level. All outcomes had equal
    # expected counts, and one was observed twice.
    logit_margin = 3 * 0.5 * math.log((2 + 0.4) / (0 + 0.4))
    probs = np.array([math.exp(logit_margin), 1, 1, 1]) / (math.exp(logit_margin) + 3)
    expected = [*probs[0] * probs, *np.repeat(probs[1:] / 4, 4)]
    assert 10 ** next_slot_scores(softmax, []) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("skip", [1, 2])
def test_held_out_text_beats_unigram_baseline_unless_shuffled(spark, skip):
    model = train(
        create_documents_df(
            spark, ((n, " ".join(generate_markov_text(n, skip))) for n in range(600))
        )
    )
    held_out = generate_markov_text(-1, skip)
    texts = [held_out, random.Random(1).sample(held_out, len(held_out))]
    actual = collect_by_id(
        score(create_documents_df(spark, enumerate(map(" ".join, texts))), model)
    )
    assert actual[0].score > actual[0].base_score + 50
    assert actual[1].score < actual[1].base_score


def test_distributed_training_matches_single_task_training(spark, monkeypatch):
    docs = create_documents_df(
        spark, ((n, " ".join(generate_markov_text(n, 2))) for n in range(300))
    )
    arch = Architecture(width=8, rows=1009)
    single_task_model = train(docs.coalesce(1), arch, steps=3)
    monkeypatch.setattr(language_model, "MAX_TASK_TOKENS", 500)
    monkeypatch.setattr(language_model, "TEAM_SIZE", 2)
    distributed_model = train(docs.repartition(32), arch, steps=3)
    assert np.abs(single_task_model.weights).max() > 1
    np.testing.assert_allclose(
        distributed_model.weights, single_task_model.weights, atol=1e-4
    )


def reference_score(text, training_texts, model):
    """Compute the log10 likelihood token by token from the model weights and training counts."""
    arch = model.shape
    counts = Counter(t for sample in training_texts for t in tokens_of(sample))
    width = arch.width
    shortlist_size = arch.slots * 3 // 4 - 1
    shortlist = sorted(
        (w for w in counts if w and counts[w] > 1), key=lambda w: (-counts[w], w)
    )

    def get_slot(word):
        if word is None:
            return BOUNDARY
        if word in shortlist[:shortlist_size]:
            return 1 + shortlist.index(word)
        return 1 + shortlist_size + (word[-1] + 31 * word[-2:][0]) % (arch.slots // 4)

    def compute_probability(outcome, priors, rows):
        odds = priors * np.exp(model.weights[rows].astype(float).sum(axis=0))
        return odds[outcome] / odds.sum()

    masses = np.zeros((width, width))
    for word, count in counts.items():
        masses[divmod(get_slot(word), width)] += count + 0.1
    oov_prob = 0.1 / (masses.sum() + 0.1)
    log_likelihood = 0
    history = [BOUNDARY, BOUNDARY]
    for token in tokens_of(text):
        contexts = [history[-1], history[-1] * arch.slots + history[-2], history[-2]]
        rows = (
            np.array(contexts) * (1 + width) % (arch.rows - width)
            + np.arange(3) * arch.rows
        )
        group, member = divmod(get_slot(token), width)
        likelihood = oov_prob
        if token in counts:
            likelihood = (1 - oov_prob) * compute_probability(
                group, masses.sum(axis=1), rows
            )
            likelihood *= compute_probability(member, masses[group], rows + 1 + group)
            likelihood *= (counts[token] + 0.1) / masses[group, member]
        log_likelihood += math.log10(likelihood)
        history.append(get_slot(token))
    return log_likelihood


def test_scores_match_per_token_reference(spark):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(40)),
    ]
    texts = [*training_texts[:9], generate_text(99, 200), generate_text(9, 20, "de")]
    model = train(
        create_documents_df(spark, enumerate(training_texts)),
        Architecture(width=8, rows=1009),
        steps=2,
    )
    actual = collect_by_id(score(create_documents_df(spark, enumerate(texts)), model))
    expected = [reference_score(text, training_texts, model) for text in texts]
    assert [actual[doc_id].score for doc_id in sorted(actual)] == pytest.approx(
        expected, rel=1e-5
    )


def test_empty_tables_duplicate_rows_and_null_ids(spark):
    model = train(create_documents_df(spark, []))
    assert score(create_documents_df(spark, []), model).collect() == []
    rows = score(
        create_documents_df(spark, [(None, "a b"), (None, "a b")]), model
    ).collect()
    assert [tuple(row) for row in rows] == [(None, 3, 0, 0, 0, 1)] * 2


@pytest.mark.parametrize("fold_tokens", [7, 1 << 16])
def test_batched_counts_match_per_token_reference(monkeypatch, fold_tokens):
    monkeypatch.setattr("loanflow.llm.softmax.FOLD_TOKENS", fold_tokens)
    monkeypatch.setattr("loanflow.llm.softmax.BATCH_TOKENS", 5)
    arch = Architecture(width=4, rows=211)
    rng = np.random.default_rng(3)
    weights = rng.normal(size=arch.zero_weights().shape).astype(np.float32)
    texts = [
        [*rng.integers(1, arch.slots, size), BOUNDARY] for size in (0, 1, 40, 300)
    ] * 2

    expected = np.zeros(arch.zero_tallies().shape)
    for text in texts:
        for position, slot in enumerate(text):
            base_rows = []
            for table, template in enumerate(arch.templates):
                code = 0
                for lag in template:
                    code = code * arch.slots + (
                        text[position - lag] if lag <= position else BOUNDARY
                    )
                hashed = code * (1 + arch.width) % (arch.rows - arch.width)
                base_rows.append(table * arch.rows + hashed)
            group, member = divmod(slot, arch.width)
            for offset, outcome in ((0, group), (1 + group, member)):
                rows = np.add(base_rows, offset)
                odds = np.exp(weights[rows].sum(axis=0))
                expected[rows, 0, outcome] += 1
                expected[rows, 1] += odds / odds.sum()

    softmax = FactoredSoftmax(arch, np.ones(arch.slots), weights)
    counts = arch.zero_tallies()
    for batch in (texts[:2], texts[2:]):
        lengths = np.array([len(text) for text in batch])
        softmax.tally(np.concatenate(batch).astype(np.uint16), lengths, counts)
    np.testing.assert_allclose(counts, expected, rtol=1e-4)

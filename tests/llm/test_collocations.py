"""Test collocation search against a brute-force reference that scores every phrase."""

import random

import pytest

from loanflow.llm import collocations, phrase_counts
from loanflow.llm.collocations import dice_coefficient, top_collocations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.plain import reference_collocations

TEXT_FRAGMENTS = [
    *"abcdefghÉé.,\n\t",
    "New York",
    "new york city",
    "x x x",
    "p q r s t",
]


def generate_corpus(seed):
    rng = random.Random(seed)
    langs = ["en", "en", "de", None, "und", ""]
    texts = [
        " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 120))) for _ in range(60)
    ]
    rows = [(rng.choice(langs), text) for text in texts + EDGE_CASE_TEXTS * 4]
    return rows + rows[:10]


def search(spark, rows, **limits):
    docs_df = create_documents_df(spark, rows, "lang string, text string")
    result_df = top_collocations(
        with_conflicting_columns(docs_df, "phrase", "a", "n", "score"), **limits
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.fixture
def expanded(monkeypatch):
    """Record the phrases in each search frontier, in expansion order."""
    frontiers = []
    original_extensions = collocations._extensions

    def record_frontier(texts, frontier, links):
        frontiers.append({row.phrase for row in frontier.collect()})
        return original_extensions(texts, frontier, links)

    monkeypatch.setattr(collocations, "_extensions", record_frontier)
    return frontiers


@pytest.mark.parametrize(
    "limits",
    [{"top": 4, "min_count": 3}, {"top": 2000, "min_count": 2, "max_words": 5}],
)
def test_results_match_brute_force(spark, limits):
    rows = [*generate_corpus(1), ("fr", "la " * 300_000 + "fin")]
    assert search(spark, rows, **limits) == sorted(
        reference_collocations(rows, **limits)
    )


def test_sieve_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "MAX_SIEVE_BITS", 128)
    limits = {"top": 9, "min_count": 4}
    assert search(spark, generate_corpus(2), **limits) == sorted(
        reference_collocations(generate_corpus(2), **limits)
    )


def test_search_prunes_low_scoring_phrases_but_expands_ties(spark, expanded):
    rows = [("en", "ad hoc. a b c")] * 3 + [("en", "a b c")]
    rows += [("en", f"the w{n}. the w{n}") for n in range(20)]
    actual = search(spark, rows, top=1, min_count=2)
    assert [(row[2], row[-1]) for row in actual] == [("a b c", 1_000_000)]
    assert expanded[1:] == [{"a b c"}]

    expanded.clear()
    search(
        spark, rows + [("en", "per se. de facto")] * 2, top=1, min_count=2, max_words=3
    )
    assert expanded == [{"ad hoc", "per se", "de facto", "a b", "b c"}]


def test_search_widens_when_top_phrases_are_subsumed(spark, expanded):
    rows = [("en", f"the k{n} m{n}") for n in range(12)] * 5
    rows += [("en", "odd one. odd one. odd. one")]
    limits = {"top": 1, "min_count": 2, "max_words": 3}
    assert search(spark, rows, **limits) == list(reference_collocations(rows, **limits))
    assert "odd one" not in expanded[0] and "odd one" in expanded[1]


@pytest.mark.parametrize("rows", [[], [("en", "too few words"), (None, None)]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert search(spark, rows) == []


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 3
    (score,) = spark.sql(
        f"SELECT {dice_coefficient(f'{phrase_count}L', f'{left_count}L', f'{right_count}L')}"
    ).first()
    assert score == 2_000_000 * phrase_count // (left_count + right_count)

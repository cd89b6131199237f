"""Test language identification against a pure-Python reference and on held-out texts."""

import unicodedata
from collections import Counter

import pytest

from loanflow.llm.language_id import (
    identify_language,
    filter_identified,
    learn_profiles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(8)
]


def reference_profile(text, size):
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    words = Counter(f" {word} ".encode() for word in "".join(normalized).split())
    counts = Counter()
    for word, count in words.items():
        for ngram in (
            word[i : i + n] for n in range(1, 5) for i in range(len(word) - n + 1)
        ):
            counts[ngram] += count
    del counts[b" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
    return {ngram: rank for rank, ngram in enumerate(ranked)}


def reference_prediction(text):
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    profile = reference_profile(text, 300)
    distances = []
    for lang in SYLLABLES:
        ranks = reference_profile(
            " ".join(t for t, label in TRAINING_ROWS if label == lang), 1000
        )
        distance = sum(
            abs(ranks[g] - rank) if g in ranks else 1000 for g, rank in profile.items()
        )
        distances.append((distance, lang))
    return min(distances)[1], pytest.approx(
        1 - min(distances)[0] / (1000 * len(profile))
    )


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "fr"), ("123", "it"), ("unlabelled", None)]
    return learn_profiles(
        create_documents_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


def test_predictions_match_reference(spark, profiles):
    bilingual_text = (
        f"{generate_text(1, 100_000, 'es')} {generate_text(1, 150_000, 'de')}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "Жук",
        generate_text(50, 3).upper(),
        generate_text(51, 400, "es"),
        bilingual_text,
    ]
    actual = collect_by_id(
        identify_language(create_documents_df(spark, enumerate(texts)), profiles)
    )
    assert profiles.languages == sorted(SYLLABLES)
    assert [(actual[n].lang_pred, actual[n].score) for n in sorted(actual)] == [
        reference_prediction(text) for text in texts
    ]


def test_filter_keeps_held_out_texts_and_drops_unidentified_texts(spark, profiles):
    held_out = [
        (generate_text(seed, 8, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ] * 2
    unidentified = [
        (text, None)
        for text in (None, "", "1 + 1", "Съешь ещё этих булок", "漢字と仮名")
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, held_out + unidentified, LABELLED_SCHEMA),
        "score",
        "gram",
    )
    actual = filter_identified(docs, profiles).collect()
    assert sorted((row.text, row.lang_pred) for row in actual) == sorted(held_out)
    assert {row.gram for row in actual} == {"mine"}


def test_empty_tables(spark, profiles):
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    assert identify_language(empty_df, profiles).collect() == []
    docs = create_documents_df(spark, [(1, "words"), (2, "123"), (3, None)])
    actual = filter_identified(docs, learn_profiles(empty_df)).collect()
    assert [(row.doc_id, row.lang_pred, row.score) for row in actual] == [(1, "und", 0)]

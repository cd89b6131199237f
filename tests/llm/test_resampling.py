"""Test importance resampling against a pure-Python reference implementation."""

from collections import Counter

import pytest

from loanflow.llm.resampling import (
    BLOCK_BYTES,
    HashedNgramFeatures,
    sample_by_weight,
    fit_importance_model,
    resample,
    with_importance_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_resample

TARGET_TEXTS = [generate_text(n, 80, "de") for n in range(100, 110)] + EDGE_CASE_TEXTS
MIXED_LANGUAGE_DOCS = [
    (n, generate_text(n, 10 + n, "de" if n % 5 == 0 else "en")) for n in range(100)
]


def collect_resampled_rows(spark, rows, target, features, **sample_kwargs):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "weight", "score", "rank", "bucket", "n"
    )
    model = fit_importance_model(
        docs, create_documents_df(spark, enumerate(target)), features
    )
    result = sample_by_weight(
        with_importance_weights(docs, model), seed=2024, **sample_kwargs
    )
    return Counter(map(tuple, result.drop("n_words").collect()))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "features",
    [
        HashedNgramFeatures(1, 1),
        HashedNgramFeatures(1, 3, 97),
        HashedNgramFeatures(2, 2, 1),
    ],
)
def test_edge_case_long_and_duplicate_rows_match_reference(spark, features):
    rows = [
        *MIXED_LANGUAGE_DOCS,
        *MIXED_LANGUAGE_DOCS[40:60],
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, generate_text(1, 30, "de")),
    ]
    rows += [
        (300, "-- " + generate_text(2, 30).upper() + " --"),
        (301, generate_text(3, 100_000)),
    ]
    expected = reference_resample(rows, TARGET_TEXTS, features, percent=45)
    assert (
        collect_resampled_rows(spark, rows, TARGET_TEXTS, features, percent=45)
        == expected
    )


def test_batch_spanning_multiple_blocks_matches_reference(spark):
    rows = [
        *MIXED_LANGUAGE_DOCS[:50],
        (500, generate_text(4, 30) + " " * BLOCK_BYTES),
        *MIXED_LANGUAGE_DOCS[50:],
    ]
    docs = create_documents_df(spark, rows).coalesce(1)
    features = HashedNgramFeatures(1, 1)
    model = fit_importance_model(
        docs, create_documents_df(spark, enumerate(TARGET_TEXTS)), features
    )
    result = sample_by_weight(with_importance_weights(docs, model), seed=2024).drop(
        "n_words"
    )
    assert Counter(map(tuple, result.collect())) == reference_resample(
        rows, TARGET_TEXTS, features
    )


def test_score_ties_are_broken_by_smallest_id(spark):
    schema = "doc_id long, n_words long, n_features long, weight long"
    noise_rows = sample_by_weight(
        create_documents_df(spark, [(n, 20, 20, 0) for n in range(10)], schema)
    ).collect()
    tied_df = create_documents_df(
        spark, [(row.doc_id, 20, 20, -row.score) for row in noise_rows], schema
    )
    ranks = dict(
        sample_by_weight(tied_df, percent=39).select("doc_id", "rank").collect()
    )
    assert ranks == {0: 1, 1: 2, 2: 3} | dict.fromkeys(range(3, 10))


def test_sample_resembles_target_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, MIXED_LANGUAGE_DOCS), "weight"
    )
    sample = resample(
        docs,
        create_documents_df(spark, enumerate(TARGET_TEXTS)),
        HashedNgramFeatures(1, 1),
    )
    assert sample.columns == docs.columns
    assert [(row.doc_id % 5, row.weight) for row in sample.collect()] == [
        (0, "mine")
    ] * 9


@pytest.mark.parametrize(
    ("rows", "target"),
    [([], TARGET_TEXTS), (MIXED_LANGUAGE_DOCS, []), ([(1, None)], [None])],
)
def test_empty_tables(spark, rows, target):
    assert collect_resampled_rows(
        spark, rows, target, HashedNgramFeatures()
    ) == reference_resample(rows, target, HashedNgramFeatures())


def test_rejects_invalid_ngram_range(spark):
    with pytest.raises(ValueError, match="no features"):
        fit_importance_model(
            create_documents_df(spark, []),
            create_documents_df(spark, []),
            HashedNgramFeatures(2, 1),
        )

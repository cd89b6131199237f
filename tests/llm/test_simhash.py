"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest

from loanflow.llm.simhash import (
    drop_near_duplicates,
    with_fingerprints,
    group_fingerprints,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_simhash, reference_duplicate_groups


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        "a\x0bb\x1cc d",
        generate_text(1, 50),
        generate_text(2, 45_000),
    ]
    actual = collect_by_id(
        with_fingerprints(create_documents_df(spark, enumerate(texts)), size)
    )
    assert [actual[n].fingerprint % 2**64 for n in range(len(texts))] == [
        reference_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize("distance, crowd", [(2, 256), (2, 8), (0, 256), (3, 64)])
def test_groups_match_reference_regardless_of_bucket_splitting(
    spark, as_if_large, distance, crowd
):
    rng = random.Random(crowd)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(52, 64)]), rng.randint(0, 4)
        )
        values.append(rng.choice(values[-30:]) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = create_documents_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    actual = group_fingerprints(fingerprints_df, distance, crowd).collect()
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_duplicate_groups(fingerprints, distance)
    assert len(actual) == len(fingerprints)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    assert (
        reference_simhash(text) ^ reference_simhash(f"{text} more")
    ).bit_count() <= 2
    rows = [
        (5, text),
        (3, f"{text} more"),
        (4, text.upper()),
        (None, text),
        (8, other_text),
        (8, other_text),
    ]
    docs = create_documents_df(spark, [*rows, (6, None), (7, " "), (None, "alone")])
    docs = with_conflicting_columns(docs, "fingerprint", "component_id", "text_hash")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row.doc_id, row.fingerprint)
        for row in deduplicated_df.sort("doc_id").collect()
    ] == [(doc_id, "mine") for doc_id in (None, 3, 6, 8)]


def test_empty_table(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []

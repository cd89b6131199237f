"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanflow.llm import repeats
from loanflow.llm.repeats import find_repeats
from loanflow.llm.spans import remove_byte_spans, remove_text_spans
from loanflow.llm.suffixes import (
    longest_previous_factors,
    sort_short_suffixes,
    suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_spans


def collect_spans(df):
    return {
        doc_id: [tuple(span) for span in row.spans]
        for doc_id, row in collect_by_id(df).items()
    }


def generate_overlapping_docs(seed):
    rng = random.Random(seed)
    source = generate_text(seed, 400, "de")
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        source,
        "a" * 700,
        "ab" * 200,
        source[:99],
        source[5:104],
    ]
    for i in range(120):
        start = rng.randrange(len(source))
        substring = source[start : start + rng.choice([30, 95, 99, 100, 101, 140, 400])]
        texts.append(
            f"{generate_text(i, 9)} {substring}{generate_text(-i, 20, 'es')} {source[:90]}"
        )
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_sorts_suffixes(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    size = len(text)
    rows = [
        list(text[start:].encode().ljust(size + 1, b"\xff")) for start in range(size)
    ]
    order, lcp = sort_short_suffixes(np.array(rows, np.uint8), size - np.arange(size))
    expected = [
        max(n for n in range(size - i + 1) if not n or text.find(text[i : i + n]) < i)
        for i in order
    ]
    assert longest_previous_factors(order, lcp).tolist() == expected


@pytest.mark.parametrize("length, crowd", [(100, 1024), (100, 1), (17, 5)])
def test_spans_match_reference_regardless_of_key_splitting(
    spark, as_if_large, length, crowd
):
    rows = generate_overlapping_docs(length + crowd)
    spans_df = find_repeats(create_documents_df(spark, rows), length, crowd)
    assert collect_spans(spans_df) == reference_spans(rows, length)


def test_very_long_text_and_hot_key_spanning_multiple_shards(spark):
    long_text = generate_text(1, 40_000)
    rows = [(0, long_text + long_text[60_000:70_000]), (1, long_text[65_500:65_700])]
    rows += [
        (n, f"{generate_text(n % 400, 3)} {long_text[:95]} {generate_text(n % 7, 9)}")
        for n in range(2, 900)
    ]
    assert collect_spans(
        find_repeats(create_documents_df(spark, rows))
    ) == reference_spans(rows, 100)


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 30)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, other_text),
        (None, text),
        (3, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "version", "key", "start"
    )
    actual = find_repeats(docs).collect()
    assert len(actual) == len(rows)
    assert [(row.doc_id, row.text) for row in actual if row.spans] == [(2, text)] * 2
    assert {(row.version, row.key, row.start, row["a.b"]) for row in actual} == {
        ("mine",) * 4
    }


def test_partial_utf8_character_is_kept_in_bytes_and_dropped_from_text(spark):
    prefix = generate_text(1, 40)
    spans_df = find_repeats(
        create_documents_df(spark, [(1, f"{prefix}é1"), (2, f"{prefix}è2"), (3, None)])
    )
    assert [row.kept for row in remove_byte_spans(spans_df).sort("doc_id").tail(2)] == [
        b"\xa82",
        b"",
    ]
    assert [row.kept for row in remove_text_spans(spans_df).sort("doc_id").tail(2)] == [
        "2",
        "",
    ]


def test_empty_table(spark):
    assert (
        remove_byte_spans(find_repeats(create_documents_df(spark, []))).collect() == []
    )


def test_frequent_passage_does_not_skew_shards(spark, monkeypatch):
    rows = [
        (
            n,
            f"{generate_text(n, 4)} {generate_text(-1, 30)[:120]} {generate_text(n, 4, 'de')}",
        )
        for n in range(3000)
    ]
    max_key_counts = []
    original_split = repeats.split_crowded

    def split_spy(*args):
        keyed_df = original_split(*args)
        key_counts = keyed_df.filter("key IS NOT NULL").groupBy("key").count()
        max_key_counts.extend(key_counts.selectExpr("max(count)").first())
        return keyed_df

    monkeypatch.setattr(repeats, "split_crowded", split_spy)
    actual = repeats.find_repeats(create_documents_df(spark, rows), crowd=200).collect()
    assert {
        row.doc_id: list(map(tuple, row.spans)) for row in actual
    } == reference_spans(rows, 100)
    assert max_key_counts[0] <= 200

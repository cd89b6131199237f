"""Test benchmark overlap detection against a brute-force n-gram search."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanflow.llm.decontamination import SHARD_BYTES, find_contamination
from loanflow.llm.fm_index import NO_SYMBOL, FMIndex
from loanflow.llm.spans import remove_text_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_overlap

ITEM_SCHEMA = "item_id long, text string"


@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(
        st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1, max_size=9
    ),
)
def test_fm_index_finds_all_occurrences(symbols, patterns):
    symbols = [*symbols, 5]
    padded = np.array(
        [pattern + [NO_SYMBOL] * (4 - len(pattern)) for pattern in patterns]
    )
    assert sorted(zip(*FMIndex(np.array(symbols), sample_rate=5).find(padded))) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_overlap_matches_brute_force_for_any_part_size(spark, part_bytes):
    english_text = generate_text(1, 30)
    german_text = generate_text(2, 25, "de")
    items = [
        (9, english_text),
        (9, english_text),
        (10, f"{english_text[60:]} {german_text}"),
        (11, "Tiny, item"),
        (12, None),
    ]
    items += [(13, "?!"), (None, "nameless"), (100, "漢字"), (14, "ha " * 12)]
    nine_words, ten_words = (" ".join(english_text.split()[:n]) for n in (9, 10))
    texts = [
        *EDGE_CASE_TEXTS,
        nine_words,
        ten_words.split()[-1],
        ten_words.upper().replace(" ", "_\n"),
        "ha " * 40,
    ]
    texts += [
        f"{generate_text(3, 9)} {english_text} {german_text} tiny ITEM nameless",
        f"{generate_text(4, 60_000)} {ten_words}",
    ]
    benchmark_df = create_documents_df(spark, items, ITEM_SCHEMA)
    actual = collect_by_id(
        find_contamination(
            create_documents_df(spark, enumerate(texts)), benchmark_df, 10, part_bytes
        )
    )
    assert [
        (actual[n].n_words, actual[n].n_hit, actual[n].item_ids) for n in sorted(actual)
    ] == [reference_overlap(text, items) for text in texts]


def test_multipart_benchmark_scans_documents_once_without_copying(spark, tmp_path):
    items = [(item_id, generate_text(item_id, 14)) for item_id in range(12)]
    oversized_text = f"{items[0][1]} {generate_text(50, 800_000)} {items[11][1]}"
    texts = [
        *(f"{generate_text(-1, 5)} {text}" for _, text in items),
        oversized_text,
        "clean",
    ]
    assert len(oversized_text) > SHARD_BYTES
    create_documents_df(spark, enumerate(texts)).coalesce(1).write.parquet(
        str(tmp_path / "docs")
    )

    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(
        docs_df, create_documents_df(spark, items, ITEM_SCHEMA), part_bytes=200
    ).drop("text")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan"),
        plan.count("EvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {"docs"}
    actual = collect_by_id(result_df)
    assert [
        (actual[n].n_words, actual[n].n_hit, actual[n].item_ids) for n in sorted(actual)
    ] == [reference_overlap(text, items) for text in texts]


def test_merges_and_removes_spans_in_duplicate_rows_with_conflicting_columns(spark):
    rows = [(None, "Öl: red fox, Blue-Jay! and red fox")] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "item_ids", "n_hit", "bucket"
    )
    result_df = find_contamination(
        docs_df,
        create_documents_df(spark, [(1, "red fox"), (2, "blue jay")], ITEM_SCHEMA),
    )
    assert [
        (row.kept, row.n_hit, row.bucket)
        for row in remove_text_spans(result_df).collect()
    ] == [("Öl: ! and ", 6, "mine")] * 2


def test_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, "two words")])
    benchmark_df = create_documents_df(spark, [(1, "words")], ITEM_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    row = find_contamination(docs_df, benchmark_df.limit(0)).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])

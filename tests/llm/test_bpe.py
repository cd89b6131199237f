"""Test BPE encoding and decoding against the `tokenizers` package."""

import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanflow.llm import bpe
from loanflow.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_tokenize, vocabularies

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x1c",
    "'s",
    "'",
    "́",
    "Σ",
    "İ",
    "a",
    "the",
    "7",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a" * 20_001,
    generate_text(1, 900).replace(" ", ""),
    generate_text(2, 30_000, "de"),
    "x",
]

pytestmark = pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    ids = vocabularies(name)[0].encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), vocabularies(name)[0].decode(ids))
    assert list(actual) == [reference_tokenize(name, text) for text in texts]


@pytest.mark.parametrize(
    "first, letters", [("一", 3000), ("ぁ", 80), ("ก", 46), ("a", 26)]
)
def test_long_text_without_spaces_matches_reference_tokenizer(name, first, letters):
    rng = random.Random(1)
    alphabet = [chr(ord(first) + n) for n in range(letters)]
    texts = [
        "".join(rng.choices(alphabet, k=size)) for size in (30, 60, 256, 257, 5000)
    ]
    ids = vocabularies(name)[0].encode(pa.array(texts))
    assert ids.to_pylist() == [reference_tokenize(name, text)[0] for text in texts]


def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    path = bpe.vocabulary_path(name)
    docs_df = create_documents_df(spark, [(None, text) for text in TEXTS])
    docs_df = with_conflicting_columns(docs_df, "token_ids", "decoded", "ids")
    decoded_rows = bpe.decode(bpe.encode(docs_df, path), path).collect()
    round_trip_rows = bpe.round_trip(docs_df, path).collect()
    expected = [reference_tokenize(name, text) for text in TEXTS]
    assert [(row.token_ids, row.decoded) for row in decoded_rows] == expected
    assert [(row.packed_ids, row.decoded, row.ids) for row in round_trip_rows] == [
        (struct.pack(f"<{len(row.token_ids)}I", *row.token_ids), row.decoded, "mine")
        for row in decoded_rows
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(name):
    vocabulary, reference_tokenizer = vocabularies(name)
    decoded = vocabulary.decode(
        pa.array([None, [], [64, None, 999_999, -1, 127]], pa.list_(pa.int32()))
    )
    assert decoded == ["", "", reference_tokenizer.decode([64, 127])]


def test_handles_empty_input_and_rejects_unsupported_vocabulary(spark, tmp_path, name):
    path = bpe.vocabulary_path(name)
    assert bpe.round_trip(create_documents_df(spark, []), path).collect() == []
    unsupported_config = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "pre_tokenizer": None
    }
    (tmp_path / name).write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / name))

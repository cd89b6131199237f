"""Test word splitting and vocabulary lookup against pure-Python equivalents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanflow.llm.words import WHITESPACE, lookup_word_indices, split_words

DISTINCT_WORDS = st.lists(st.text("ab\0é", max_size=2).map(str.encode), unique=True)


@settings(deadline=None)
@given(DISTINCT_WORDS, DISTINCT_WORDS)
def test_lookup_returns_correct_indices_regardless_of_list_sizes(vocabulary, words):
    indices = lookup_word_indices(
        pa.array(vocabulary, pa.binary()), pa.array(words, pa.large_binary())
    )
    assert indices.tolist() == [
        vocabulary.index(word) if word in vocabulary else -1 for word in words
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAÉ \t\n\xa0").map(str.encode), min_size=1))
def test_words_do_not_cross_text_boundaries(texts):
    words = split_words(pa.array(texts, pa.binary()), WHITESPACE)
    expected = [text.lower().split() for text in texts]
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])

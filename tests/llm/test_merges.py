"""Test arbitrary BPE rules against a reference that merges one best-ranked pair at a time."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanflow.llm.merges import MAX_SHORT_WORD_LENGTH, MergeTable, merge_words

NUM_SYMBOLS = 4


def reference_merge(rules, word):
    while candidates := [
        (rank, position, merged)
        for rank, (*pair, merged) in enumerate(rules)
        for position, adjacent_pair in enumerate(pairwise(word))
        if list(adjacent_pair) == pair
    ]:
        _, position, merged = min(candidates)
        word = [*word[:position], merged, *word[position + 2 :]]
    return word


@st.composite
def rule_sets(draw):
    """Draw shuffled rules that each create a new token, plus at most one that may reuse a token."""
    rules = []
    for merged in range(NUM_SYMBOLS, NUM_SYMBOLS + draw(st.integers(0, 12))):
        rules.append(
            (draw(st.integers(0, merged - 1)), draw(st.integers(0, merged - 1)), merged)
        )
    rules += draw(
        st.lists(st.tuples(*[st.integers(0, 2 * NUM_SYMBOLS)] * 3), max_size=1)
    )
    return draw(st.permutations(rules))


@settings(deadline=None)
@given(
    rule_sets(),
    st.lists(st.lists(st.integers(0, NUM_SYMBOLS - 1), min_size=1, max_size=20)),
)
def test_optimized_merging_matches_reference(rules, words):
    words = [*words, [0] * (MAX_SHORT_WORD_LENGTH + 1)]
    symbols = np.concatenate(words).astype(np.int32)
    lengths = np.array([*map(len, words)])
    tokens, counts = merge_words(MergeTable(rules), symbols, lengths)
    actual = [part.tolist() for part in np.split(tokens, np.cumsum(counts)[:-1])]
    assert actual == [reference_merge(rules, word) for word in words]


def test_only_symbols_adjacent_in_a_rule_may_join():
    merges = MergeTable([(0, 1, 4), (4, 2, 5)])
    left, right = np.array([(0, 1), (1, 2), (0, 2), (1, 0), (3, 99)]).T
    assert merges.may_join(left, right).tolist() == [True, True, False, False, False]

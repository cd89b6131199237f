"""Suffix arrays, longest common prefix (LCP) arrays and longest previous factors."""

import numpy as np

from loanflow.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only 0.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the tied suffixes.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] << 32 | rank[np.minimum(starts + prefix_length, size - 1)]
        key_order = np.argsort(keys)
        starts = starts[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length *= 2
    return order


def sort_short_suffixes(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for suffixes given as byte rows padded past `lengths`.

    `lcp[i]` is the length of the common prefix of sorted suffixes `i` and `i - 1`.
    """
    order = np.argsort(suffixes.view(f"V{suffixes.shape[1]}").ravel(), kind="stable")
    suffixes = suffixes.take(order, axis=0)
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.concatenate([[0], lcp])


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix that also starts earlier.

    The best earlier match is the nearest suffix on either side with a smaller position
    (Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications",
    2008). Factors shorter than `min_length` are pruned and reported as 0.
    """
    left_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses pointer jumping to skip larger positions, tracking the minimum LCP along the path.
    """
    pointers = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return match_lengths * (match_lengths >= min_length)

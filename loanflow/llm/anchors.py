"""Content-defined anchors for grouping identical text windows across a corpus.

A window's anchor is the position with the minimum hash among its first few positions (Schleimer
et al., "Winnowing", 2003). Identical windows select the same anchor, as do most adjacent windows,
so a text has far fewer anchors than windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanflow.llm.arrays import run_start_mask

MIN_WINDOW_BYTES = 16
MAX_ANCHOR_CANDIDATES = 64
CHUNK_BYTES = 1 << 16
POSITION_MASK = np.uint64(2 * CHUNK_BYTES - 1)
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of `windows` consecutive windows that share an anchor at byte offset `start + lead`.

    `key` hashes the bytes, starting at the anchor, that are common to all windows with that anchor.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray


def count_anchor_candidates(window: int) -> int:
    """Return the candidate count: a power of two that leaves a third of the window for the key."""
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"matches must be at least {MIN_WINDOW_BYTES} bytes long")
    return min(MAX_ANCHOR_CANDIDATES, 1 << (2 * window // 3).bit_length() - 1)


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs chunk by chunk, covering every window contained in a single text."""
    num_candidates = count_anchor_candidates(window)
    boundaries = np.union1d(offsets, offsets - window + 1)
    for chunk_start in range(0, len(data) - window + 1, CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + CHUNK_BYTES + window - 1]
        num_windows = len(chunk) - window + 1
        ngrams = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,))
        min_hashes = _sliding_min_hashes(
            ngrams[: num_windows + num_candidates - 1], num_candidates
        )
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + num_windows]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        anchors = (min_hashes[run_starts] & POSITION_MASK).astype(np.int64)
        text_indices = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        runs = AnchorRuns(
            text=text_indices,
            start=chunk_start + run_starts - offsets[text_indices],
            windows=np.diff(run_starts, append=num_windows),
            lead=anchors - run_starts,
            key=_hash_substrings(ngrams, anchors, window - num_candidates + 1),
        )
        in_bounds = chunk_start + run_starts + window <= offsets[text_indices + 1]
        yield AnchorRuns(*(column[in_bounds] for column in runs))


def _sliding_min_hashes(ngrams: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum hash over `width` positions, with its position in the low bits."""
    min_hashes = (ngrams * HASH_MULTIPLIER & ~POSITION_MASK) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    for level in range(width.bit_length() - 1):
        min_hashes = np.minimum(min_hashes[: -(1 << level)], min_hashes[1 << level :])
    return min_hashes


def _hash_substrings(ngrams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ ngrams[starts + offset]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)

"""Vectorized byte-pair encoding (BPE) merges over batches of words, using contiguous rank arrays."""

import heapq

import numpy as np

from loanflow.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

MAX_SHORT_WORD_LENGTH = 256
NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE lookup table of sorted token id `pairs` and `ranks`. `makes` maps rank to merged token.

    Rules are (left, right, merged) ids in priority order. `bridges` is a boolean matrix, indexed by
    the left token's last symbol and the right token's first, marking where any rule could apply.
    """

    def __init__(self, rules: list[tuple[int, int, int]]):
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        pairs, ranks = np.unique(left << 32 | right, return_index=True)
        self.pairs = np.append(pairs, np.iinfo(np.int64).max)
        self.ranks = np.append(ranks, NO_MERGE).astype(np.int32)
        self.makes = merged.astype(np.int32)
        self.rank_of = dict(zip(pairs.tolist(), ranks.tolist()))
        self.ending = _index_edge_symbols(merged, right, left)
        self.beginning = _index_edge_symbols(merged, left, right)
        self.bridges = np.zeros((self.ending.max() + 1, self.beginning.max() + 1), bool)
        self.bridges[self.ending[left], self.beginning[right]] = True

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent symbols could end up in the same token."""
        left_edges = self.ending.take(left, mode="clip")
        return self.bridges[left_edges, self.beginning.take(right, mode="clip")]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NO_MERGE` if no rule matches."""
        pairs = np.asarray(left, np.int64) << 32 | right
        idx = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[idx] == pairs, self.ranks[idx], NO_MERGE)


def _index_edge_symbols(
    merged: np.ndarray, outer: np.ndarray, inner: np.ndarray
) -> np.ndarray:
    """Map each token to a dense index of its first or last symbol, inherited from `outer` on merge.

    Only the edge symbols of `inner` tokens lie on a merge boundary; all others, and the trailing
    sentinel, map to 0. If the rules give a token conflicting edge symbols, every token maps to 0.
    """
    edge_symbols = np.arange(np.max([merged, outer, inner], initial=0) + 2)
    edge_symbols[merged] = outer
    for _ in range(len(edge_symbols).bit_length()):
        edge_symbols = edge_symbols[edge_symbols]
    indices = np.zeros(len(edge_symbols), np.int32)
    if np.array_equal(edge_symbols[merged], edge_symbols[outer]):
        used_symbols = np.unique(edge_symbols[inner])
        indices[used_symbols] = np.arange(1, len(used_symbols) + 1)
    return indices[edge_symbols]


def merge_words(
    merges: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE to the words' concatenated symbol ids, returning token ids and per-word counts.

    Words are first split at boundaries that no merge can cross. This leaves the result unchanged
    and breaks up the long runs found in scripts written without spaces.
    """
    offsets = lengths_to_offsets(lengths)
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~merges.may_join(symbols[:-1], symbols[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens, counts = _merge_whole_words(merges, symbols, np.diff(boundaries))
    return tokens, segment_sums(counts, np.diff(np.searchsorted(boundaries, offsets)))


def _merge_whole_words(
    merges: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to each word without splitting it further.

    Short words with the same number of parts are batched into one matrix, with a parallel matrix
    of adjacent-pair ranks. Each iteration merges the lowest-ranked pair in every row and updates
    the ranks on either side. Those rows are then batched with the words that are one part shorter.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    tokens, counts = symbols.copy(), lengths.copy()
    max_width = lengths.max(initial=1, where=lengths <= MAX_SHORT_WORD_LENGTH)
    word_ids = np.empty(0, np.int64)
    parts = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 0, -1):
        new_word_ids = np.flatnonzero(lengths == width)
        new_parts = symbols[starts[new_word_ids, None] + np.arange(width)]
        word_ids = np.concatenate([word_ids, new_word_ids])
        parts = np.concatenate([parts, new_parts])
        ranks = np.concatenate(
            [ranks, merges.rank(new_parts[:, :-1], new_parts[:, 1:])]
        )
        done = ranks.min(axis=1, initial=NO_MERGE) == NO_MERGE
        tokens[starts[word_ids[done], None] + np.arange(width)] = parts[done]
        counts[word_ids[done]] = width
        if width > 1:
            word_ids, (parts, ranks) = word_ids[~done], _merge_lowest_rank(
                merges, parts[~done], ranks[~done]
            )
    for word_id in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
        merged = _merge_long_word(
            merges, symbols[starts[word_id] :][: lengths[word_id]]
        )
        tokens[starts[word_id] :][: len(merged)], counts[word_id] = merged, len(merged)
    return tokens[concat_ranges(starts, counts)], counts


def _merge_lowest_rank(
    merges: MergeTable, parts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows = np.arange(len(parts))
    merge_cols = ranks.argmin(axis=1)
    merged = merges.makes[ranks[rows, merge_cols]]
    parts = _drop_cell_per_row(parts, merge_cols)
    ranks = _drop_cell_per_row(ranks, merge_cols)
    parts[rows, merge_cols] = merged
    for adjacent_cols in (merge_cols - 1, merge_cols):
        in_bounds = (adjacent_cols >= 0) & (adjacent_cols < ranks.shape[1])
        row = rows[in_bounds]
        col = adjacent_cols[in_bounds]
        ranks[row, col] = merges.rank(parts[row, col], parts[row, col + 1])
    return parts, ranks


def _drop_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at `columns[i]` removed from each row `i`."""
    n_rows, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(n_rows, width - 1)


def _merge_long_word(merges: MergeTable, symbols: np.ndarray) -> list[int]:
    """Apply merges in the same rank order using a heap, since scanning a long word is quadratic."""
    parts, size = symbols.tolist(), len(symbols)
    ranks = [*merges.rank(symbols[:-1], symbols[1:]).tolist(), NO_MERGE]
    get_rank = merges.rank_of.get
    get_merged_token = merges.makes.item
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))
    heap = sorted((rank, left) for left, rank in enumerate(ranks))
    while heap[0][0] != NO_MERGE:
        rank, left = heapq.heappop(heap)
        if ranks[left] != rank:
            continue
        right = next_idx[left]
        parts[left], parts[right] = get_merged_token(rank), None
        ranks[left] = ranks[right] = NO_MERGE
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for idx in (prev_idx[left], left):
            if idx >= 0 and next_idx[idx] < size:
                ranks[idx] = get_rank(parts[idx] << 32 | parts[next_idx[idx]], NO_MERGE)
                heapq.heappush(heap, (ranks[idx], idx))
    return [part for part in parts if part is not None]

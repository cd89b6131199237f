"""An FM-index (Ferragina and Manzini, 2000) over a single shard, with vectorized batch queries."""

import numpy as np

from loanflow.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from loanflow.llm.suffixes import suffix_array

SAMPLE_RATE = 16
# Padding value for the shorter patterns in a batch.
NO_SYMBOL = -1


class RankBitVector:
    """A bit vector supporting rank queries: the number of set bits before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree for rank queries over a large alphabet, with one bit vector per level.

    Uses the layout from Claude and Navarro, "The Wavelet Matrix" (2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_set = (symbols & 1 << shift) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self.levels.append((shift, RankBitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])
        self.leaf_start = np.full(alphabet_size, len(symbols))
        np.minimum.at(self.leaf_start, symbols, np.arange(len(symbols)))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for shift, bits, num_zeros in self.levels:
            ones_before = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, num_zeros + ones_before, positions - ones_before
            )
        return positions - self.leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, num_zeros in self.levels:
            is_set = bits.at(positions)
            ones_before = bits.rank(positions)
            symbols = symbols * 2 + is_set
            positions = np.where(
                is_set, num_zeros + ones_before, positions - ones_before
            )
        return symbols, positions - self.leaf_start[symbols]


class FMIndex:
    """An index of positive symbols, stored as a Burrows-Wheeler transform and sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_starts = suffix_array(symbols)
        self.first_row = lengths_to_offsets(np.bincount(symbols))
        self.preceding = WaveletTree(
            symbols[suffix_starts - 1], len(self.first_row) - 1
        )
        is_sampled = suffix_starts % sample_rate == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_starts[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in `patterns` and the start position of every match."""
        low, high = self._search(patterns)
        return segment_ids(high - low), self._locate(concat_ranges(low, high - low))

    def _search(self, patterns: np.ndarray) -> np.ndarray:
        """Find each pattern's suffix array range using backward search."""
        bounds = np.zeros((2, len(patterns)), np.int64)
        bounds[1] = self.first_row[-1]
        for column in patterns.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (column != NO_SYMBOL))
            symbols = column[active]
            ranks = self.preceding.rank(symbols, bounds[:, active])
            bounds[:, active] = self.first_row[symbols] + ranks
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to sequence positions by following the LF mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.preceding.access(rows[~is_sampled])
            rows = self.first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

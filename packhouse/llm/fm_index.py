"""An FM-index over one shard of integer symbols, with vectorized search for many patterns.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Claude and
Navarro, "The wavelet matrix" (2012), for the level-wise layout of the wavelet tree.
"""

from __future__ import annotations

import numpy as np

from packhouse.functions.ragged import bounds_of


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree for rank queries over a symbol sequence, with one bit vector per level.

    Levels split on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(max(1, int(symbols.max()).bit_length())):
            goes_right = symbols & (1 << bit) != 0
            self._levels.append(BitVector(goes_right))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each query, count all smaller symbols plus the equal symbols before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            goes_right = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            n_ones = level.rank(positions)
            positions = np.where(goes_right, level.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols.astype(np.int32), np.int32(0))
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._largest = int(text.max())
        self._first_rows = bounds_of(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[start : start + length]``.

        Returns the first matching suffix array row and the number of matches for each pattern.
        """
        n_unknown = bounds_of((symbols <= 0) | (symbols > self._largest))
        active = np.flatnonzero(n_unknown[starts] == n_unknown[starts + lengths])
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1, active] = self._size
        for n_matched in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            if n_matched:
                rows[:, active] = self._preceding.sorted_rank(
                    rows[:, active], next_symbols
                )
            else:
                rows[:, active] = (
                    self._first_rows[next_symbols],
                    self._first_rows[next_symbols + 1],
                )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that
    are still tied.
    """
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        starts, keys = suffixes[tied][order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes

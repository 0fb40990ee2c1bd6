"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with batched phrase search."""

import numpy as np

from wardlake.llm.chunks import sizes_to_bounds, ranges, run_starts

END = 0
PADDING = -1
SAMPLE_INTERVAL = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    rank = symbols.astype(np.int64)
    order, tied = np.arange(size), np.arange(size)
    prefix_length = 1
    while tied.size:
        suffixes = order[tied]
        keys = (
            rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order


class RankedBits:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A level-wise wavelet tree, with one bit vector for all nodes of a level.

    It branches on the least significant bit first, so the symbols are stably sorted after the last
    level. A traversal therefore ends at a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's rank at its position plus the count of all smaller symbols.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for bit, level in enumerate(self._levels):
            n_ones = level.rank(positions)
            go_right = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            positions = np.where(go_right, level.zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, END).astype(np.int32)
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase row index and text position of every occurrence of every phrase.

        Each row of `phrases` contains symbols from the text, right-padded with `PADDING`.
        """
        low, high = self._backward_search(phrases)
        counts = high - low
        return np.repeat(np.arange(len(phrases)), counts), self._locate(
            ranges(low, counts)
        )

    def _backward_search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._sampled.zeros + len(self._samples))
        for column in phrases.T[::-1]:
            active = np.flatnonzero((column != PADDING) & (low < high))
            low[active] = self._transform.sorted_rank(low[active], column[active])
            high[active] = self._transform.sorted_rank(high[active], column[active])
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by LF-mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions

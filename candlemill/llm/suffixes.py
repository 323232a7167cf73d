"""Suffix array construction and binary search for a single shard."""

from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import run_start_mask

SENTINEL = 0


def sort_stably(keys: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of `keys` and the sorted keys. All keys must be less than `upper_bound`."""
    index_bits = len(keys).bit_length()
    if upper_bound << index_bits >= 2**63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Sorting keys with their index packed into the low bits is several times faster than an argsort.
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


def tied_row_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a mask of run starts, return a mask of the rows in runs longer than one row."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling on the suffixes that are still tied.

    `symbols` must end with `SENTINEL`. Sentinels are treated as distinct, with earlier ones sorting first.
    """
    size = len(symbols)
    prefixes, base, depth = _encode_prefixes(symbols)
    suffixes, prefixes = sort_stably(prefixes, base**depth)
    is_run_start = run_start_mask(prefixes) | (prefixes % base == SENTINEL)
    rank = np.empty(size, np.int64)
    positions, starts = np.arange(size), suffixes
    while len(positions):
        run_ranks = np.maximum.accumulate(positions * is_run_start)
        rank[starts] = run_ranks
        tied = np.flatnonzero(tied_row_mask(is_run_start))
        positions, starts = positions[tied], starts[tied]
        order, keys = sort_stably(
            run_ranks[tied] * size + rank[starts + depth], size * size
        )
        suffixes[positions] = starts = starts[order]
        is_run_start = run_start_mask(keys)
        depth *= 2
    return suffixes


def _encode_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Encode each suffix's prefix as an integer, zero-padded after a sentinel. Return the codes, base and width."""
    base = int(symbols.max(initial=1)) + 1
    width = max(1, int((62 - len(symbols).bit_length()) / np.log2(base)))
    symbols = symbols.astype(np.int64)
    is_not_sentinel = symbols != SENTINEL
    prefixes = symbols
    for digit in range(1, width):
        prefixes = symbols * base**digit + np.roll(prefixes, -1) * is_not_sentinel
    return prefixes, base, width


@dataclass(frozen=True)
class SuffixIndex:
    """A shard's symbols with their suffix array."""

    symbols: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixIndex":
        return cls(symbols, suffix_array(symbols))

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each range of suffixes sharing a prefix of length `depth` to those whose next symbol is its target."""
        low = self._first_at_least(low, high, depth, targets)
        return low, self._first_at_least(low, high, depth, targets + 1)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

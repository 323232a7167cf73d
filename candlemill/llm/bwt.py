"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017), it derives longest common prefix (LCP) lengths from the
pass in which two rows diverge, and skips resolved rows in later passes. It uses only the transforms, never the texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import run_start_mask, sizes_to_offsets
from candlemill.llm.suffixes import SENTINEL, tied_row_mask, sort_stably, suffix_array

# The 256 byte values, each shifted up by one, plus the sentinel.
_ALPHABET_SIZE = 257
_DEFAULT_STRIDE = 20


class ShardBWT(NamedTuple):
    """The preceding symbol and start position of each suffix of a shard, in sorted suffix order."""

    preceding: np.ndarray
    starts: np.ndarray


class MergedBWT(NamedTuple):
    """`rows` indexes the concatenated shards in merged order; `common` is each row's LCP with the previous row."""

    rows: np.ndarray
    common: np.ndarray


def to_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode byte strings as sentinel-terminated symbol sequences. Return the symbols and updated offsets."""
    return np.insert(
        data.astype(np.uint16) + 1, offsets[1:], SENTINEL
    ), offsets + np.arange(len(offsets))


def build_bwt(symbols: np.ndarray) -> ShardBWT:
    """Build the BWT of one shard."""
    starts = suffix_array(symbols)
    return ShardBWT(symbols[starts - 1], starts)


def merge_bwts(
    shards: Sequence[np.ndarray], depth: int, stride: int | None = None
) -> MergedBWT:
    """Merge the shards' BWT rows, ordering them by the first `depth` symbols of their suffixes.

    Given rows sorted by their first h symbols, a stable sort on their preceding symbols followed by LF-mapping over
    those symbols extends the sorted prefix by that many. Each pass extends it by `stride` symbols, which must
    divide `depth`. LCP lengths are rounded down to a multiple of `stride` and capped at `depth`.
    """
    num_rows = sum(map(len, shards))
    stride = stride or max(
        width for width in range(1, _DEFAULT_STRIDE + 1) if depth % width == 0
    )
    if depth % stride:
        raise ValueError("the stride must divide the depth")
    context, num_contexts, has_sentinel, lf = _lf_mapping_power(
        _build_lf_mapping(shards), stride
    )

    inverse_lf = np.empty(num_rows, np.int64)
    inverse_lf[lf] = np.arange(num_rows)
    interleave, prefixes = sort_stably(context[inverse_lf], num_contexts)
    is_block_start = run_start_mask(prefixes) | has_sentinel[inverse_lf[interleave]]
    lcp = np.where(is_block_start, 0, depth)

    is_active = np.ones(num_rows, bool)
    positions = np.arange(num_rows)
    rows = interleave.copy()
    for prefix_length in range(stride, depth, stride):
        is_tied = tied_row_mask(is_block_start)
        resolved = np.flatnonzero(~is_tied)
        interleave[positions[resolved]] = rows[resolved]
        is_active[rows[resolved]] = False

        # The successors of active rows were all active in the previous pass, so they are still in `rows`.
        predecessors = lf[rows]
        sources = np.flatnonzero(is_active[predecessors])
        sources = sources[sort_stably(context[rows[sources]], num_contexts)[0]]
        is_split = run_start_mask(np.cumsum(is_block_start, dtype=np.int32)[sources])

        rows = predecessors[sources]
        positions = positions[is_tied]
        is_block_start = is_block_start[is_tied]
        lcp[positions[is_split & ~is_block_start]] = prefix_length
        is_block_start |= is_split
    interleave[positions] = rows
    return MergedBWT(interleave, lcp)


class _LFMapping(NamedTuple):
    """Per row, `context` encodes the preceding symbols as an id below `kinds`; `back` is the row where they start."""

    context: np.ndarray
    kinds: int
    has_stop: np.ndarray
    back: np.ndarray


def _build_lf_mapping(shards: Sequence[np.ndarray]) -> _LFMapping:
    """Map the n-th occurrence of each symbol in a BWT to the n-th suffix that starts with that symbol."""
    preceding = np.concatenate(shards)
    lf = np.empty(len(preceding), np.int64)
    for shard, first_row in zip(
        shards, sizes_to_offsets([len(shard) for shard in shards])
    ):
        lf[np.argsort(shard, kind="stable") + first_row] = np.arange(
            first_row, first_row + len(shard)
        )
    return _LFMapping(
        preceding.astype(np.int64), _ALPHABET_SIZE, preceding == SENTINEL, lf
    )


def _lf_mapping_power(base: _LFMapping, stride: int) -> _LFMapping:
    if stride == 1:
        return base
    half = _lf_mapping_power(base, stride // 2)
    return (
        _compose_lf_mappings(_compose_lf_mappings(half, half), base)
        if stride % 2
        else _compose_lf_mappings(half, half)
    )


def _compose_lf_mappings(first: _LFMapping, second: _LFMapping) -> _LFMapping:
    """Apply `first`, then `second`. Symbols after a sentinel belong to another string and are zeroed out."""
    if first.kinds * second.kinds << len(first.back).bit_length() >= 2**63:
        first, second = (
            (_renumber_contexts(first),) * 2
            if first is second
            else (_renumber_contexts(first), second)
        )
    is_terminated = second.has_stop[first.back]
    context = second.context[first.back] * first.kinds + first.context * ~is_terminated
    return _LFMapping(
        context,
        first.kinds * second.kinds,
        is_terminated | first.has_stop,
        second.back[first.back],
    )


def _renumber_contexts(mapping: _LFMapping) -> _LFMapping:
    """Replace context ids with their dense ranks to free up bits in the sort key."""
    order, sorted_contexts = sort_stably(mapping.context, mapping.kinds)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(run_start_mask(sorted_contexts)) - 1
    return mapping._replace(context=ranks, kinds=len(ranks))

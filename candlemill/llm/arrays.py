"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

import numpy as np


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each of `positions`."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each pair of `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of `columns` differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping intervals with the same `keys`. Return the sorted starts, ends and keys."""
    order = np.lexsort((starts, *reversed(keys)))
    starts, ends, keys = starts[order], ends[order], [key[order] for key in keys]
    is_run_start = run_start_mask(*keys)
    # Offset each group past the previous one, so a single running maximum works across all groups.
    group_offsets = np.cumsum(is_run_start) * (int(ends.max(initial=0)) + 1)
    is_run_start[1:] |= (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return (
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
        *[key[run_starts] for key in keys],
    )

"""Minimizer anchors for grouping identical byte windows without enumerating every window.

A window's anchor is the hash of one of its shorter substrings, selected by content alone (a minimizer, as in
Schleimer et al., "Winnowing", 2003). Identical windows always share an anchor, and adjacent windows usually do.
"""

from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import run_start_mask, segment_ids_at, concat_ranges
from candlemill.llm.texts import extend_hash

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class AnchorRuns(NamedTuple):
    """Runs of windows in a `text` that start at positions [`first`, `end`) and share an `anchor`.

    Windows in a run are distinct unless `recurs` is set, meaning the anchor's substring repeats within the run.
    """

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Assign every window of `window` bytes in the texts to exactly one run of at most `window` windows."""
    if len(data) < window:
        return AnchorRuns(*np.empty((4, 0), np.int64), np.empty(0, bool))
    hashes = _substring_hashes(data, anchor_bytes)
    anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(anchors)] = run_start_mask(anchors)
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)

    # Split long runs, since repetitive text (e.g. a line of dashes) has the same anchor throughout.
    run_counts = -(-np.diff(boundaries) // window)
    starts = np.repeat(boundaries[:-1], run_counts) + window * concat_ranges(
        np.zeros_like(run_counts), run_counts
    )
    ends = np.append(starts[1:], len(data))
    text_ids = segment_ids_at(offsets, starts)
    in_bounds = starts < start_limits[text_ids]
    text_ids = text_ids[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    ending_in_anchor = np.flatnonzero(hashes[window - anchor_bytes :] == anchors)
    recurs = np.searchsorted(ending_in_anchor, ends) > np.searchsorted(
        ending_in_anchor, starts + 1
    )
    return AnchorRuns(
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
        anchors[starts].view(np.int64),
        recurs,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining the hashes of substrings half as long."""
    span = _WORD_BYTES if length >= _WORD_BYTES else 1
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,))
    hashes = words.astype(np.uint64) * _HASH_MULTIPLIER
    while span < length:
        shift = min(span, length - span)
        hashes = extend_hash(hashes[:-shift], hashes[shift:])
        span += shift
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = np.minimum(values[:-shift], values[shift:])
        span += shift
    return values

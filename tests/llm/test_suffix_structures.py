from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import bwt
from candlemill.llm.anchors import find_anchor_runs
from candlemill.llm.arrays import merge_intervals
from candlemill.llm.suffixes import sort_stably, suffix_array
from candlemill.llm.texts import flatten

byte_strings = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"ab", b"aaaaaaa", b"abcdefghijkl"]), max_size=10
).map(b"".join)
byte_string_lists = st.lists(byte_strings, min_size=1, max_size=5)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


def encode_symbols(texts: list[bytes]) -> np.ndarray:
    return bwt.to_symbols(*flatten(pa.array(texts, pa.binary())))[0]


def suffixes_of(texts: list[bytes]) -> list[bytes]:
    return [text[start:] for text in texts for start in range(len(text) + 1)]


@hypothesis_settings
@given(byte_string_lists)
def test_suffix_array_matches_naive_sort(texts):
    suffixes = suffixes_of(texts)
    assert suffix_array(encode_symbols(texts)).tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )


@hypothesis_settings
@given(
    st.lists(byte_string_lists, min_size=1, max_size=4),
    st.integers(1, 15),
    st.integers(1, 12),
)
def test_merge_bwts_matches_sorting_all_suffixes(shards, stride, passes):
    depth = stride * passes
    transforms = [bwt.build_bwt(encode_symbols(texts)) for texts in shards]
    rows = [
        suffixes[start][:depth]
        for suffixes, shard in zip(map(suffixes_of, shards), transforms)
        for start in shard.starts
    ]
    merged = bwt.merge_bwts([shard.preceding for shard in transforms], depth, stride)
    assert merged.rows.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    rows.sort()
    assert merged.common.tolist() == [
        len(commonprefix(pair)) // stride * stride for pair in zip([b"", *rows], rows)
    ]


@hypothesis_settings
@given(byte_string_lists, st.integers(1, 20), st.integers(0, 12))
def test_each_window_has_one_content_defined_anchor(texts, anchor_bytes, extra_bytes):
    window_bytes = anchor_bytes + extra_bytes
    seen = []
    anchors = {}
    runs = find_anchor_runs(
        *flatten(pa.array(texts, pa.binary())), window_bytes, anchor_bytes
    )
    for text_idx, first, end, anchor, may_repeat in zip(*runs):
        assert 0 < end - first <= window_bytes
        assert (
            may_repeat
            or len(
                {
                    texts[text_idx][start : start + window_bytes]
                    for start in range(first, end)
                }
            )
            == end - first
        )
        for start in range(first, end):
            seen.append((text_idx, start))
            assert (
                anchors.setdefault(
                    texts[text_idx][start : start + window_bytes], anchor
                )
                == anchor
            )
    assert seen == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - window_bytes + 1)
    ]


def test_stable_sort_handles_keys_too_wide_to_pack_with_index():
    for limit in (4, 2**62):
        assert [
            part.tolist() for part in sort_stably(np.array([3, 1, 3, 0]), limit)
        ] == [[3, 1, 0, 2], [0, 1, 3, 3]]


def test_intervals_merge_only_within_same_key():
    merged = merge_intervals(
        np.array([5, 0, 2, 9, 0]), np.array([8, 5, 3, 10, 1]), np.array([1, 1, 1, 1, 2])
    )
    assert list(zip(*merged)) == [(0, 8, 1), (9, 10, 1), (0, 1, 2)]

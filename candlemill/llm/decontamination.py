"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then looked up, extending the match one word at a time until it fails. This yields the longest
exact matches and all their positions. Documents are never shuffled, so duplicates cause no skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from candlemill.llm.arrays import (
    sizes_to_offsets,
    segment_ids_at,
    segment_ids,
    concat_ranges,
    merge_intervals,
)
from candlemill.llm.rows import nest_row, unnest_row, encode_utf8
from candlemill.llm.suffixes import SENTINEL, SuffixIndex
from candlemill.llm.texts import apply_text_udf, split_words
from candlemill.sources.scratch import materialize

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_MATCH_SCHEMA = "n_words long, longest_match long, matches array<struct<start: long, end: long, item_id: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**22,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark`, which has `item_id` and `text` columns.

    Words are runs of digits, letters and non-ASCII characters; ASCII letters are case-insensitive. A match is
    `window` consecutive words of an item, or all words of a shorter item. Items without words never match. Items
    with the same id are treated as one, and items with a null id produce matches but are omitted from `items`.

    - `matches`: the word ranges [`start`, `end`) covered by each item
    - `longest_match`: the length in words of the longest exact match, or 0
    - `n_words`, `n_hit`: the total and matched word counts
    - `items`: the ids of the matched items, sorted as strings
    - `contaminated`: whether the document has any match

    The benchmark is broadcast in blocks of about `block_bytes`, with one pass over the documents per block.
    """
    return unnest_row(
        _search_benchmark(docs, benchmark, window, shard_bytes, block_bytes),
        *_summarize_matches(col("found"))
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**22,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, unchanged."""
    return unnest_row(
        _search_benchmark(docs, benchmark, window, shard_bytes, block_bytes).filter(
            "found.longest_match = 0"
        )
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")

    def build_search_column(items: _Items) -> Column:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(vars(items))

        def search_texts(texts: pa.Array) -> dict:
            return _search_shard(texts, _Items(**broadcast_items.value), window)

        return apply_text_udf(search_texts, _MATCH_SCHEMA, chunk_bytes=shard_bytes)

    search_cols = map(
        build_search_column, _iter_benchmark_blocks(benchmark, block_bytes)
    )
    df = nest_row(docs, next(search_cols).alias("found"))
    for search_col in search_cols:
        merged = struct(
            "found.n_words",
            greatest("found.longest_match", "more.longest_match").alias(
                "longest_match"
            ),
            concat("found.matches", "more.matches").alias("matches"),
        )
        df = (
            materialize(df)
            .select("*", "row.text")
            .withColumn("more", search_col)
            .select("row", merged.alias("found"))
        )
    return df


def _summarize_matches(result: Column) -> list[Column]:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end"])
        covered_words = acc["words"] + max_end - greatest(acc["reach"], match["start"])
        return struct(covered_words.alias("words"), max_end.alias("reach"))

    matches = sort_array(result["matches"])
    return [
        result["n_words"].alias("n_words"),
        aggregate(
            matches, expr("struct(0L AS words, 0L AS reach)"), accumulate_coverage
        )["words"].alias("n_hit"),
        sort_array(array_distinct(array_compact(matches["item_id"]))).alias("items"),
        (result["longest_match"] > 0).alias("contaminated"),
        result["longest_match"].alias("longest_match"),
        matches.alias("matches"),
    ]


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items, encoded as sentinel-terminated sequences of word ids from its own `vocabulary`."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> "_Items":
        return cls(ids, *_encode_words(texts))

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the items with another vocabulary, mapping out-of-vocabulary words to the sentinel."""
        word_ids = pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
        return np.append(SENTINEL, word_ids)[self.symbols]

    def least_match(self, window: int) -> np.ndarray:
        """Return the minimum match length, in words, for each suffix."""
        min_lengths = np.full(len(self.symbols), window)
        min_lengths[self.offsets[:-1]] = np.minimum(np.diff(self.offsets) - 1, window)
        return min_lengths


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_Items]:
    items_df = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length("text") + coalesce(octet_length("item_id"), lit(0)))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        yield _Items.of(
            block["item_id"].combine_chunks(), block["text"].combine_chunks()
        )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the texts as sentinel-terminated sequences of 1-based word ids, and their offsets."""
    words, offsets = split_words(texts, _SEPARATORS, lower=True)
    encoded = words.dictionary_encode()
    symbols = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], SENTINEL)
    return encoded.dictionary, symbols, offsets + np.arange(len(offsets))


def _search_shard(texts: pa.Array, items: _Items, window: int) -> dict:
    vocabulary, symbols, offsets = _encode_words(texts)
    max_lengths, (starts, ends, item_idx) = _find_matches(
        SuffixIndex.of(symbols), items.spelled_in(vocabulary), items, window
    )
    starts, ends, doc_idx, item_idx = merge_intervals(
        starts, ends, segment_ids_at(offsets, starts), item_idx
    )
    fields = {
        "start": starts - offsets[doc_idx],
        "end": ends - offsets[doc_idx],
        "item_id": items.ids.take(item_idx),
    }
    match_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    return {
        "n_words": np.diff(offsets) - 1,
        "longest_match": np.maximum.reduceat(max_lengths, offsets[:-1]),
        "matches": pa.ListArray.from_arrays(
            match_offsets, pa.record_batch(fields).to_struct_array()
        ),
    }


def _find_matches(
    index: SuffixIndex, queries: np.ndarray, items: _Items, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest match length at each shard position, and the start, end and item of each matched window."""
    min_lengths = items.least_match(window)
    item_idx = segment_ids(items.offsets)
    max_lengths = np.zeros(len(index.symbols), np.int64)
    windows = [np.empty((3, 0), np.int64)]
    active = np.flatnonzero(queries != SENTINEL)
    low = np.zeros(len(active), np.int64)
    high = np.full(len(active), len(max_lengths))
    depth = 0
    while len(active):
        low, high = index.narrow(low, high, depth, queries[active + depth])
        depth += 1
        intervals = np.stack((low, high - low, item_idx[active]))
        has_match = low < high
        # Suffixes with a common prefix share an interval, so deduplicate the intervals.
        starts, sizes = np.unique(
            intervals[:2, has_match & (min_lengths[active] <= depth)], axis=1
        )
        max_lengths[index.suffixes[concat_ranges(starts, sizes)]] = depth
        starts, sizes, matched_items = np.unique(
            intervals[:, has_match & (min_lengths[active] == depth)], axis=1
        )
        positions = index.suffixes[concat_ranges(starts, sizes)]
        windows.append(
            np.stack((positions, positions + depth, np.repeat(matched_items, sizes)))
        )
        can_extend = has_match & (queries[active + depth] != SENTINEL)
        active = active[can_extend]
        low = low[can_extend]
        high = high[can_extend]
    return max_lengths, np.concatenate(windows, axis=1)

"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A single merge over the whole corpus would shuffle every suffix once per refinement pass, so the corpus is first
partitioned into groups that can be merged independently:

1. Every window of `min_bytes` has an anchor, and equal windows have equal anchors. A window with a unique anchor
   cannot be a duplicate. Every other window is routed to its anchor's bucket (the `home` column), which identifies a
   block of one document containing the anchor. The windows of a copied passage share a bucket, so they are shuffled
   as one region of text.
2. Each group of buckets is split into shards, a BWT is built per shard, and the BWTs are merged by interleave
   refinement. Merged rows with a common prefix of `min_bytes` form an interval, in which all but the earliest are
   duplicates.
3. A hot (very frequent) anchor would overload its bucket. Its regions are first deduplicated, then go through the
   same steps again with the whole window as the anchor. Regions that are still hot are exploded into individual
   windows, of which all but the earliest copy are duplicates.

Hashes are only used for partitioning. Duplicates are always determined by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from candlemill.llm import bwt
from candlemill.llm.anchors import find_anchor_runs
from candlemill.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    segment_ids_at,
    merge_intervals,
)
from candlemill.llm.rows import (
    DOC_KEY_COLUMNS,
    nest_row,
    build_doc_key,
    unnest_row,
    encode_utf8,
    with_struct_fields,
)
from candlemill.llm.steps import Store, passing_steps, materialize_compressed
from candlemill.llm.texts import iter_chunk_slices, flatten, apply_text_udf

_BUCKET_BYTES = 2**12
_CACHED_BYTES = 2**16
_RUNS_SCHEMA = "passage long, first int, end int, anchor long, recurs boolean"
_SPANS_SCHEMA = "doc long, variant long, start long, end long"
_DEDUP_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class TuningConfig:
    """Performance settings that never affect the result.

    An anchor with over `crowd` occurrences is hot. Each merge handles about `group_bytes`, in shards of `shard_bytes`.
    `anchor_bytes` lists the anchor lengths to try before the whole window; add 64 for boilerplate-heavy text.
    """

    crowd: int = 32
    group_bytes: int = 2**17
    shard_bytes: int = 2**15
    anchor_bytes: tuple[int, ...] = (32,)


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, config: TuningConfig = TuningConfig()
) -> DataFrame:
    """Find every substring of `min_bytes` that also occurs earlier, and add the removed spans and remaining text.

    Occurrences are ordered by document id (nulls last), then by start offset. Substrings are matched against the
    original input, may overlap, and never cross documents. Rows with the same id and text are treated as one
    document and get the same result.

    - `n_bytes`, `n_removed`: total and removed UTF-8 byte counts
    - `spans`: the maximal removed byte ranges, from `start` (inclusive) to `end` (exclusive)
    - `kept`: the remaining bytes
    """
    return unnest_row(
        _with_deduplicated_text(docs, min_bytes, config, b"".join),
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, config: TuningConfig = TuningConfig()
) -> DataFrame:
    """Replace `text` with the bytes that `find_repeats` keeps, discarding any partial UTF-8 characters.

    Rows whose text is removed entirely are dropped. Rows with nothing removed are unchanged, even if null or empty.
    """

    def join_valid_utf8(parts: list[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    df = _with_deduplicated_text(docs, min_bytes, config, join_valid_utf8).filter(
        "n_removed = 0 OR length(kept) > 0"
    )
    text = when(col("n_removed") > 0, col("kept").cast("string")).otherwise(
        col("row.text")
    )
    return unnest_row(df.withColumn("row", col("row").withField("text", text)))


def _with_deduplicated_text(
    docs: DataFrame,
    min_bytes: int,
    config: TuningConfig,
    join_parts: Callable[[list[bytes]], bytes],
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    with passing_steps(docs.sparkSession) as store:
        spans = reduce(
            DataFrame.unionByName, _iter_duplicate_spans(docs, min_bytes, config, store)
        ).groupBy(*DOC_KEY_COLUMNS)
        spans = materialize_compressed(
            spans.agg(collect_set(struct("start", "end")).alias("found"))
        )
    df = (
        nest_row(docs, *build_doc_key())
        .join(spans, DOC_KEY_COLUMNS, "left")
        .select("row", "row.text", "found")
    )
    return with_struct_fields(
        df,
        apply_text_udf(
            lambda texts, doc_spans: _remove_spans(texts, doc_spans, join_parts),
            _DEDUP_RESULT_SCHEMA,
            col("found"),
        ),
    )


def _iter_duplicate_spans(
    docs: DataFrame, min_bytes: int, config: TuningConfig, store: Store
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping spans (`_SPANS_SCHEMA`) whose union is exactly the duplicate bytes."""
    passages = docs.select(
        *build_doc_key(),
        lit(0).cast("long").alias("start"),
        encode_utf8("text").alias("content"),
    )
    anchor_cap = math.ceil(2 * min_bytes / 3)
    for anchor_bytes in sorted(
        {min_bytes, *(min(length, anchor_cap) for length in config.anchor_bytes)}
    ):
        regions = _find_candidate_regions(
            passages, min_bytes, anchor_bytes, config.crowd, store
        )
        yield store(
            _merge_groups(regions.filter("home IS NOT NULL"), min_bytes, config)
        )
        hot_regions = regions.filter("home IS NULL")
        if hot_regions.isEmpty():
            return
        if anchor_bytes == min_bytes:
            hot_regions, tail_spans = _explode_windows(hot_regions, min_bytes)
            yield tail_spans
        passages, duplicate_spans = _deduplicate_regions(hot_regions, store)
        yield duplicate_spans


def _find_candidate_regions(
    passages: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    hot_threshold: int,
    store: Store,
) -> DataFrame:
    """Return the regions of `passages` that may be duplicates, with their bucket in `home` (null for hot anchors)."""
    # Passages that collide on this key also get each other's regions, which adds work but does not affect the result.
    passages = passages.withColumn("passage", xxhash64(*DOC_KEY_COLUMNS, "start"))

    def scan_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["content"], _CACHED_BYTES):
                runs = find_anchor_runs(
                    *flatten(batch["content"][chunk]), min_bytes, anchor_bytes
                )
                location_columns = [
                    batch["passage"][chunk].take(runs.text),
                    *np.int32([runs.first, runs.end]),
                ]
                yield pa.record_batch(
                    [*location_columns, runs.anchor, runs.recurs],
                    ["passage", *runs._fields[1:]],
                )

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_runs_to_regions(batch, min_bytes) for batch in batches)

    runs = store(
        passages.select("passage", "content").mapInArrow(scan_anchors, _RUNS_SCHEMA)
    )
    bucket_key = xxhash64("passage", floor(col("first") / _BUCKET_BYTES))
    count = F.sum(1 + col("recurs").cast("int")).alias("count")
    anchors = (
        runs.groupBy("anchor")
        .agg(count, F.min(bucket_key).alias("home"))
        .filter("count > 1")
    )
    anchor_buckets = store(
        anchors.select(
            "anchor", when(col("count") <= hot_threshold, col("home")).alias("home")
        )
    )
    candidate_runs = runs.join(anchor_buckets, "anchor").groupBy("passage")
    candidate_runs = store(
        candidate_runs.agg(collect_set(struct("first", "end", "home")).alias("runs"))
    )
    return store(
        passages.join(candidate_runs, "passage").mapInArrow(
            extract_regions, f"{_SPANS_SCHEMA}, content binary, home long"
        )
    )


def _runs_to_regions(passages: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Merge adjacent runs in the same bucket into regions. Hot runs stay separate so that copies split identically."""
    first, end, bucket = passages["runs"].flatten().flatten()
    first, end, row = (
        first.to_numpy(),
        end.to_numpy(),
        passages["runs"].value_parent_indices().to_numpy(),
    )
    is_hot = bucket.is_null().to_numpy(zero_copy_only=False)
    bucket = bucket.fill_null(0).to_numpy()
    split_key = np.where(is_hot, first, first // _BUCKET_BYTES)
    first, end, row, is_hot, bucket, _ = merge_intervals(
        first, end, row, is_hot, bucket, split_key
    )

    data, offsets = flatten(passages["content"])
    low = offsets[row] + first
    high = np.minimum(offsets[row] + end + min_bytes - 1, offsets[row + 1])
    start = passages["start"].to_numpy()[row] + first
    return pa.record_batch(
        {
            **{name: passages[name].take(row) for name in DOC_KEY_COLUMNS},
            "start": start,
            "end": start + np.maximum(high - low, 0),
            "content": pa.array(
                [data[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist())],
                pa.binary(),
            ),
            "home": pa.array(bucket, mask=is_hot),
        }
    ).filter(high - low >= min_bytes)


def _explode_windows(regions: DataFrame, min_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Explode `regions` into one region per window, and also return the spans already known to be duplicates.

    In a run of identical bytes, each window duplicates the previous one, so only the first needs to be compared
    with windows from other regions.
    """
    size = F.length("content")
    is_uniform = substring("content", 2, size) == substring("content", 1, size - 1)
    shifts = sequence(lit(0), when(is_uniform, 0).otherwise(size - min_bytes))
    start = col("start") + col("shift")
    windows = regions.withColumn("shift", explode(shifts)).select(
        *DOC_KEY_COLUMNS,
        start.alias("start"),
        (start + min_bytes).alias("end"),
        substring("content", col("shift") + 1, min_bytes).alias("content"),
    )
    tail_spans = regions.filter(is_uniform & (size > min_bytes)).select(
        *DOC_KEY_COLUMNS, (col("start") + 1).alias("start"), "end"
    )
    return windows, tail_spans


def _deduplicate_regions(
    regions: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate regions by content, returning the earliest occurrences as passages and the later ones as spans."""
    first_occurrences = store(
        regions.groupBy("content").agg(F.min(struct("doc", "start")).alias("first"))
    )
    content_if_first = when(
        struct("doc", "start") == col("first"), col("content")
    ).alias("content")
    marked = store(
        regions.join(first_occurrences, "content").select(
            *DOC_KEY_COLUMNS, "start", "end", content_if_first
        )
    )
    return marked.filter("content IS NOT NULL").drop("end").distinct(), marked.filter(
        "content IS NULL"
    ).drop("content")


def _merge_groups(
    regions: DataFrame, min_bytes: int, config: TuningConfig
) -> DataFrame:
    def find_group_spans(group: pa.Table) -> pa.Table:
        return _find_repeated_spans(group.sort_by("doc"), min_bytes, config.shard_bytes)

    n_groups = math.ceil(
        (regions.agg(F.sum(col("end") - col("start"))).first()[0] or 1)
        / config.group_bytes
    )
    grouped = (
        regions.withColumn("group", pmod("home", lit(n_groups)))
        .drop("home", "end")
        .groupBy("group")
    )
    return grouped.applyInArrow(find_group_spans, _SPANS_SCHEMA)


def _find_repeated_spans(
    regions: pa.Table, min_bytes: int, shard_bytes: int
) -> pa.Table:
    """Merge the BWTs of a group's shards and return spans covering all but the earliest window of each interval."""
    contents = regions["content"].combine_chunks()
    symbols, offsets = bwt.to_symbols(*flatten(contents))
    shard_offsets = offsets[
        [0, *(chunk.stop for chunk in iter_chunk_slices(contents, shard_bytes))]
    ]
    shards = [bwt.build_bwt(symbols[low:high]) for low, high in pairwise(shard_offsets)]
    merged = bwt.merge_bwts([shard.preceding for shard in shards], min_bytes)
    suffix_starts = np.concatenate(
        [shard.starts + low for shard, low in zip(shards, shard_offsets)]
    )[merged.rows]

    shift = regions["start"].to_numpy() - offsets[:-1]
    doc_rank = np.cumsum(run_start_mask(regions["doc"].to_numpy()))
    order_key = (
        np.repeat((doc_rank << 32) + shift, np.diff(offsets))[suffix_starts]
        + suffix_starts
    )
    interval_starts = np.flatnonzero(merged.common < min_bytes)
    earliest = np.repeat(
        np.minimum.reduceat(order_key, interval_starts),
        np.diff(interval_starts, append=len(order_key)),
    )
    is_duplicate = np.zeros(len(symbols), bool)
    is_duplicate[suffix_starts[order_key > earliest]] = True

    first, end = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    region_ids = segment_ids_at(offsets, first)
    spans = {
        "start": first + shift[region_ids],
        "end": end + shift[region_ids] + min_bytes - 1,
    }
    return pa.table(
        {name: regions[name].take(region_ids) for name in DOC_KEY_COLUMNS} | spans
    )


def _remove_spans(
    texts: pa.Array, doc_spans: pa.ListArray, join_parts: Callable[[list[bytes]], bytes]
) -> dict:
    starts, ends = (column.to_numpy() for column in doc_spans.flatten().flatten())
    starts, ends, doc_indices = merge_intervals(
        starts, ends, doc_spans.value_parent_indices().to_numpy()
    )
    span_offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    remaining_parts = [
        [
            text[low:high]
            for low, high in zip([0, *ends[a:b]], [*starts[a:b], len(text)])
        ]
        for text, (a, b) in zip(texts.to_pylist(), pairwise(span_offsets))
    ]
    return {
        "n_bytes": np.diff(flatten(texts)[1]),
        "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        "spans": pa.ListArray.from_arrays(
            span_offsets,
            pa.record_batch({"start": starts, "end": ends}).to_struct_array(),
        ),
        "kept": [join_parts(parts) for parts in remaining_parts],
    }

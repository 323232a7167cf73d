"""Find symbol pairs with highly similar returns using locality-sensitive hashing (LSH), avoiding an all-pairs search.

Each hash table buckets the return vectors by random hyperplane projection (Charikar, 2002), so similar
symbols tend to collide. Candidates within a bucket are compared exactly, block by block: there are no
false positives, and oversized buckets are split rather than truncated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, greatest, least, lit, posexplode

from candlemill.analytics.vectors import (
    MIN_DAYS,
    Panel,
    ReturnVectors,
    collect_calendar,
    compare_in_blocks,
    materialize_comparisons,
)
from candlemill.sources.scratch import materialize

# From 16 buckets per table up to the limit of a 64-bit bucket ID.
_CANDIDATE_HASH_BITS = range(4, 64)
_SEED = 20240901

# Cost model for the hash size: the similarity of two typical stocks, and the cost of shuffling a vector in comparisons.
_TYPICAL_SIMILARITY = 0.2
_COMPARISONS_PER_COPY = 2_000


def similar_pairs(
    bars: DataFrame,
    threshold: float = 0.75,
    recall: float = 0.995,
    min_days: int = MIN_DAYS,
    bits: int | None = None,
    block_symbols: int | None = None,
) -> DataFrame:
    """Return symbol pairs whose mean-centered return vectors have a cosine similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`; more similar pairs are more likely to be found.
    `bits` is the number of hyperplanes per table. By default it scales with the symbol count while preserving `recall`.
    """
    vectors = ReturnVectors.of(bars, min_days, block_symbols)
    bits = (
        choose_hash_bits(vectors.symbols, threshold, recall) if bits is None else bits
    )

    def find_similar_pairs(left: Panel, right: Panel) -> pa.RecordBatch:
        similarity = left.unit_vectors @ right.unit_vectors.T
        is_similar = similarity >= threshold
        left_idx, right_idx = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        symbol_cols = {
            "first": left.symbols.take(left_idx),
            "second": right.symbols.take(right_idx),
        }
        pairs = pa.record_batch(
            {**symbol_cols, "similarity": similarity[left_idx, right_idx]}
        )
        return pairs.filter(
            pa.array(~_collided_in_earlier_table(left, left_idx, right, right_idx))
        )

    schema = "first string, second string, similarity double"
    buckets = _hash_buckets(
        vectors, bits, count_required_tables(bits, threshold, recall)
    )
    pairs = materialize_comparisons(
        compare_in_blocks(
            buckets, ["table", "bucket"], col("blocks"), find_similar_pairs, schema
        )
    )
    return pairs.select(
        least("first", "second").alias("symbol_a"),
        greatest("first", "second").alias("symbol_b"),
        least("similarity", lit(1.0)).alias("similarity"),
    )


def count_required_tables(bits: int, threshold: float, recall: float) -> int:
    """Return the number of hash tables needed for a pair at the threshold to collide with probability `recall`."""
    collision_prob = _bit_collision_probability(threshold) ** bits
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def choose_hash_bits(num_symbols: int, threshold: float, recall: float) -> int:
    """Return the hash size with the lowest estimated cost. More bits mean fewer comparisons per table but more tables."""

    def estimate_cost_per_symbol(bits: int) -> float:
        comparisons = (
            num_symbols / 2 * _bit_collision_probability(_TYPICAL_SIMILARITY) ** bits
        )
        return count_required_tables(bits, threshold, recall) * (
            _COMPARISONS_PER_COPY + comparisons
        )

    return min(_CANDIDATE_HASH_BITS, key=estimate_cost_per_symbol)


def _bit_collision_probability(cosine: float) -> float:
    return 1 - math.acos(cosine) / math.pi


def _hash_buckets(vectors: ReturnVectors, bits: int, num_tables: int) -> DataFrame:
    """Replicate each vector per hash `table`, adding its `bucket` and the number of `blocks` that bucket needs."""

    def add_bucket_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calendar = collect_calendar(batch)
            planes = _hyperplanes(calendar, num_tables * bits)
            sign_bits = (Panel.of(batch, calendar).unit_vectors @ planes > 0).reshape(
                -1, num_tables, bits
            )
            yield batch.append_column(
                "buckets",
                pa.array(list(sign_bits @ 2 ** np.arange(bits)), pa.list_(pa.int64())),
            )

    hashed = materialize(
        vectors.rows.mapInArrow(
            add_bucket_ids, f"{vectors.rows.schema.toDDL()}, buckets array<long>"
        )
    )
    exploded = hashed.select("*", posexplode("buckets").alias("table", "bucket"))
    block_counts = exploded.groupBy("table", "bucket").agg(
        ceil(count("*") / vectors.block_symbols).alias("blocks")
    )
    # Materialize so Spark has size statistics and broadcasts the result only if it is small.
    oversized_buckets = materialize(block_counts.filter(col("blocks") > 1))
    return exploded.join(oversized_buckets, ["table", "bucket"], "left").fillna(
        {"blocks": 1}
    )


def _hyperplanes(calendar: np.ndarray, num_planes: int) -> np.ndarray:
    """Generate random hyperplanes, one per column. Each row is seeded by its date, so it is identical across tasks."""
    return np.array(
        [
            np.random.default_rng([_SEED, int(day) % 2**32]).standard_normal(num_planes)
            for day in calendar
        ]
    )


def _collided_in_earlier_table(
    left: Panel, left_idx: np.ndarray, right: Panel, right_idx: np.ndarray
) -> np.ndarray:
    """Flag pairs that already collided in an earlier hash table, so they can be deduplicated without a shuffle."""
    table_idx = left.rows["table"][0].as_py()

    def get_earlier_buckets(panel: Panel) -> np.ndarray:
        return (
            panel.rows["buckets"]
            .flatten()
            .to_numpy()
            .reshape(len(panel.symbols), -1)[:, :table_idx]
        )

    return (
        get_earlier_buckets(left)[left_idx] == get_earlier_buckets(right)[right_idx]
    ).any(axis=1)

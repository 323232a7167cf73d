"""Best-fit bin packing of pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Best-fit decreasing can
therefore run on counts alone, so its time and memory depend on the capacity rather than the corpus size. Each piece
is then joined to its planned slot by its rank among pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.copies import round_robin_bucket, number_duplicates
from candlemill.llm.rows import nest_row, unnest_row
from candlemill.llm.steps import materialize_compressed


class SlotRange(NamedTuple):
    """Assignment of a rank range of pieces of one `length` to consecutive sequences, `each` pieces per sequence."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    first_offset: int


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute a best-fit decreasing plan from the number of pieces of each length.

    Each length splits at most two runs of equivalent sequences, and a sequence holds fewer than `sqrt(2 * capacity)`
    distinct lengths, so the plan has fewer than `(2 * capacity + 1) ** 1.5` entries.
    """
    runs = [(capacity, 0, sum(length_counts.values()))]
    plan = []
    for length in sorted(length_counts, reverse=True):
        rank = 0
        while remaining := length_counts[length] - rank:
            free_space, first_sequence, run_size = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_used = min(run_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            insort(runs, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < run_size:
                insort(runs, (free_space, first_sequence + n_used, run_size - n_used))
            rank += n_used * per_sequence
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a zero-based `sequence_id` and an `offset` within that sequence to rows with `doc_id`, `piece` and `length`.

    The assignment is deterministic, and every row gets its own slot, including duplicates.
    Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    pieces = materialize_compressed(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).agg(count("*")).collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    plan = [
        slot_range._asdict() for slot_range in plan_best_fit(length_counts, capacity)
    ]
    plan = spark.createDataFrame(
        pa.Table.from_pylist(
            plan, pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
        )
    )
    assigned = (
        _rank_within_length(pieces, length_counts)
        .join(broadcast(plan), "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return unnest_row(
        assigned,
        expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based `rank` per length. To limit skew, n pieces of one length are ranked in sqrt(n) buckets."""
    bucket_counts = [
        math.isqrt(length_counts.get(length, 1))
        for length in range(max(length_counts, default=0) + 1)
    ]
    content_hash = xxhash64(
        *[pieces[f"`{name}`"] for name, dtype in pieces.dtypes if "map<" not in dtype]
    )
    df = nest_row(
        pieces,
        col("length").cast("long"),
        "doc_id",
        "piece",
        content_hash.alias("content"),
    )
    n_buckets = get(
        from_json(lit(str(bucket_counts)), "array<long>"), col("length").cast("int")
    )
    df = number_duplicates(df).withColumn("lane", round_robin_bucket(n_buckets))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        df.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "doc_id", "piece", "content", "copy"
        )
    )
    return df.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )

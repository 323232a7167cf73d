"""Fold assignment and bounded, deterministic sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    col,
    collect_set,
    count,
    crc32,
    lit,
    map_from_arrays,
    sort_array,
    xxhash64,
)

MAX_LABELS = 1000


def assign_fold(n_folds: int) -> Column:
    """Assign each document to one of `n_folds` folds by the CRC-32 of its id as a string. Null ids get a null fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def sample_per_label(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """For each non-null `label`, sample the `max_rows` distinct values of `key` with the smallest hashes.

    `draw` holds the hash, and `share` is the label's fraction of all labelled rows. Only the sample is shuffled.
    """
    hashed = df.filter(col("label").isNotNull()).select(
        "label", key, xxhash64(key).alias("draw")
    )
    label_stats = hashed.groupBy("label").agg(
        approx_count_distinct("draw").alias("keys"), count("*").alias("rows")
    )
    label_stats = label_stats.orderBy("label").limit(MAX_LABELS + 1).collect()
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    def lookup_by_label(values: list, dtype: str) -> Column:
        labels = lit([row.label for row in label_stats]).cast(
            f"array<{dict(hashed.dtypes)['label']}>"
        )
        return map_from_arrays(labels, lit(values).cast(f"array<{dtype}>"))[
            col("label")
        ]

    # Prefilter to about twice the required number of hashes, then find the exact cutoff among those.
    sampling_rate = lookup_by_label(
        [(2 * max_rows + 50) / row.keys for row in label_stats], "double"
    )
    candidates = hashed.filter(col("draw") / 2.0**64 + 0.5 <= sampling_rate)
    cutoff_hash = array_max(F.slice(sort_array(collect_set("draw")), 1, max_rows))
    cutoffs = dict(candidates.groupBy("label").agg(cutoff_hash).collect())
    total_rows = sum(row.rows for row in label_stats)
    sample = hashed.filter(
        col("draw")
        <= lookup_by_label([cutoffs[row.label] for row in label_stats], "long")
    ).distinct()
    return sample.withColumn(
        "share",
        lookup_by_label([row.rows / total_rows for row in label_stats], "double"),
    )

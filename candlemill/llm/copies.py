"""Salt duplicate rows to avoid skew, since a content hash alone sends them all to the same partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from candlemill.operators.groups import OrderedGroups
from candlemill.sources.scratch import materialize


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index within each `content` hash, to `nest_row` output with non-null hashes.

    The numbering is independent of partitioning. Only duplicated rows are sorted, and large duplicate groups
    are split across many tasks.
    """
    duplicate_keys_df = materialize(
        df.groupBy("content").count().filter("count > 1").select("content")
    )
    default_df = df.withColumn("copy", lit(0).cast("long"))
    if duplicate_keys_df.isEmpty():
        return default_df
    # Materialize the generated ids, since they can change between evaluations.
    duplicates_df = df.join(duplicate_keys_df, "content", "left_semi")
    duplicates_df = materialize(
        duplicates_df.withColumn("serial", monotonically_increasing_id())
    )
    sort_keys_df = duplicates_df.select(
        "content", xxhash64(col("row").cast("string")).alias("tie"), "serial"
    )
    ranks_df = (
        OrderedGroups.of(sort_keys_df, ["content"], ["tie", "serial"])
        .with_rank("rank")
        .rows()
    )
    numbered_df = duplicates_df.join(
        materialize(ranks_df.selectExpr("serial", "rank - 1 AS copy")), "serial"
    ).drop("serial")
    return default_df.join(duplicate_keys_df, "content", "left_anti").unionByName(
        numbered_df
    )


def round_robin_bucket(num_buckets: Column) -> Column:
    """Assign numbered duplicates round-robin to `num_buckets` buckets, starting at the bucket of their hash."""
    return pmod(pmod("content", num_buckets) + col("copy"), num_buckets)

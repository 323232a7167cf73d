"""Explicit row ordering and precedence, since DataFrames are unordered."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, monotonically_increasing_id, row_number

from candlemill.schemas import GENERATION


def keep_latest(
    df: DataFrame, key_cols: list[str], order_cols: list[str], count: int = 1
) -> DataFrame:
    """Return the latest `count` rows per key, ranked by `order_cols` descending.

    Spark also applies the `row_number` limit before the shuffle, so each task sends at most
    `count` rows per key, regardless of the number of duplicates.
    """
    recency = row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))
    )
    return (
        df.withColumn("recency", recency).filter(f"recency <= {count}").drop("recency")
    )


def top_n_rows(df: DataFrame, order_cols: list[str], count: int) -> DataFrame:
    """Return the first `count` rows by `order_cols` with a 1-based `position`. Only these reach the global window."""
    return (
        df.orderBy(*order_cols)
        .limit(count)
        .select(row_number().over(Window.orderBy(*order_cols)).alias("position"), "*")
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the feeds, given oldest first, by column name and tag each row with its feed's `generation`."""
    tagged_dfs = [
        feed.withColumn(GENERATION, lit(generation))
        for generation, feed in enumerate(feeds)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def with_message_order(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Sort into balanced partitions by `order_cols` and add an increasing, non-consecutive `msg_order`.

    `order_cols` must uniquely identify a row, so that a retried task assigns the same IDs.
    """
    return df.orderBy(*order_cols).withColumn(
        "msg_order", monotonically_increasing_id()
    )

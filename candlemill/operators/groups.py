"""Skew-tolerant ordered window functions for groups of any size.

A Spark window processes each group in a single task, which fails when one symbol or bar accounts for a large
share of the rows. This module range-partitions skewed groups into contiguous slices of similar size. Each slice
is processed by its own task, and one summary row per slice carries the window state into the next.
Non-skewed groups use a regular window.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    least,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from candlemill.session import get_shuffle_partitions
from candlemill.sources.scratch import materialize

SKEW_THRESHOLD_SETTING = "spark.candlemill.crowdedGroupRows"

_DEFAULT_SKEW_THRESHOLD = 50_000
_KEY_BUCKETS = 2**16
_SLICE = "slice_id"
_SUMMARY = "slice_summary"
_CARRIED = "carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted within each group by `order`. These columns must be non-null.

    `calm` holds the non-skewed groups, and `crowded` holds the skewed groups, if any.
    """

    keys: list[str]
    order: list[str]
    calm: DataFrame
    crowded: DataFrame | None
    is_spread: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order: list[str]) -> "OrderedGroups":
        """Detect and slice skewed groups. Exact duplicates are dropped; other rows must differ in `keys` or `order`."""
        bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
        skewed_df = None
        if skewed_buckets := _find_skewed_buckets(df, bucket):
            sliced_df = (
                df.filter(bucket.isin(skewed_buckets))
                .distinct()
                .repartitionByRange(*keys, *order)
            )
            # Range bounds vary between evaluations, so materialize the slices to keep them stable.
            skewed_df = materialize(sliced_df.withColumn(_SLICE, spark_partition_id()))
            df = df.filter(~bucket.isin(skewed_buckets))
        return cls(keys, order, _drop_duplicate_rows(df, keys, order), skewed_df)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's `value`, or null for a group's first row. `value` must be non-null."""
        return self._scan(
            name,
            within=lambda row_window: lag(value).over(row_window),
            summary=max_by(value, struct(*self.order)),
            carry=lambda slice_window: lag(_SUMMARY).over(slice_window),
            combine=coalesce,
        )

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum of `value`, including the current row. `value` must be non-null."""
        return self._running(
            name,
            value,
            F.sum,
            lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        )

    def with_running_min(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running minimum of `value`, including the current row and ignoring nulls."""
        return self._running(name, value, F.min, least)

    def with_rank(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.with_running_sum(name, lit(1))

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.calm
            if self.crowded is None
            else self.calm.unionByName(self.crowded.drop(_SLICE))
        )

    def _running(
        self, name: str, value: Column, aggregate: Callable, combine: Callable
    ) -> "OrderedGroups":
        start = Window.unboundedPreceding
        return self._scan(
            name,
            within=lambda row_window: aggregate(value).over(
                row_window.rowsBetween(start, 0)
            ),
            summary=aggregate(value),
            carry=lambda slice_window: aggregate(_SUMMARY).over(
                slice_window.rowsBetween(start, -1)
            ),
            combine=combine,
        )

    def _scan(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        non_skewed_df = self.calm.withColumn(
            name, within(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        if self.crowded is None:
            return replace(self, calm=non_skewed_df)
        slice_keys = [*self.keys, _SLICE]
        # Only a slice's first group can continue from an earlier slice, so at most one row per slice is broadcast.
        carry_df = (
            self.crowded.groupBy(*slice_keys)
            .agg(summary.alias(_SUMMARY))
            .select(
                *slice_keys,
                carry(Window.partitionBy(*self.keys).orderBy(_SLICE)).alias(_CARRIED),
            )
            .filter(col(_CARRIED).isNotNull())
        )
        local_result = within(Window.partitionBy(*slice_keys).orderBy(*self.order))
        skewed_df = self._one_task_per_slice().join(
            broadcast(carry_df), slice_keys, "left"
        )
        skewed_df = skewed_df.withColumn(
            name, combine(local_result, col(_CARRIED))
        ).drop(_CARRIED)
        return replace(self, calm=non_skewed_df, crowded=skewed_df, is_spread=True)

    def _one_task_per_slice(self) -> DataFrame:
        """Repartition by slice ID. Hash partitioning would put several slices in one task, and AQE might coalesce them all."""
        if self.is_spread:
            return self.crowded
        return self.crowded.repartitionById(
            get_shuffle_partitions(self.crowded.sparkSession), _SLICE
        )


def _find_skewed_buckets(df: DataFrame, bucket: Column) -> list[int]:
    """Return the key buckets that exceed the skew threshold and are well above average size (at most `_KEY_BUCKETS`)."""
    threshold = int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(_DEFAULT_SKEW_THRESHOLD))
    )
    large_bucket_counts = dict(
        df.groupBy(bucket).count().filter(col("count") > threshold).collect()
    )
    relative_threshold = 2 * sum(large_bucket_counts.values()) / _KEY_BUCKETS
    return sorted(
        bucket_id
        for bucket_id, row_count in large_bucket_counts.items()
        if row_count > relative_threshold
    )


def _drop_duplicate_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Deduplicate rows, reusing the shuffle and sort that the window functions already require."""
    sort_key = struct(*order)
    is_duplicate = (
        lag(sort_key)
        .over(Window.partitionBy(*keys).orderBy(*order))
        .eqNullSafe(sort_key)
    )
    return (
        df.withColumn("is_copy", is_duplicate).filter(~col("is_copy")).drop("is_copy")
    )

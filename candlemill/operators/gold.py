"""Aggregate clean bars into the six price and volume metrics per symbol and month."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from candlemill.functions.binding import named_exprs
from candlemill.functions.periods import month_key, month_start
from candlemill.functions.rounding import (
    CENTS_SCALE,
    MICROS_SCALE,
    exact_sum,
    from_units,
    round_cents,
    rounded_quotient,
    to_units,
)
from candlemill.operators.joins import prefilter_by_key_hash
from candlemill.operators.silver import arrival_order, valid_bars, with_daily_changes
from candlemill.schemas import BAR_KEY, GOLD, METRICS, MONTH_KEY, OHLCV_COLUMNS

_SUM_COLUMNS = ["close_millionths", "total_volume", "change_cents", "range_cents"]


def monthly_totals(
    bars: DataFrame, in_ranges: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact totals used by `metric_columns`, grouped by symbol, month `start` and any `by` columns.

    A month has at most 31 bars, so price sums fit in 64 bits. Volume sums have no such bound.
    """
    agg_exprs = named_exprs(
        bars="count(*)",
        close_millionths=f"sum({to_units('close', MICROS_SCALE)})",
        total_volume=exact_sum("volume"),
        change_cents=f"sum({to_units('price_change', CENTS_SCALE)})",
        range_cents=f"sum({to_units('daily_range', CENTS_SCALE)})",
        high="max(high)",
        low="min(low)",
    )
    with_month = bars.withColumn("start", month_start(col("date")))
    group_keys = ["symbol", "start", *by]
    return (
        (with_month.repartitionByRange(*group_keys) if in_ranges else with_month)
        .groupBy(group_keys)
        .agg(*agg_exprs)
    )


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the totals of multiple groups."""
    return named_exprs(
        bars="sum(bars)",
        **{name: exact_sum(name) for name in _SUM_COLUMNS},
        high="max(high)",
        low="min(low)",
    )


def metric_columns() -> list[Column]:
    """Return expressions that derive the six metrics from a row of totals, rounded half away from zero.

    Net price change is the sum of each day's close minus its open, so it excludes overnight gaps.
    """
    return named_exprs(
        avg_close=from_units(
            rounded_quotient(
                "close_millionths", f"bars * {10 ** (MICROS_SCALE - CENTS_SCALE)}"
            ),
            CENTS_SCALE,
        ),
        max_high=round_cents("high"),
        min_low=round_cents("low"),
        avg_volume=rounded_quotient("total_volume", "bars"),
        net_price_change=from_units("change_cents", CENTS_SCALE),
        avg_daily_range=from_units(
            rounded_quotient("range_cents", "bars"), CENTS_SCALE
        ),
    )


def monthly_metrics(bars: DataFrame) -> DataFrame:
    """Return the bar count and the six metrics for each symbol and month that has bars."""
    return _to_metrics(monthly_totals(bars))


def gold_rows(bars: DataFrame) -> DataFrame:
    """Return monthly metrics in the gold layer's schema."""
    return monthly_metrics(bars).select(GOLD.names)


def sorted_gold_rows(bars: DataFrame) -> DataFrame:
    """Return `gold_rows` for materialized bars, sorted by symbol and month. Grouping and sorting share one shuffle."""
    return (
        _to_metrics(monthly_totals(bars, in_ranges=True))
        .select(GOLD.names)
        .sortWithinPartitions(MONTH_KEY)
    )


def recompute_affected_metrics(bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Recompute `monthly_metrics` for only the (symbol, month) pairs present in `incoming_bars`.

    Each month is recomputed from all of its bars, since a correction can invalidate a previous high or low.
    """
    join_keys = ["symbol", "start"]
    start = month_start(col("date"))
    affected_months = incoming_bars.select("symbol", start.alias("start"))
    totals = monthly_totals(
        prefilter_by_key_hash(
            bars.withColumn("start", start), affected_months, join_keys
        )
    )
    return _to_metrics(totals.join(affected_months.distinct(), join_keys, "left_semi"))


def changed_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows of `new_df` that are missing from `old_df` (`insert`) or have different metrics (`update`)."""
    old_metrics = col("before")
    joined_df = new_df.join(
        old_df.select(*MONTH_KEY, struct(*METRICS.names).alias("before")),
        MONTH_KEY,
        "left",
    )
    changed_df = joined_df.filter(~old_metrics.eqNullSafe(struct(*METRICS.names)))
    action = when(old_metrics.isNull(), "insert").otherwise("update").alias("action")
    return changed_df.select(
        *MONTH_KEY,
        action,
        old_metrics["avg_close"].alias("old_avg_close"),
        *METRICS.names,
    )


def metrics_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return point-in-time gold rows from messages before `as_of`, flagging those restated by later messages.

    A single pass over bronze finds both the point-in-time version and the current version of each bar.
    """
    snapshots = ["past", "present"]
    message = struct(*arrival_order(bronze), *OHLCV_COLUMNS)
    past_message = when(col("kafka_timestamp") < lit(as_of), message)
    latest_versions = (
        valid_bars(bronze)
        .groupBy(BAR_KEY)
        .agg(F.max(past_message).alias("past"), F.max(message).alias("present"))
    )
    bars = (
        latest_versions.unpivot(BAR_KEY, snapshots, "era", "bar")
        .filter("bar IS NOT NULL")
        .select(*BAR_KEY, "era", "bar.*")
    )
    metrics_df = _to_metrics(
        monthly_totals(with_daily_changes(bars), by=["era"]), "era"
    )
    pivot_exprs = [
        F.max(when(col("era") == snapshot, struct(*METRICS.names))).alias(snapshot)
        for snapshot in snapshots
    ]
    pivoted_df = (
        metrics_df.groupBy(MONTH_KEY).agg(*pivot_exprs).filter("past IS NOT NULL")
    )
    comparison_columns = named_exprs(
        current_avg_close="present.avg_close", restated="past != present"
    )
    return pivoted_df.select(*MONTH_KEY, "past.*", *comparison_columns)


def _to_metrics(totals: DataFrame, *extra_columns: str) -> DataFrame:
    return totals.select(
        "symbol",
        month_key(col("start")).alias("month"),
        "bars",
        *metric_columns(),
        *extra_columns,
    )

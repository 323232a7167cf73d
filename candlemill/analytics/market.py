"""Market-wide and cross-sectional analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from candlemill.analytics.periods import lag_months
from candlemill.analytics.series import compute_filtered_returns, relative_range
from candlemill.functions.periods import month_key, month_number, month_start
from candlemill.functions.statistics import percentile_estimates
from candlemill.operators.groups import OrderedGroups
from candlemill.sources.scratch import materialize

_QUANTILE_RANK_ERROR = 0.002


def breadth_index(bars: DataFrame) -> DataFrame:
    """Compute daily advancers and decliners, the advance-decline line, and an equal-weighted index with base 100."""
    daily_return = col("daily_return")
    daily_breadth = (
        compute_filtered_returns(bars)
        .groupBy("date")
        .agg(
            count_if(daily_return > 0).alias("advancers"),
            count_if(daily_return < 0).alias("decliners"),
            count_if(daily_return == 0).alias("unchanged"),
            avg(daily_return).alias("mean_return"),
        )
    )
    # The aggregate has one row per date, so an unpartitioned window is cheap.
    running_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_breadth.select(
        "*",
        F.sum(col("advancers") - col("decliners"))
        .over(running_window)
        .alias("advance_line"),
        (100 * product(1 + col("mean_return")).over(running_window)).alias(
            "index_level"
        ),
    )


def listing_changes(bars: DataFrame) -> DataFrame:
    """Count active symbols and listing changes per month, to help assess survivorship bias.

    A symbol is `listed` in its first month and `delisted` in its last, unless the data ends there. It is
    `halted` in the month before a gap of one or more months, and `resumed` in the month after the gap.
    """
    current_month = col("number")
    prev_month = col("before")
    next_month = col("after")
    month_window = Window.partitionBy("symbol").orderBy(current_month)
    monthly_counts = (
        bars.select("symbol", month_start(col("date")).alias("start"))
        .distinct()
        .withColumn("number", month_number(col("start")))
        .withColumns(
            {
                "before": lag(current_month).over(month_window),
                "after": lead(current_month).over(month_window),
            }
        )
        .groupBy(month_key(col("start")).alias("month"))
        .agg(
            count("*").alias("symbols"),
            count_if(prev_month.isNull()).alias("listed"),
            count_if(prev_month < current_month - 1).alias("resumed"),
            count_if(next_month > current_month + 1).alias("halted"),
            count_if(next_month.isNull()).alias("delisted"),
        )
    )
    # The aggregate has one row per month, so an unpartitioned window is cheap.
    is_last_month = lead("month").over(Window.orderBy("month")).isNull()
    return monthly_counts.withColumn(
        "delisted", when(is_last_month, 0).otherwise(col("delisted"))
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the mean `daily_return` of all symbols by date. The broadcast side has one row per date."""
    return returns.join(
        broadcast(
            returns.groupBy("date").agg(avg("daily_return").alias("market_return"))
        ),
        "date",
    )


def betas(bars: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each symbol's returns on the mean return of all symbols on the same dates."""
    symbol_return = col("daily_return")
    market_return = col("market_return")

    def has_variance(value: Column) -> Column:
        return F.max(value) > F.min(value)

    return (
        with_market_return(compute_filtered_returns(bars))
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            when(
                has_variance(market_return), regr_slope(symbol_return, market_return)
            ).alias("beta"),
            when(
                has_variance(market_return),
                regr_intercept(symbol_return, market_return),
            ).alias("alpha"),
            when(
                has_variance(market_return) & has_variance(symbol_return),
                regr_r2(symbol_return, market_return),
            ).alias("r_squared"),
        )
        .filter(col("days") >= min_days)
    )


def momentum_quintiles(bars: DataFrame) -> DataFrame:
    """Rank symbols into monthly quintiles by their prior three-month return, and report each quintile's performance.

    Each month's group contains every symbol in the market, so both the ranking and the medians use `OrderedGroups`.
    """
    members = materialize(_momentum_members(bars))
    # Safe to broadcast: one row per calendar month.
    month_sizes = broadcast(members.groupBy("month").agg(count("*").alias("size")))
    ranked = (
        OrderedGroups.of(members, ["month"], ["signal", "symbol"])
        .with_rank("rank")
        .rows()
        .join(month_sizes, "month")
    )
    quintile = call_function("div", 5 * (col("rank") - 1), col("size")).cast("int") + 1
    quintiles = materialize(ranked.withColumn("quintile", quintile).drop("symbol"))

    def last_rank(quintile_number: Column) -> Column:
        return call_function("div", quintile_number * col("size") + 4, lit(5))

    outcome_ranks = (
        OrderedGroups.of(quintiles, ["month", "quintile"], ["outcome", "rank"])
        .with_rank("place")
        .rows()
    )
    quintile_size = last_rank(col("quintile")) - last_rank(col("quintile") - 1)
    is_median_row = F.abs(2 * col("place") - quintile_size - 1) <= 1
    return outcome_ranks.groupBy("month", "quintile").agg(
        count("*").alias("symbols"),
        avg("signal").alias("mean_signal"),
        avg("outcome").alias("mean_outcome"),
        avg(when(is_median_row, col("outcome"))).alias("median_outcome"),
    )


def monthly_quantiles(
    bars: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate each month's market-wide percentiles of close, volume and relative range from mergeable sketches."""
    measures = {
        "close": col("close"),
        "volume": col("volume").cast("double"),
        "relative_range": relative_range(),
    }
    monthly_estimates = bars.groupBy(month_start(col("date")).alias("start")).agg(
        count("*").alias("bars"),
        *[
            percentile_estimates(value, percents, _QUANTILE_RANK_ERROR).alias(name)
            for name, value in measures.items()
        ],
    )
    return (
        monthly_estimates.unpivot(
            ["start", "bars"], list(measures), "measure", "estimates"
        )
        .select("*", inline("estimates"))
        .select(
            month_key(col("start")).alias("month"),
            "measure",
            "percent",
            "bars",
            "estimate",
        )
    )


def _momentum_members(bars: DataFrame) -> DataFrame:
    monthly_closes = (
        bars.repartition("symbol")
        .groupBy("symbol", month_start(col("date")).alias("start"))
        .agg(max_by("close", "date").alias("close"))
        .withColumn("month_number", month_number(col("start")))
    )
    members = monthly_closes.select(
        month_key(col("start")).alias("month"),
        "symbol",
        (lag_months("close", 1) / lag_months("close", 4) - 1).alias("signal"),
        (col("close") / lag_months("close", 1) - 1).alias("outcome"),
    )
    return members.filter(col("signal").isNotNull())

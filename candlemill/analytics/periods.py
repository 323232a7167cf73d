"""Weekly, monthly and yearly reports that extend the six gold-layer metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    grouping_id,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from candlemill.analytics.series import lag_bars
from candlemill.functions.binding import named_exprs
from candlemill.functions.periods import month_key, month_number, month_start
from candlemill.functions.rounding import MICROS_SCALE, exact_sum, from_units, to_units
from candlemill.functions.statistics import median_of_sorted
from candlemill.operators.gold import rollup_aggregates, metric_columns, monthly_totals
from candlemill.schemas import MONTH_KEY
from candlemill.sources.scratch import materialize

GRAINS = ("week", "month", "quarter", "year")


def candles(bars: DataFrame) -> DataFrame:
    """Resample to weekly, monthly, quarterly and yearly bars. All four grains share one shuffle by symbol."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in GRAINS
    ]
    return (
        bars.repartition("symbol")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum(col("volume").cast("double")).alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def metrics_rollup(bars: DataFrame) -> DataFrame:
    """Aggregate the six metrics by symbol and year, by symbol, by year and overall, weighting all bars equally."""
    monthly = monthly_totals(bars).withColumn("year", year("start"))
    level = lit(["symbol_year", "symbol", "year", "all"])[grouping_id().cast("int")]
    cubed = monthly.cube("symbol", "year").agg(
        level.alias("level"), *rollup_aggregates()
    )
    return cubed.select("level", "symbol", "year", "bars", *metric_columns())


def lag_months(value: Column | str, months: int) -> Column:
    """Return the symbol's `value` exactly `months` months before the row's `month_number`, or null if missing."""
    return first(value).over(
        Window.partitionBy("symbol")
        .orderBy("month_number")
        .rangeBetween(-months, -months)
    )


def period_changes(gold: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year relative changes in mean close and mean volume."""
    changes = [
        (
            try_divide(col(f"avg_{measure}"), lag_months(f"avg_{measure}", months)) - 1
        ).alias(f"{measure}_{suffix}")
        for measure in ("close", "volume")
        for suffix, months in (("mom", 1), ("yoy", 12))
    ]
    monthly = gold.withColumn("month_number", month_number(col("month").cast("date")))
    return monthly.select(*MONTH_KEY, "avg_close", *changes)


def top_movers(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's best and worst symbols by net price change relative to mean close.

    Each task shuffles only its local top `count` rows per month and side.
    """
    change = col("relative_change")
    sort_key = when(col("side") == "best", -change).otherwise(change)
    rank_window = Window.partitionBy("month", "side").orderBy(sort_key, "symbol")
    return (
        gold.filter(col("avg_close") > 0)
        .withColumn("relative_change", col("net_price_change") / col("avg_close"))
        .withColumn("side", explode(lit(["best", "worst"])))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select("month", "side", "position", "symbol", "net_price_change", change)
    )


def change_split(bars: DataFrame) -> DataFrame:
    """Decompose each month's price change exactly into intraday and overnight components."""
    monthly = (
        bars.select(
            "*",
            *named_exprs(
                opened=to_units("open", MICROS_SCALE),
                closed=to_units("close", MICROS_SCALE),
            ),
        )
        .withColumn("gap", coalesce(col("opened") - lag_bars("closed"), lit(0)))
        .groupBy("symbol", month_start(col("date")).alias("start"))
        .agg(
            *named_exprs(
                moves=exact_sum("closed - opened"),
                gaps=exact_sum("gap"),
                last_close="max_by(close, date)",
            )
        )
    )
    changes = named_exprs(
        intraday_change=from_units("moves", MICROS_SCALE),
        overnight_change=from_units("gaps", MICROS_SCALE),
        total_change=from_units("moves + gaps", MICROS_SCALE),
    )
    return monthly.select(
        "symbol", month_key(col("start")).alias("month"), *changes, "last_close"
    )


def liquidity(bars: DataFrame) -> DataFrame:
    """Compute each symbol's monthly turnover, volume-weighted close, median volume and share of market turnover."""
    turnover = F.sum(col("close") * col("volume"))
    monthly = materialize(
        bars.groupBy("symbol", month_start(col("date")).alias("start")).agg(
            F.count("*").alias("bars"),
            turnover.alias("turnover"),
            (turnover / F.sum(col("volume").cast("double"))).alias("weighted_close"),
            median_of_sorted(sort_array(collect_list("volume"))).alias("median_volume"),
        )
    )
    # Safe to broadcast: one row per calendar month.
    market_totals = broadcast(
        monthly.groupBy("start").agg(F.sum("turnover").alias("market_turnover"))
    )
    return monthly.join(market_totals, "start").select(
        "symbol",
        month_key(col("start")).alias("month"),
        "bars",
        "turnover",
        "weighted_close",
        "median_volume",
        (col("turnover") / col("market_turnover")).alias("market_share"),
    )

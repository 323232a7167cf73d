"""Completeness and freshness checks for the symbols expected to have data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    unix_micros,
    upper,
    when,
)

from candlemill.analytics.calendar import find_missing_days
from candlemill.functions.periods import month_key
from candlemill.functions.text import parse_number, whole_volume
from candlemill.operators.groups import OrderedGroups
from candlemill.operators.ordering import keep_latest
from candlemill.operators.quotes import has_series
from candlemill.operators.silver import parse_trade_date
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS, OHLCV_COLUMNS
from candlemill.sources.scratch import materialize

STALE_AFTER_DAYS = 5

# Number of trading days covered by the provider's compact response.
RECENT_DAYS = 100


def fetch_health(watchlist: DataFrame, payloads: DataFrame) -> DataFrame:
    """Count fetch attempts, failures and failures since the last success for each watchlist or fetched symbol."""
    succeeded = col("succeeded")
    descending_keys = {
        "age": -unix_micros("fetched_at"),
        "id_age": bitwise_not("fetch_id"),
    }
    fetch_results = materialize(
        payloads.withColumn("succeeded", has_series(col("payload"))).drop("payload")
    )
    ordered_fetches = OrderedGroups.of(
        fetch_results.withColumns(descending_keys), ["symbol"], list(descending_keys)
    )
    fetch_stats = (
        ordered_fetches.with_running_sum("successes_since", succeeded.cast("int"))
        .rows()
        .groupBy("symbol")
        .agg(
            count("*").alias("attempts"),
            count_if(~succeeded).alias("failures"),
            F.max(when(succeeded, col("fetched_at"))).alias("last_success"),
            count_if(col("successes_since") == 0).alias("failures_since"),
        )
    )
    watchlist_symbols = (
        watchlist.select("symbol").distinct().withColumn("listed", lit(True))
    )
    defaults = {"listed": False, "attempts": 0, "failures": 0, "failures_since": 0}
    return watchlist_symbols.join(fetch_stats, "symbol", "full").fillna(defaults)


def freshness(
    watchlist: DataFrame, bars: DataFrame, stale_after: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Report each watchlist symbol's freshness relative to the latest bar of any symbol, not to wall-clock time."""
    latest_bar_aggs = F.max("date").alias("last_date"), max_by("close", "date").alias(
        "last_close"
    )
    latest_bars = materialize(bars.groupBy("symbol").agg(*latest_bar_aggs))
    lag_days = col("days_behind")
    return (
        watchlist.select("symbol")
        .distinct()
        .join(latest_bars, "symbol", "left")
        .withColumn(
            "days_behind",
            datediff(latest_bars.agg(F.max("last_date")).scalar(), "last_date"),
        )
        .withColumn(
            "status",
            when(lag_days.isNull(), "absent")
            .when(lag_days > stale_after, "stale")
            .otherwise("fresh"),
        )
    )


def refetch_plan(
    watchlist: DataFrame, bars: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Return the watchlist symbols to backfill: those with no bars or a missing trading day after their first bar.

    `since` is the earliest missing day. `extent` is `recent` if the compact response covers that day, else `full`.
    """
    gaps = find_missing_days(bars)
    extent = when(col("days_back") <= recent_days, "recent").otherwise("full")
    coverage = watchlist.select("symbol").distinct().join(gaps, "symbol", "left")
    incomplete = coverage.filter("missing_days IS NULL OR missing_days > 0")
    return incomplete.select("symbol", "since", "missing_days", extent.alias("extent"))


def spelling_variants(bars: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequent one only in case or surrounding spaces, fragmenting its history."""
    normalized_symbol = upper(trim("symbol")).alias("plain")
    symbol_aggs = (
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    variants = materialize(
        bars.groupBy("symbol").agg(*symbol_aggs).select("*", normalized_symbol)
    )
    most_frequent = min_by(struct("symbol", "bars"), struct(-col("bars"), "symbol"))
    canonical_symbols = (
        variants.groupBy("plain")
        .agg(most_frequent.alias("usual"))
        .select("plain", "usual.*")
    )
    return (
        variants.join(
            canonical_symbols.toDF("plain", "usual_symbol", "usual_bars"), "plain"
        )
        .filter("symbol != usual_symbol")
        .select(
            "symbol", "bars", "first_date", "last_date", "usual_symbol", "usual_bars"
        )
    )


def reconcile_history(
    history: DataFrame, bars: DataFrame, order_col: str = "line_no"
) -> DataFrame:
    """Count matching, mismatched, history-only and silver-only days per symbol and month.

    History is deduplicated first, keeping the last row by `order_col` for each symbol and date.
    """
    deduplicated = keep_latest(
        parse_trade_date(history.filter(col("symbol") != "")), BAR_KEY, [order_col]
    )
    parsed = deduplicated.withColumns(
        {name: parse_number(col(name)) for name in OHLCV_COLUMNS}
    )
    ohlcv = struct(*PRICE_COLUMNS, whole_volume(col("volume")).alias("volume"))
    history_bars = parsed.select(*BAR_KEY, ohlcv.alias("recorded"))
    joined = history_bars.join(
        bars.select(*BAR_KEY, struct(*OHLCV_COLUMNS).alias("clean")), BAR_KEY, "full"
    )
    return joined.groupBy("symbol", month_key(col("date")).alias("month")).agg(
        count_if(col("recorded") == col("clean")).alias("matched"),
        count_if(col("recorded") != col("clean")).alias("different"),
        count_if(col("clean").isNull()).alias("history_only"),
        count_if(col("recorded").isNull()).alias("silver_only"),
    )

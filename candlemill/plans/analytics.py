"""Market analytics over the clean bars of the bronze table."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import (
    calendar,
    correlation,
    factor,
    indicators,
    market,
    periods,
    portfolio,
    returns,
    risk,
    similarity,
    studies,
)
from candlemill.plans.inputs import read_clean_bars, gold, materialize_bars


def missing_market_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of trading days missing from each symbol's history."""
    return calendar.missing_days(materialize_bars(spark, folder))


def filled_daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Align every symbol to the shared trading calendar, forward-filling missing closes."""
    return calendar.fill_closes(materialize_bars(spark, folder, "close", "volume"))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute close-to-close, overnight and cumulative returns."""
    return returns.daily_returns(read_clean_bars(spark, folder))


def price_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of at least five rising, falling or unchanged closes."""
    return returns.price_streaks(read_clean_bars(spark, folder))


def split_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stock splits and back-adjust earlier closes and volumes."""
    return returns.adjust_for_splits(read_clean_bars(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a symbol traded more than three times its usual volume."""
    return returns.volume_spikes(read_clean_bars(spark, folder))


def moving_average_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 20-, 50- and 200-day moving averages with bands at two standard deviations."""
    return indicators.moving_average_bands(read_clean_bars(spark, folder))


def average_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which the 20-day moving average crosses the 50-day moving average."""
    return indicators.average_crossovers(read_clean_bars(spark, folder))


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages (EMA) and the MACD indicator."""
    return indicators.ema_macd(read_clean_bars(spark, folder))


def rsi_atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) and average true range (ATR)."""
    return indicators.rsi_atr(read_clean_bars(spark, folder))


def year_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 52-week high and low for each bar."""
    return indicators.year_high_low(read_clean_bars(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annualized volatility and typical daily range over a rolling 21-bar window."""
    return risk.rolling_volatility(read_clean_bars(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return risk.max_drawdown(read_clean_bars(spark, folder))


def value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value at risk and expected shortfall per symbol and year."""
    return risk.value_at_risk(read_clean_bars(spark, folder))


def return_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bad ticks and price shocks by iteratively removing outlier returns until none remain."""
    return risk.return_outliers(read_clean_bars(spark, folder))


def period_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weeks, months, quarters and years."""
    return periods.candles(read_clean_bars(spark, folder))


def gold_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the six gold metrics per symbol and year, per symbol, per year and overall."""
    return periods.metrics_rollup(read_clean_bars(spark, folder))


def gold_period_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes in monthly price and volume."""
    return periods.period_changes(gold(spark, folder))


def monthly_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best- and ten worst-performing symbols for each month."""
    return periods.top_movers(gold(spark, folder))


def monthly_change_split(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each month's price change into intraday and overnight components."""
    return periods.change_split(read_clean_bars(spark, folder))


def monthly_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's monthly turnover, weighted price and market share."""
    return periods.liquidity(read_clean_bars(spark, folder))


def market_breadth_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily advance/decline counts and an equal-weighted index."""
    return market.breadth_index(read_clean_bars(spark, folder))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the symbols listed, halted, resumed and delisted each month."""
    return market.listing_changes(read_clean_bars(spark, folder))


def symbol_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's market beta."""
    return market.betas(read_clean_bars(spark, folder))


def momentum_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the forward performance of each three-month momentum quintile."""
    return market.momentum_quintiles(read_clean_bars(spark, folder))


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the 20/50-day crossover strategy on each symbol, net of costs, against buy-and-hold."""
    return studies.crossover_backtest(read_clean_bars(spark, folder))


def spike_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Measure market-relative returns in the days before and after a volume spike."""
    return studies.spike_event_study(materialize_bars(spark, folder, "close", "volume"))


def approx_market_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate market-wide percentiles of price, volume and relative range for each month."""
    return market.monthly_quantiles(read_clean_bars(spark, folder))


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's top five peers by return correlation."""
    return correlation.closest_peers(read_clean_bars(spark, folder))


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into connected components linked by strong correlations."""
    return correlation.clusters(materialize_bars(spark, folder, "close"))


def approx_similar_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbol pairs with very similar return histories. The search is approximate and may miss a few."""
    return similarity.similar_pairs(read_clean_bars(spark, folder))


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of returns."""
    return factor.market_factor(read_clean_bars(spark, folder))


def min_variance_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weights of the fully invested, long-only minimum-variance portfolio."""
    return portfolio.min_variance_portfolio(materialize_bars(spark, folder, "close"))

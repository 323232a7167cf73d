"""Run audits, analytics and models on a live lake. Report names match the corresponding named queries.

Reports read the stored silver and gold layers, so bronze is cleaned once per load rather than once per report.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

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
from candlemill.audits import (
    coverage,
    dead_letters,
    estimates,
    landing,
    prices,
    suppliers,
    topic,
)
from candlemill.lake import Lake
from candlemill.models import anomalies, forecasts, garch, regimes, segments
from candlemill.sources.csv import FILE_ORDER
from candlemill.sources.topics import FolderTopics


@dataclass(frozen=True)
class Report:
    """A report function and its input names, each of which is a `Lake` attribute, `watchlist` or `cutoff`."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]


def _define_reports(
    *inputs: str, **functions: Callable[..., DataFrame]
) -> dict[str, Report]:
    return {name: Report(function, inputs) for name, function in functions.items()}


def _layer_sizes(
    history: DataFrame, messages: DataFrame, letters: DataFrame, bronze: DataFrame
) -> DataFrame:
    return landing.layer_sizes(
        {"history": history, "topic": messages, "dead_letters": letters}, bronze
    )


REPORTS = {
    **_define_reports("payloads", provider_restatements=suppliers.restated_values),
    **_define_reports("watchlist", "payloads", fetch_health=coverage.fetch_health),
    **_define_reports(
        "watchlist",
        "silver",
        symbol_freshness=coverage.freshness,
        refetch_plan=coverage.refetch_plan,
    ),
    **_define_reports(
        "prices",
        message_schema_drift=topic.schema_drift,
        salvageable_messages=topic.salvageable_bars,
    ),
    **_define_reports("prices", "bronze", topic_backlog=topic.landing_backlog),
    **_define_reports("dead_letters", dlq_error_summary=dead_letters.error_summary),
    **_define_reports(
        "dead_letters", "silver", dlq_unresolved_bars=dead_letters.unresolved_bars
    ),
    **_define_reports(
        "history", "prices", "dead_letters", "bronze", layer_row_counts=_layer_sizes
    ),
    **_define_reports(
        "history",
        "silver",
        history_silver_reconcile=lambda history, bars: coverage.reconcile_history(
            history, bars, FILE_ORDER
        ),
    ),
    **_define_reports(
        "bronze",
        approx_distinct_bars=estimates.distinct_bars,
        approx_heavy_symbols=estimates.heavy_symbols,
        approx_publish_latency=estimates.publish_latency,
        bar_revision_history=landing.revision_history,
        bronze_column_profile=landing.column_profile,
        closes_as_known=landing.closes_as_known,
        daily_landing_profile=landing.landing_profile,
        symbol_routing_audit=topic.routing_audit,
        topic_offset_gaps=topic.offset_gaps,
    ),
    **_define_reports(
        "silver",
        approx_market_quantiles=market.monthly_quantiles,
        approx_similar_symbols=similarity.similar_pairs,
        average_crossovers=indicators.average_crossovers,
        bar_anomaly_scores=anomalies.anomaly_scores,
        bar_consistency_audit=prices.impossible_bars,
        bar_repairs=prices.repairs,
        correlated_peers=correlation.closest_peers,
        correlation_clusters=correlation.clusters,
        crossover_backtest=studies.crossover_backtest,
        daily_returns=returns.daily_returns,
        ema_macd=indicators.ema_macd,
        filled_daily_closes=calendar.fill_closes,
        garch_volatility=garch.garch_volatility,
        gold_rollup=periods.metrics_rollup,
        listing_changes=market.listing_changes,
        market_breadth_index=market.breadth_index,
        market_factor=factor.market_factor,
        market_regimes=regimes.market_regimes,
        max_drawdown=risk.max_drawdown,
        min_variance_portfolio=portfolio.min_variance_portfolio,
        missing_market_days=calendar.missing_days,
        momentum_quintiles=market.momentum_quintiles,
        monthly_change_split=periods.change_split,
        monthly_liquidity=periods.liquidity,
        moving_average_bands=indicators.moving_average_bands,
        period_candles=periods.candles,
        price_streaks=returns.price_streaks,
        return_outliers=risk.return_outliers,
        rolling_volatility=risk.rolling_volatility,
        rsi_atr=indicators.rsi_atr,
        spike_event_study=studies.spike_event_study,
        split_adjusted_bars=returns.adjust_for_splits,
        symbol_beta=market.betas,
        symbol_segments=segments.segment_symbols,
        symbol_spelling_variants=coverage.spelling_variants,
        value_at_risk=risk.value_at_risk,
        volume_spikes=returns.volume_spikes,
        year_high_low=indicators.year_high_low,
    ),
    **_define_reports(
        "silver",
        "cutoff",
        monthly_volume_forecast=lambda bars, cutoff: forecasts.next_month_volume(
            bars, cutoff
        ).rows,
        next_day_direction=lambda bars, cutoff: forecasts.next_day_direction(
            bars, cutoff
        ).rows,
        next_day_range=lambda bars, cutoff: forecasts.next_day_range(bars, cutoff).rows,
    ),
    **_define_reports(
        "gold",
        gold_period_changes=periods.period_changes,
        monthly_top_movers=periods.top_movers,
    ),
}


def run_report(
    lake: Lake,
    name: str,
    watchlist: DataFrame | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Run a report from `REPORTS`. Some reports require a `watchlist`, and forecasts require a training `cutoff`."""
    report = REPORTS[name]
    params = {"watchlist": watchlist, "cutoff": cutoff}
    if missing := [
        key for key in report.inputs if key in params and params[key] is None
    ]:
        raise ValueError(f"{name} needs a {missing[0]}")
    if report.compute is topic.offset_gaps and isinstance(lake.topics, FolderTopics):
        if not lake.bronze.landed().isEmpty():
            raise ValueError(
                "the offsets of a folder topic aren't consecutive, so their gaps are no losses"
            )
    return report.compute(
        *[
            params[key] if key in params else getattr(lake, key).read()
            for key in report.inputs
        ]
    )

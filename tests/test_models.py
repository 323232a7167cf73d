"""Test models against brute-force references, holdout data and synthetic ground truth."""

import math
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from candlemill.analytics.risk import return_outliers
from candlemill.models import forecasts
from candlemill.models.anomalies import anomaly_scores
from candlemill.models.garch import garch_volatility
from candlemill.models.segments import segment_symbols
from candlemill.plans import inputs
from candlemill.schemas import SILVER, OHLCV_COLUMNS
from tests.building import bars_from_closes, make_dataframe, weekdays
from tests.comparing import assert_same_rows

CUTOFF = date(2024, 9, 1)
FORECASTS = [
    forecasts.next_day_direction,
    forecasts.next_day_range,
    forecasts.next_month_volume,
]


def generate_market_data(volatility: np.ndarray, symbols: int = 12) -> list[dict]:
    rng, rows = np.random.default_rng(4), []
    for symbol_index in range(symbols):
        close = 10.0 * (symbol_index + 1)
        for day, sigma in zip(weekdays(len(volatility)), volatility):
            open_price = close * math.exp(rng.normal(0, sigma / 3))
            close = open_price * math.exp(rng.normal(0, sigma))
            high_factor, low_factor = 1 + sigma * rng.random(2)
            volume = int(1e6 * sigma * rng.lognormal(0, 0.3))
            values = (
                open_price,
                max(open_price, close) * high_factor,
                min(open_price, close) / low_factor,
                close,
                volume,
            )
            rows.append(
                {
                    "symbol": f"S{symbol_index}",
                    "date": day,
                    **dict(zip(OHLCV_COLUMNS, values)),
                }
            )
    return rows


def reference_garch(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    variance = long_run_variance = np.mean(returns**2)
    log_likelihood = 0
    for daily_return in returns:
        log_likelihood = (
            log_likelihood - (np.log(variance) + daily_return**2 / variance) / 2
        )
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecasts_have_no_lookahead_bias(spark, forecast):
    bars = make_dataframe(spark, SILVER, generate_market_data(np.full(460, 0.02)))
    day = date(2024, 9, 2)
    scale_factor = when(col("date") >= day, 3).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: col(name) * scale_factor for name in ("high", "close", "volume")}
    )

    def get_first_predictions(df) -> list[tuple]:
        return [
            (*row[:2], row[-1])
            for row in forecast(df, CUTOFF).rows.collect()
            if row[1] in (day, "2024-09")
        ]

    assert len(expected := get_first_predictions(bars)) == 12
    assert_same_rows(get_first_predictions(perturbed_bars), expected)


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecasts_fall_back_and_log_without_training_data(spark, forecast, caplog):
    caplog.set_level("INFO", "candlemill")
    result = forecast(
        make_dataframe(
            spark, SILVER, generate_market_data(np.full(60, 0.02), symbols=2)
        ),
        date(2020, 1, 1),
    )
    predictions = {row[-1] for row in result.rows.collect()}
    assert (
        result.training_cases == 0
        and not result.is_fitted
        and "nothing was fitted" in caplog.text
    )
    assert len(predictions) > 1 and all(0 < value < math.inf for value in predictions)


@pytest.mark.parametrize(
    "moves, sign",
    [([1, -1] * 30, -1), (([1] * 10 + [-1] * 10) * 3, 1)],
    ids=["zigzag", "trends"],
)
def test_weight_sign_matches_labels_on_small_training_set(spark, moves, sign):
    bars = bars_from_closes(spark, {"AAA": 100 + np.cumsum(moves)})
    forecast = forecasts.next_day_direction(bars, weekdays(60)[50])
    assert forecast.is_fitted and forecast.training_cases == 30
    assert np.sign(forecast.model.weights["last_move"]) == sign


def test_forecasts_fit_volume_growth_and_wide_ranges_on_small_training_set(spark):
    days = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(30)]
    rows = [
        ("AAA", day, 1.8 + 0.05 * (i % 2), 1.0, 1.0, 100 * 2**i + i)
        for i, day in enumerate(days)
    ]
    bars = make_dataframe(
        spark,
        "symbol string, date date, high double, low double, close double, volume long",
        rows,
    )
    for forecast in (forecasts.next_month_volume, forecasts.next_day_range):
        predictions = forecast(bars, days[27]).rows.collect()
        assert (
            [row.predicted for row in predictions]
            == pytest.approx([row.actual for row in predictions], rel=0.05)
            != []
        )


@pytest.mark.parametrize("levels", [[5, 5, 5], [5, 9, 9], [5] * 30 + [6, 7, 8, 900]])
def test_segment_count_matches_distinct_price_levels_up_to_limit(spark, levels):
    bars = bars_from_closes(
        spark, {f"S{i}": [level] * 20 for i, level in enumerate(levels)}
    )
    assert {row.segment for row in segment_symbols(bars).collect()} == set(
        range(min(4, len(set(levels))))
    )


def test_symbol_with_infinite_feature_gets_separate_segment(spark):
    rows = generate_market_data(np.full(20, 0.02))
    rows += [row | {"symbol": "WORTHLESS", "close": 5e-324} for row in rows[:20]]
    segments = dict(
        segment_symbols(make_dataframe(spark, SILVER, rows))
        .select("symbol", "segment")
        .collect()
    )
    assert segments.pop("WORTHLESS") not in segments.values()


def test_anomaly_scores_flag_only_injected_anomalies(spark):
    rows = generate_market_data(np.full(200, 0.015), symbols=4)
    anomalies = {
        50: (
            "close_spike",
            {name: rows[50][name] * 2 for name in ("open", "high", "low", "close")},
        ),
        250: ("range", {"high": rows[250]["high"] * 2}),
        300: ("volume", {"volume": rows[300]["volume"] * 1000}),
        450: ("outside_range", {"high": rows[450]["low"], "low": rows[450]["high"]}),
        500: ("frozen", {name: rows[499][name] for name in OHLCV_COLUMNS}),
    }
    for index, (_, overrides) in anomalies.items():
        rows[index] |= overrides
    for row in rows[700:]:
        row |= {name: row[name] / 2 for name in ("open", "high", "low", "close")}
    rows.append(rows[0] | {"symbol": "ALONE"})

    scores = anomaly_scores(make_dataframe(spark, SILVER, rows)).collect()
    assert len(scores) == len(rows) and all(0 <= row.score < math.inf for row in scores)
    assert {(row.symbol, row.date): row.signal for row in scores if row.is_anomaly} == {
        (rows[index]["symbol"], rows[index]["date"]): signal
        for index, (signal, _) in anomalies.items()
    }

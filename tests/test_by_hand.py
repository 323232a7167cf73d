"""Test reports on small inputs against manually computed results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from candlemill.analytics.indicators import rsi_atr
from candlemill.analytics.market import listing_changes, momentum_quintiles
from candlemill.analytics.returns import adjust_for_splits
from candlemill.analytics.studies import crossover_backtest, spike_event_study
from candlemill.audits.coverage import refetch_plan, spelling_variants
from candlemill.audits.landing import closes_as_known
from candlemill.audits.prices import repairs
from candlemill.audits.suppliers import find_duplicate_files, restated_values
from candlemill.audits.topic import landing_backlog, salvageable_bars
from candlemill.operators.silver import clean_bars
from candlemill.schemas import BRONZE, CSV_FILES, MESSAGES, QUOTE_PAYLOADS, WATCHLIST
from tests.building import (
    timestamp_at,
    bars_from_closes,
    make_price_fields,
    make_dataframe,
    landed,
    make_message,
    weekdays,
)
from tests.comparing import assert_same_rows

MISSING_CLOSE = np.nan


def test_point_in_time_closes_exclude_future_corrections(spark):
    bronze = [
        landed(0, date="2024-05-31", close=10.0),
        landed(1, date="2024-05-01", close=7.0, kafka_timestamp=timestamp_at(days=1)),
        landed(2, date="2024-05-31", close=11.0, kafka_timestamp=timestamp_at(days=2)),
    ]
    rows = (
        closes_as_known(make_dataframe(spark, BRONZE, bronze))
        .orderBy("known_on")
        .collect()
    )
    assert [(row.known_on.day, row.close) for row in rows] == [
        (1, 10.0),
        (2, 10.0),
        (3, 11.0),
    ]
    assert {(row.date, row.final_close) for row in rows} == {(date(2024, 5, 31), 11.0)}


def test_repairs_only_unambiguous_price_errors(spark):
    bronze = [
        landed(0, symbol="sound"),
        landed(1, symbol="swapped", high=9.0, low=11.0),
        landed(2, symbol="shifted", close=105.0),
        landed(3, symbol="doubled", close=21.0),
        landed(4, symbol="negative", low=-9.0),
    ]
    assert_same_rows(
        repairs(clean_bars(make_dataframe(spark, BRONZE, bronze))).drop("date"),
        [
            ("swapped", "high,low", 10.0, 11.0, 9.0, 10.5),
            ("shifted", "close", 10.0, 11.0, 9.0, 10.5),
        ],
    )


def test_refetch_plan_starts_at_first_missing_day(spark):
    closes = {
        "whole": [1, 1, 1, 1, 1],
        "new": [MISSING_CLOSE, MISSING_CLOSE, 1, 1, 1],
        "stale": [1, 1, 1],
        "holed": [1, MISSING_CLOSE, 1, MISSING_CLOSE, 1],
    }
    watchlist = make_dataframe(spark, WATCHLIST, enumerate([*closes, "absent"]))
    days = weekdays(5)
    assert_same_rows(
        refetch_plan(watchlist, bars_from_closes(spark, closes), recent_days=2),
        [
            ("stale", days[3], 2, "recent"),
            ("holed", days[1], 2, "full"),
            ("absent", None, None, "full"),
        ],
    )


def test_backlog_starts_after_last_ingested_offset(spark):
    messages = make_dataframe(
        spark,
        MESSAGES,
        [
            make_message(5, "old"),
            make_message(6, "next"),
            make_message(0, None, partition=1),
        ],
    )
    backlog = landing_backlog(messages, make_dataframe(spark, BRONZE, [landed(5)]))
    assert_same_rows(
        backlog.drop("waiting_since"), [(0, 5, 6, 1, 4), (1, None, 0, 1, 0)]
    )


def test_salvage_recovers_format_errors_but_not_invalid_values(spark):
    uppercase_fields = {
        name.upper(): value for name, value in make_price_fields().items()
    }
    payloads = [
        make_price_fields(),
        make_price_fields(close="10.5"),
        make_price_fields(volume=100.9),
        uppercase_fields,
        make_price_fields(close="-1"),
        make_price_fields(close="x"),
    ]
    salvaged_df = salvageable_bars(
        make_dataframe(
            spark, MESSAGES, [make_message(*pair) for pair in enumerate(payloads)]
        )
    )
    assert_same_rows(
        salvaged_df.select("msg_offset", "close", "volume"),
        [(offset, 10.5, 100) for offset in (1, 2, 3)],
    )


def test_listing_changes_are_counted_per_month(spark):
    months = {"steady": (1, 2, 3), "paused": (1, 3), "brief": (2,)}
    rows = [
        (symbol, date(2024, month, 15)) for symbol in months for month in months[symbol]
    ]
    assert_same_rows(
        listing_changes(make_dataframe(spark, "symbol string, date date", rows)),
        [
            ("2024-01", 2, 2, 0, 1, 0),
            ("2024-02", 2, 1, 0, 0, 1),
            ("2024-03", 2, 0, 1, 0, 0),
        ],
    )


def test_backtest_trades_at_signal_bar_close(spark):
    bars = bars_from_closes(spark, {"AAA": [10, 10, 11, 12, 9, 10]})
    result = crossover_backtest(bars, short=1, long=2, cost=0.01).first()
    assert (result.days, result.days_held, result.trades) == (4, 2, 2)
    assert (result.strategy_return, result.hold_return) == pytest.approx(
        (9 / 11 * 0.99**2 - 1, 0)
    )


def test_event_study_includes_split_day_spike_and_measures_distance_in_bars(spark):
    bars = bars_from_closes(
        spark, {"split": [100] * 20 + [110, 55, 66], "still": [10] * 23}
    )
    is_spike = (col("symbol") == "split") & (col("date") == weekdays(22)[-1])
    study = spike_event_study(
        bars.withColumn("volume", when(is_spike, 900).otherwise(100)), before=2, after=2
    )
    assert_same_rows(
        study.select("distance", "events", "measured", "mean_excess"),
        [(-2, 1, 1, 0.0), (-1, 1, 1, 0.05), (0, 1, 0, None), (1, 1, 1, 0.1)],
    )


def test_duplicate_files_are_detected_by_content_not_name(spark):
    content = "\u00e9,1"
    files = [
        (5, "b", content),
        (2, "a", content),
        (9, "c", content),
        (3, "a", "x"),
        (6, "e", ""),
        (7, "e", ""),
    ]
    assert_same_rows(
        find_duplicate_files(make_dataframe(spark, CSV_FILES, files)).drop("digest"),
        [(4, 3, 2, 9, "a")],
    )


def test_most_frequent_spelling_is_canonical(spark):
    bars = bars_from_closes(
        spark,
        {"abc": [1] * 3, "ABC": [1] * 2, " ABC": [1], "X": [1], "x": [1], "A BC": [1]},
    )
    assert_same_rows(
        spelling_variants(bars).drop("first_date", "last_date"),
        [("ABC", 2, "abc", 3), (" ABC", 1, "abc", 3), ("x", 1, "X", 1)],
    )


def test_wilder_smoothing_is_seeded_with_simple_average(spark):
    bars = bars_from_closes(
        spark, {"rises": [*range(100, 115), 101], "flat": [5] * 15, "short": [5] * 14}
    )
    assert_same_rows(
        rsi_atr(bars).drop("date"),
        [
            ("rises", 1.0, 1.0, 100.0),
            ("rises", 13.0, 26 / 14, 50.0),
            ("flat", 0.0, 0.0, 50.0),
        ],
    )


def test_split_adjustments_compound_backwards(spark):
    adjusted = (
        adjust_for_splits(bars_from_closes(spark, {"AAA": [120, 61, 44, 220]}))
        .orderBy("date")
        .collect()
    )
    expected = [
        (1, 0.4, 300, 40),
        (2, 0.2, 305, 20),
        (1, 0.2, 220, 20),
        (0.2, 1, 220, 100),
    ]
    assert np.array([row[2:] for row in adjusted]) == pytest.approx(np.array(expected))


def test_momentum_buckets_six_symbols_into_quintiles(spark):
    closes = {1: [10] * 6, 4: [8, 9, 10, 10, 12, 20], 5: [4, 9, 11, 12, 6, 30]}
    rows = [
        ("ABCDEF"[i], date(2024, month, 9), float(closes[month][i]))
        for month in closes
        for i in range(6)
    ]
    rows += [
        ("A", date(2024, 5, 1), 99.0),
        ("too new", date(2024, 4, 9), 1.0),
        ("too new", date(2024, 5, 9), 1.0),
    ]
    assert_same_rows(
        momentum_quintiles(
            make_dataframe(spark, "symbol string, date date, close double", rows)
        ).drop("median_outcome"),
        [
            ("2024-05", 1, 2, -0.15, -0.25),
            ("2024-05", 2, 1, 0.0, 0.1),
            ("2024-05", 3, 1, 0.0, 0.2),
            ("2024-05", 4, 1, 0.2, -0.5),
            ("2024-05", 5, 1, 1.0, 0.5),
        ],
    )

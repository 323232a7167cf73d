"""Test that a task comparing symbol blocks materializes only the two panels it is currently processing."""

import gc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    format_string,
    lit,
    pmod,
    xxhash64,
)

from candlemill.analytics import correlation, vectors
from candlemill.session import changed_settings
from tests.building import bars_from_closes
from tests.comparing import assert_same_rows

SYMBOL_PAIRS = [(f"A{i}", f"B{i}") for i in range(8)]
MANY_SYMBOL_PAIRS = [(f"A{i}", f"B{i}") for i in range(3_000)]


@pytest.fixture
def bars(spark):
    """Generate synthetic bars in which each symbol is correlated only with its paired symbol."""
    closes = 50 * np.cumprod(
        1 + np.random.default_rng(3).normal(0, 0.02, (len(SYMBOL_PAIRS), 80)), axis=1
    )
    return bars_from_closes(
        spark,
        {
            symbol: series
            for pair, series in zip(SYMBOL_PAIRS, closes)
            for symbol in pair
        },
    )


@pytest.fixture
def two_panels_at_most(spark, monkeypatch):
    """Split blocks into several multi-panel Arrow batches and fail a comparison if more than two panels are in memory."""
    original_correlations = correlation.correlations

    def correlate_with_memory_check(left, right, min_days):
        if (
            panel_count := sum(type(obj) is type(left) for obj in gc.get_objects())
        ) > 2:
            raise MemoryError(f"{panel_count} panels are laid out at once")
        return original_correlations(left, right, min_days)

    monkeypatch.setattr(correlation, "correlations", correlate_with_memory_check)
    monkeypatch.setattr(vectors, "_PANEL_SYMBOLS", 3)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def test_peers_are_found_with_two_panels_in_memory(bars, two_panels_at_most):
    peers = correlation.closest_peers(bars, count=1, block_symbols=8)
    assert_same_rows(
        peers.select("symbol", "peer"),
        SYMBOL_PAIRS + [pair[::-1] for pair in SYMBOL_PAIRS],
    )


def test_clusters_are_found_with_two_panels_in_memory(bars, two_panels_at_most):
    expected = [(symbol, pair[0], 2, 1) for pair in SYMBOL_PAIRS for symbol in pair]
    assert_same_rows(correlation.clusters(bars, block_symbols=8), expected)


@pytest.fixture
def many_bars(spark):
    """Generate 100 days of synthetic closing prices for a large set of perfectly correlated symbol pairs."""
    pair_index = col("id") % len(MANY_SYMBOL_PAIRS)
    day = (col("id") / len(MANY_SYMBOL_PAIRS)).cast("int")
    return spark.range(100 * len(MANY_SYMBOL_PAIRS)).select(
        explode(
            array(*[format_string(f"{prefix}%d", pair_index) for prefix in "AB"])
        ).alias("symbol"),
        date_from_unix_date(day).alias("date"),
        (50 + pmod(xxhash64("id"), lit(1_000)) / 500).alias("close"),
    )


@pytest.fixture
def no_whole_blocks(monkeypatch):
    """A comparison fails if the returns of over half of the larger market are in its task's memory."""
    original_correlations = correlation.correlations
    max_symbols = len(MANY_SYMBOL_PAIRS)

    def correlate_with_memory_check(left, right, min_days):
        batches = [
            obj
            for obj in gc.get_objects()
            if type(obj) is pa.RecordBatch and "returns" in obj.schema.names
        ]
        symbols = {
            symbol for batch in batches for symbol in batch["symbol"].to_pylist()
        }
        if not len(left.symbols) <= len(symbols) <= max_symbols:
            raise MemoryError(f"the returns of {len(symbols)} symbols are held at once")
        return original_correlations(left, right, min_days)

    monkeypatch.setattr(correlation, "correlations", correlate_with_memory_check)


def test_peers_are_found_without_materializing_whole_blocks(many_bars, no_whole_blocks):
    peers = correlation.closest_peers(
        many_bars, count=1, block_symbols=len(MANY_SYMBOL_PAIRS)
    )
    assert_same_rows(
        peers.select("symbol", "peer"),
        MANY_SYMBOL_PAIRS + [pair[::-1] for pair in MANY_SYMBOL_PAIRS],
    )


def test_clusters_are_found_without_materializing_whole_blocks(
    many_bars, no_whole_blocks
):
    expected = [
        (symbol, pair[0], 2, 1) for pair in MANY_SYMBOL_PAIRS for symbol in pair
    ]
    assert_same_rows(
        correlation.clusters(many_bars, block_symbols=len(MANY_SYMBOL_PAIRS)), expected
    )


def test_comparison_with_empty_block_adds_no_edges(bars):
    expected = [(symbol, pair[0], 2, 1) for pair in SYMBOL_PAIRS for symbol in pair]
    assert_same_rows(correlation.clusters(bars, block_symbols=1), expected)

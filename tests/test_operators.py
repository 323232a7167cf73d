"""Unit tests for operators on small, handwritten datasets."""

import itertools
import json
import random
import time
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand

from candlemill.operators.components import connected_components
from candlemill.operators.gold import gold_rows
from candlemill.operators.groups import OrderedGroups
from candlemill.operators.messages import partition_for_symbol
from candlemill.operators.ordering import with_message_order, union_feeds
from candlemill.operators.silver import clean_bars, merge_outcomes
from candlemill.plans.ingest_steps import encode_messages, sort_bars_by_date
from candlemill.plans.layer_steps import sort_monthly
from candlemill.plans.statements import render_sql
from candlemill.schemas import BRONZE, PRICE_FIELDS, QUOTE_PAYLOADS
from candlemill.sources.tables import read_table
from tests.building import timestamp_at, make_dataframe, landed
from tests.comparing import assert_same_rows, get_data_dir, run_sql


def test_bars_are_sorted_by_date_within_each_fetch(spark):
    rows = sort_bars_by_date(spark, get_data_dir("sf0.01")).collect()
    dates_per_fetch = [
        [row.date for row in group]
        for _, group in itertools.groupby(rows, lambda row: row.fetch_id)
    ]
    assert len(dates_per_fetch) == len({row.fetch_id for row in rows})
    assert all(dates == sorted(dates) for dates in dates_per_fetch)


def test_symbol_partitioning_is_deterministic(spark):
    symbols = make_dataframe(
        spark, "symbol string", [("AAA",), ("BBB",), ("CCC",), ("DDD",)]
    )
    assert [
        row[0] for row in symbols.select(partition_for_symbol(col("symbol"))).collect()
    ] == [3, 0, 2, 3]


def test_encoded_messages_round_trip_through_standard_json_parser(spark):
    data_dir = get_data_dir("sf0.01")
    encoded = encode_messages(spark, data_dir).collect()
    decoded = [
        (offset, *map(json.loads(text).get, PRICE_FIELDS.names))
        for offset, text in encoded
    ]
    expected = run_sql(data_dir, render_sql("topic_sink")).select(
        ["msg_offset", *PRICE_FIELDS.names]
    )
    assert_same_rows(decoded, zip(*expected.to_pydict().values()))


def test_deduplication_keeps_latest_valid_record(spark):
    bronze = [
        landed(9, close=1.0, kafka_timestamp=timestamp_at(seconds=-1), msg_partition=3),
        landed(8, close=2.0),
        landed(1, close=3.0, msg_partition=1),
        landed(2, close=4.0, msg_partition=1, date=" 2024-1-2T"),
        landed(3, close=0.0, msg_partition=1),
        landed(4, close=6.0, msg_partition=1, source=None),
    ]
    assert [
        bar.close for bar in clean_bars(make_dataframe(spark, BRONZE, bronze)).collect()
    ] == [4.0]


def test_merge_outcomes(spark):
    existing = [
        landed(5, symbol=symbol, open=0.0)
        for symbol in ("same", "update", "stale", "untouched")
    ]
    incoming = [
        landed(6, symbol="same", open=-0.0),
        landed(5, symbol="update", close=12.0),
        landed(4, symbol="stale", close=12.0),
        landed(1, symbol="insert", close=12.0),
    ]
    outcomes = merge_outcomes(
        *(
            clean_bars(make_dataframe(spark, BRONZE, rows))
            for rows in (existing, incoming)
        )
    )
    assert_same_rows(
        outcomes.filter("symbol = action").select("action", "old_close", "close"),
        [
            ("same", 10.5, 10.5),
            ("update", 10.5, 12.0),
            ("stale", 10.5, 10.5),
            ("insert", None, 12.0),
        ],
    )


def test_gold_is_unaffected_by_row_order_and_duplicates(spark):
    bronze = read_table(spark, get_data_dir("sf0.001"), "bronze_bars")
    shuffled = bronze.union(bronze).orderBy(rand(1)).repartition(5)
    assert sorted(gold_rows(clean_bars(shuffled)).collect()) == sorted(
        gold_rows(clean_bars(bronze)).collect()
    )


def test_union_feeds_aligns_columns_by_name(spark):
    old_df = make_dataframe(spark, "a int, b int", [(1, 2)])
    new_df = make_dataframe(spark, "c int, a int", [(3, 4)])
    assert_same_rows(
        union_feeds(old_df, new_df).select("generation", "a", "b", "c"),
        [(0, 1, 2, None), (1, 4, None, 3)],
    )


def test_message_order_increases_across_partitions(spark, tiny_slices):
    rows = with_message_order(spark.range(1000).repartition(7), ["id"]).collect()
    assert [row.id for row in sorted(rows, key=lambda row: row.msg_order)] == list(
        range(1000)
    )


def test_window_functions_span_slices_of_skewed_group(spark, tiny_slices):
    rng = random.Random(3)
    sizes = {"a": 1, "hot": 400, "z": 40}
    groups = {
        name: [rng.randrange(-99, 99) for _ in range(size)]
        for name, size in sizes.items()
    }
    rows = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    ordered = OrderedGroups.of(
        make_dataframe(spark, "name string, place int, value int", rows * 2),
        ["name"],
        ["place"],
    )
    value = col("value")
    windowed = (
        ordered.with_previous("before", value)
        .with_running_sum("sum", value)
        .with_running_min("min", value)
    )

    assert ordered.calm.count() == 1
    assert (
        ordered.crowded.groupBy("slice_id").count().agg(F.max("count")).first()[0] < 100
    )
    assert_same_rows(
        windowed.with_rank("rank").rows().drop("place", "value"),
        [
            (
                name,
                values[rank - 2] if rank > 1 else None,
                sum(values[:rank]),
                min(values[:rank]),
                rank,
            )
            for name, values in groups.items()
            for rank in range(1, len(values) + 1)
        ],
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chains(spark, shuffled):
    chain = random.Random(5).sample(range(30), 30) if shuffled else list(range(30))
    edges = [*itertools.pairwise(chain), (42, 41), (41, 42), (42, 40), (50, 50)]
    expected = [(node, 0, 30) for node in chain] + [
        (node, 40, 3) for node in (40, 41, 42)
    ]
    assert_same_rows(
        connected_components(make_dataframe(spark, "a int, b int", edges)), expected
    )


def test_monthly_metrics_are_sorted_by_symbol_and_month(spark, tiny_slices):
    keys = [row[:2] for row in sort_monthly(spark, get_data_dir("sf0.001")).collect()]
    assert len(keys) > 100 and keys == sorted(keys)

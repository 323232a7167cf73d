"""Test that streaming results are independent of input order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.plans import streams
from candlemill.plans.catalog import named_queries
from candlemill.schemas import CSV_FILES, MESSAGES
from candlemill.session import (
    SHUFFLE_PARTITIONS,
    changed_settings,
    get_target_parallelism,
)
from candlemill.sources.batches import BatchFolder
from candlemill.sources.snapshots import MonthlyTable
from candlemill.streaming.consumer import Consumer
from candlemill.streaming.live_tables import maintain_gold
from candlemill.streaming.monitors import alert_on_moves
from candlemill.streaming.publishing import publish_arriving_files, replay_dead_letters
from candlemill.streaming.recovery import track_recoveries
from candlemill.streaming.traffic import track_publish_runs
from tests.building import (
    add_parquet_file,
    timestamp_at,
    make_price_fields,
    make_message,
    read_topic_values,
    stop,
)

STREAMING_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ == streams.__name__
}


class Feed:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, folder: Path, schema=MESSAGES):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def after(self, *rows):
        return self.spark.readStream.schema(self.schema).parquet(
            add_parquet_file(self.folder, self.schema, rows)
        )


@pytest.fixture
def consumer(tmp_path) -> Consumer:
    return Consumer(str(tmp_path / "consumer"))


@pytest.fixture
def prices(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "prices")


@pytest.fixture
def letters(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "letters")


def test_correction_replaces_old_value_after_failure_between_silver_and_gold(
    prices, consumer, monkeypatch
):
    first_batch = [
        make_message(0, make_price_fields(high=99.0)),
        make_message(1, make_price_fields(date="2024-01-03")),
    ]
    assert maintain_gold(prices.after(*first_batch), consumer).first().max_high == 99.0
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MonthlyTable, "upsert", stop)
        maintain_gold(prices.after(make_message(2, make_price_fields())), consumer)
    assert maintain_gold(prices.after(), consumer).select(
        "bars", "max_high"
    ).collect() == [(2, 11.0)]


def test_alert_is_emitted_exactly_once_despite_failure_after_write(
    prices, consumer, monkeypatch
):
    original_append = BatchFolder.append
    price_jump = make_price_fields(close=11.0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchFolder, "append", lambda *args: stop(original_append(*args)))
        alert_on_moves(prices.after(make_message(0, price_jump)), consumer)
    alerts = alert_on_moves(
        prices.after(
            make_message(1, price_jump), make_message(2, make_price_fields(close=9.0))
        ),
        consumer,
    )
    assert sorted(alert.direction for alert in alerts.collect()) == ["down", "up"]


def test_stream_preserves_session_config(spark, prices, consumer):
    with changed_settings(spark, {SHUFFLE_PARTITIONS: "5000"}):
        original_conf = spark.conf.getAll
        track_publish_runs(prices.after(make_message(0, None)), consumer)
        assert spark.conf.getAll == original_conf
        assert (
            len(list(Path(consumer.path("checkpoint/state/0")).glob("[0-9]*")))
            == get_target_parallelism(spark)
            < 5000
        )


def test_replaced_streaming_table_versions_are_listed_as_expired(prices, lake):
    for offset in range(2):
        track_publish_runs(
            prices.after(make_message(offset, None)), lake.consumer("runs")
        )
    assert lake.expired() == [lake.path("consumers/runs/publish_runs/v000000001")]


def test_late_message_merges_two_publish_runs(prices, consumer):
    def compute_run_sizes(*rows) -> list[int]:
        runs = track_publish_runs(prices.after(*rows), consumer).orderBy(
            "first_message"
        )
        return [run.messages for run in runs.collect()]

    timestamps = [
        timestamp_at(minutes=0),
        timestamp_at(minutes=60),
        timestamp_at(minutes=90, milliseconds=1),
    ]
    assert compute_run_sizes(
        *[
            make_message(offset, None, timestamp)
            for offset, timestamp in enumerate(timestamps)
        ]
    ) == [1, 1, 1]
    assert compute_run_sizes(make_message(3, None, timestamp_at(minutes=30))) == [3, 1]


def test_recovery_tracking_handles_late_data_on_either_stream(
    prices, letters, consumer
):
    def compute_recovery_hours(new_prices: list, new_dead_letters: list) -> list:
        result = track_recoveries(
            prices.after(*new_prices), letters.after(*new_dead_letters), consumer
        )
        rows = result.orderBy("msg_offset").collect()
        return [
            row.recovered_at
            and (row.recovered_at - row.rejected_at).total_seconds() / 3600
            for row in rows
        ]

    def make_bar_message(offset: int, hours: int) -> dict:
        return make_message(offset, make_price_fields(), timestamp_at(hours=hours))

    assert compute_recovery_hours(
        [make_bar_message(0, -1), make_bar_message(1, 73)], [make_bar_message(0, 0)]
    ) == [None]
    assert compute_recovery_hours([make_bar_message(2, 72)], []) == [72]
    assert compute_recovery_hours([make_bar_message(3, -70)], []) == [72]
    assert compute_recovery_hours([], [make_bar_message(1, -142)]) == [72, 72]
    assert compute_recovery_hours([make_bar_message(4, 0)], []) == [0, 72]


def test_publish_is_exactly_once_despite_failure_between_sinks(
    spark, tmp_path, lake, consumer, monkeypatch
):
    files = Feed(spark, tmp_path / "files", CSV_FILES)
    content = "symbol,open,high,low,close,volume\nAAA,1,1,1,1,1\n,1,1,1,1,1"

    def count_topic_messages() -> tuple[int, int]:
        return lake.prices.read().count(), lake.dead_letters.read().count()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.dead_letters, "adopt", stop)
        publish_arriving_files(files.after((1, "a.csv", content)), lake, consumer)
    assert count_topic_messages() == (1, 0)
    publish_arriving_files(files.after((2, "a.csv", content)), lake, consumer)
    assert count_topic_messages() == (2, 2)


def test_dead_letter_is_replayed_once(letters, lake, consumer):
    retryable_payload = make_price_fields(
        error="timed out", timestamp="then", processed_at="long ago"
    )
    first_batch = [
        make_message(0, retryable_payload),
        make_message(1, make_price_fields(open="x")),
        make_message(2, b"\xff"),
        make_message(3, make_price_fields(bad_line="1,,")),
    ]
    replay_dead_letters(
        letters.after(*first_batch), lake.topics, consumer, hold_cut_lines=True
    )
    quarantined = sorted(
        replay_dead_letters(
            letters.after(make_message(4, retryable_payload)), lake.topics, consumer
        ).collect()
    )

    replayed = read_topic_values(lake.prices)
    assert [value | {"processed_at": None} for value in replayed] == [
        make_price_fields(processed_at=None)
    ] * 2
    assert replayed[0]["processed_at"].endswith("+00:00")
    assert [row.outcome for row in quarantined] == [
        "rejected",
        "unreadable",
        "rejected",
    ]
    assert [row.msg_value for row in quarantined] == [
        message["msg_value"] for message in first_batch[1:]
    ]


def test_valid_dead_letter_replay_preserves_extra_fields_and_numeric_literals(
    letters, lake, consumer
):
    payload = '{"symbol": 1.50, "open": 1, "high": 1, "low": 1, "close": 1e400, "volume": 5, "bad_line": "1,,"}'
    assert replay_dead_letters(
        letters.after(make_message(0, payload)), lake.topics, consumer
    ).isEmpty()
    (replayed,) = read_topic_values(lake.prices)
    assert (replayed["symbol"], replayed["close"], replayed["bad_line"]) == (
        "1.50",
        float("inf"),
        "1,,",
    )

"""Consume both topics to track which rejected bars are recovered by a later valid message."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from candlemill.audits.dead_letters import identified_letters
from candlemill.functions.periods import utc_month
from candlemill.operators.groups import OrderedGroups
from candlemill.operators.joins import salted_semi_join
from candlemill.operators.messages import decode_prices
from candlemill.operators.silver import valid_bars
from candlemill.schemas import BAR_KEY, DATE, LONG, TEXT, TIMESTAMP, columns
from candlemill.sources.batches import BatchFolder
from candlemill.sources.frames import cached
from candlemill.sources.snapshots import MonthlyTable
from candlemill.streaming.consumer import Consumer

RECOVERY_WINDOW = timedelta(hours=72)

# An event is either a dead letter (`msg_offset` is set) or a valid price message (`msg_offset` is null).
EVENTS = columns(symbol=TEXT, date=DATE, time=TIMESTAMP, msg_offset=LONG)
RECOVERIES = columns(
    msg_offset=LONG,
    symbol=TEXT,
    date=DATE,
    rejected_at=TIMESTAMP,
    recovered_at=TIMESTAMP,
)

_MICROSECOND = timedelta(microseconds=1)


def track_recoveries(
    messages: DataFrame,
    dead_letters: DataFrame,
    consumer: Consumer,
    max_delay: timedelta = RECOVERY_WINDOW,
) -> DataFrame:
    """For each dead letter, record the time of the next valid message for the same bar within `max_delay`.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the latest dead
    letters. Instead, events are logged and each batch recomputes the matches for the bars it contains.
    """
    spark = dead_letters.sparkSession
    month = utc_month(col("rejected_at"))
    event_log = BatchFolder(spark, consumer.path("events"), EVENTS)
    recoveries = MonthlyTable(
        spark,
        consumer.path("recoveries"),
        RECOVERIES,
        ["msg_offset"],
        "rejected_month",
        month,
    )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        event_log.append(batch.distinct(), batch_id)
        _upsert_recoveries(recoveries, event_log.read(), event_log.latest(), max_delay)

    consumer.each_batch(_build_events(messages, dead_letters), process_batch)
    return recoveries.read()


def match_recoveries(
    events: DataFrame, max_delay: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Find each dead letter's next valid message with a reverse scan of its bar's events, avoiding a self-join."""
    time = col("time")
    offset = col("msg_offset")
    next_valid_time = col("following")
    sort_cols = {
        "age": -unix_micros(time),
        "is_letter": offset.isNotNull(),
        "tie": coalesce(offset, lit(0)),
    }
    ordered = OrderedGroups.of(events.withColumns(sort_cols), BAR_KEY, list(sort_cols))
    ordered = ordered.with_running_min("following", when(offset.isNull(), time)).rows()
    is_recovered = (
        unix_micros(next_valid_time) - unix_micros(time) <= max_delay // _MICROSECOND
    )
    return ordered.filter("is_letter").select(
        offset,
        *BAR_KEY,
        time.alias("rejected_at"),
        when(is_recovered, next_valid_time).alias("recovered_at"),
    )


def _build_events(messages: DataFrame, dead_letters: DataFrame) -> DataFrame:
    time = col("kafka_timestamp").alias("time")
    rejected_events = identified_letters(dead_letters).select(
        *BAR_KEY, time, "msg_offset"
    )
    valid_events = valid_bars(decode_prices(messages)).select(*BAR_KEY, time)
    return rejected_events.unionByName(valid_events, allowMissingColumns=True)


def _upsert_recoveries(
    recoveries: MonthlyTable,
    events: DataFrame,
    new_events: DataFrame,
    max_delay: timedelta,
) -> None:
    """Upsert the recovery records of the dead letters that `new_events` can affect.

    A new valid message can recover dead letters up to `max_delay` earlier; a new dead letter needs the same lookahead.
    """
    min_us, max_us = new_events.agg(
        F.min(unix_micros("time")), F.max(unix_micros("time"))
    ).first()
    if min_us is None:
        return
    delay_us = max_delay // _MICROSECOND
    start, batch_end, end = (
        timestamp_micros(lit(us))
        for us in (min_us - delay_us, max_us, max_us + delay_us)
    )
    with (
        cached(
            _filter_rejected_bar_events(
                events.filter(col("time").between(start, end)), new_events
            )
        ) as candidates,
        cached(
            match_recoveries(candidates, max_delay).filter(
                col("rejected_at") <= batch_end
            )
        ) as matched,
    ):
        recoveries.upsert(matched)


def _filter_rejected_bar_events(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Keep events for bars that have a dead letter and appear in `new_events`. The join is salted to handle skew."""
    rejected_keys = (
        events.filter(col("msg_offset").isNotNull()).select(BAR_KEY).distinct()
    )
    affected_keys = rejected_keys.join(
        new_events.select(BAR_KEY).distinct(), BAR_KEY, "left_semi"
    )
    return salted_semi_join(events, affected_keys, ["time", "msg_offset"])

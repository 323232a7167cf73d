"""Queries for inspecting the output of each ingestion step, from quote documents to the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.functions.json_text import decode_utf8
from candlemill.jobs.fetch import update_history
from candlemill.jobs.publish import publish_rows
from candlemill.lake import Lake
from candlemill.operators import messages
from candlemill.operators.csv_documents import LINE_KEY, parse_cells, explode_data_lines
from candlemill.operators.history import in_date_order, merge_history, typed_history
from candlemill.operators.ordering import union_feeds
from candlemill.operators.quotes import bars_of, flatten_quotes, read_payloads
from candlemill.operators.validation import pack_cells, split_valid, validate
from candlemill.plans.inputs import (
    FIXED_CLOCK,
    create_lake_with_history,
    create_consumer,
)
from candlemill.schemas import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    HISTORY_COLUMNS,
    PRICE_COLUMNS,
    OHLCV_COLUMNS,
)
from candlemill.sources.csv import FILE_ORDER
from candlemill.sources.tables import read_documents, read_table, stream_table

_BAR_COLUMNS = [*BAR_KEY, *OHLCV_COLUMNS]


def union_symbol_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetched bars for all symbols, including duplicates."""
    return _read_fetched_bars(spark, folder).select(_BAR_COLUMNS)


def sort_bars_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sort bars by ascending date within each fetch. The provider sends them newest first."""
    return in_date_order(
        _read_fetched_bars(spark, folder).select("fetch_id", *_BAR_COLUMNS),
        ["symbol", "fetch_id"],
    )


def union_history(spark: SparkSession, folder: str) -> DataFrame:
    """Union stored bars (generation 0) and fetched bars (generation 1) without deduplicating."""
    stored_df = typed_history(read_table(spark, folder, "history_rows"))
    return union_feeds(
        stored_df.select(_BAR_COLUMNS),
        _read_fetched_bars(spark, folder).select(_BAR_COLUMNS),
    )


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the history after upserting the fetched bars, without writing it."""
    fetched_df = bars_of(read_payloads(read_documents(spark, folder, "quote_payloads")))
    merged_df = merge_history(
        read_table(spark, folder, "history_rows"), fetched_df, "line_no"
    )
    return typed_history(merged_df).select(_BAR_COLUMNS)


def csv_history_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write an initial CSV history from the quote documents alone, and read it back."""
    lake = Lake.scratch(spark)
    update_history(lake, read_documents(spark, folder, "quote_payloads"))
    return typed_history(lake.history.read()).select(_BAR_COLUMNS)


def csv_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored CSV history as typed bars."""
    return typed_history(csv_raw_scan(spark, folder)).select(
        col("line_no").cast("long"), *_BAR_COLUMNS
    )


def csv_raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored CSV history as the raw strings passed to validation."""
    return create_lake_with_history(spark, folder).history.read().drop(FILE_ORDER)


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV lines rejected because their header is missing a required column."""
    validated_df = validate(
        parse_cells(
            explode_data_lines(read_table(spark, folder, "csv_files")).repartition(
                *LINE_KEY
            )
        )
    )
    return validated_df.filter(col("error").startswith("missing_field:")).select(
        *LINE_KEY, "error"
    )


def validate_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history lines rejected for a blank symbol."""
    return (
        _validate_history(spark, folder)
        .filter(col("error") == "bad_symbol")
        .select("line_no", "date", "error")
    )


def coerce_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history line's prices as doubles, or its validation error."""
    return _validate_history(spark, folder).select("line_no", *PRICE_COLUMNS, "error")


def coerce_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history line's volume as an integer, or its validation error."""
    return _validate_history(spark, folder).select("line_no", "volume", "error")


def split_valid_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destination topic for each history line."""
    return _validate_history(spark, folder).select(
        "line_no", messages.destination_topic().alias("topic"), "error"
    )


def stamp_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid history lines with their `processed_at` and `source` message fields."""
    valid_df, _ = split_valid(_validate_history(spark, folder))
    return messages.stamp_provenance(valid_df, FIXED_CLOCK).select(
        "line_no", *BAR_KEY, "processed_at", "source"
    )


def dlq_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected history lines with their original cells, error and rejection timestamp."""
    _, rejected_df = split_valid(_validate_history(spark, folder))
    fields = [
        col("letter")[name].alias(name)
        for name in [*HISTORY_COLUMNS, "error", "timestamp"]
    ]
    return rejected_df.withColumn(
        "letter", messages.dead_letter_fields(FIXED_CLOCK)
    ).select("line_no", *fields)


def route_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destination partition for each valid history line."""
    valid_df, _ = split_valid(_validate_history(spark, folder))
    return valid_df.select(
        "line_no",
        "symbol",
        messages.partition_for_symbol(col("symbol")).alias("msg_partition"),
    )


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON message payload for each valid history line."""
    valid_df, _ = split_valid(_validate_history(spark, folder))
    encoded_df = messages.encode_rows(valid_df, FIXED_CLOCK)
    return encoded_df.select(
        col("msg_order").alias("line_no"),
        decode_utf8(col("msg_value")).alias("message"),
    )


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history rows, and read the price topic back."""
    prices_df = _create_published_lake(spark, folder).prices.read()
    return messages.decode_prices(prices_df).select(
        "msg_partition", "msg_offset", *_BAR_COLUMNS, "processed_at", "source"
    )


def dlq_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history rows, and read the dead-letter topic back."""
    dlq_df = _create_published_lake(spark, folder).dead_letters.read()
    fields = [*HISTORY_COLUMNS, "error", "timestamp"]
    return messages.decode_dead_letters(dlq_df, fields).select("msg_offset", *fields)


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the price topic from the earliest offset and return every message with its payload as a string."""
    stream_df = stream_table(spark, folder, "price_messages").withColumn(
        "message", decode_utf8(col("msg_value"))
    )
    return create_consumer(spark).append(
        stream_df.select(*ARRIVAL_COLUMNS, "message"), "received"
    )


def _read_fetched_bars(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_quotes(read_documents(spark, folder, "quote_payloads"))


def _read_history_cells(spark: SparkSession, folder: str) -> DataFrame:
    history_df = read_documents(spark, folder, "history_rows")
    return pack_cells(history_df, keep=["line_no"]).withColumn(
        "msg_order", col("line_no")
    )


def _validate_history(spark: SparkSession, folder: str) -> DataFrame:
    return validate(_read_history_cells(spark, folder))


def _create_published_lake(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    publish_rows(lake, _read_history_cells(spark, folder), now=FIXED_CLOCK)
    return lake

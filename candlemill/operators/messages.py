"""JSON serialization and deserialization for the price and dead-letter topics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    expr,
    lit,
    lower,
    map_concat,
    map_filter,
    map_keys,
    map_values,
    md5,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType

from candlemill.functions.binding import evaluate_fields_once, let, evaluate_once
from candlemill.functions.csv_text import map_from_header
from candlemill.functions.json_text import (
    TEXT_MAP,
    parse_members,
    parse_record,
    decode_utf8,
)
from candlemill.functions.periods import format_iso_timestamp
from candlemill.functions.text import parse_number, whole_volume
from candlemill.schemas import (
    BAD_LINE,
    CSV_SOURCE,
    DEFAULT_TOPICS,
    PRICE_FIELDS,
    PRICE_PARTITIONS,
    TEXT,
    OHLCV_COLUMNS,
    TopicNames,
    columns,
)

_PRICE_TEXT_FIELDS = [field.name for field in PRICE_FIELDS if field.dataType == TEXT]


def destination_topic(topics: TopicNames = DEFAULT_TOPICS) -> Column:
    """Return the price topic for valid rows and the dead-letter topic for rejected rows."""
    return when(col("error").isNull(), topics.prices).otherwise(topics.dead_letters)


def partition_for_symbol(
    symbol: Column, num_partitions: int = PRICE_PARTITIONS
) -> Column:
    """Derive a symbol's partition from its MD5 hash, which is stable across runs and languages."""
    return (
        conv(substring(md5(symbol), 1, 8), 16, 10).cast("long") % num_partitions
    ).cast("int")


def stamp_provenance(df: DataFrame, now: datetime) -> DataFrame:
    """Add the `processed_at` and `source` provenance columns."""
    return df.withColumns(
        {"processed_at": lit(format_iso_timestamp(now)), "source": lit(CSV_SOURCE)}
    )


def dead_letter_fields(now: datetime) -> Column:
    """Build a map of a rejected row's original cells, its `error`, a `timestamp` and, if malformed, the raw line."""
    bad_line = col(BAD_LINE)
    payload = _upsert_map_entries(
        col("cells"), error=col("error"), timestamp=lit(format_iso_timestamp(now))
    )
    return when(bad_line.isNull(), payload).otherwise(
        _upsert_map_entries(payload, bad_line=bad_line)
    )


def encode_rows(
    validated_df: DataFrame,
    now: datetime,
    header_cols: Sequence[str] = (),
    topics: TopicNames = DEFAULT_TOPICS,
) -> DataFrame:
    """Encode valid rows as price messages keyed and partitioned by symbol, and rejected rows as dead letters.

    `header_cols` are sent as message headers, so they cannot collide with payload fields.
    """
    is_valid = col("error").isNull()
    symbol = col("symbol")
    payload = when(is_valid, _price_json()).otherwise(to_json(dead_letter_fields(now)))
    return stamp_provenance(validated_df, now).select(
        destination_topic(topics).alias("topic"),
        when(is_valid, symbol).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        _create_text_map({name: col(name) for name in header_cols}).alias(
            "msg_headers"
        ),
        when(is_valid, partition_for_symbol(symbol))
        .otherwise(0)
        .alias("msg_partition"),
        lit(now).alias("kafka_timestamp"),
        "msg_order",
    )


def decode_prices(
    messages_df: DataFrame, fields: Sequence[str] = tuple(PRICE_FIELDS.names)
) -> DataFrame:
    """Add the given fields of each price message as columns. Fields outside the schema are read as strings.

    A field with the wrong type is null. All fields are null if the payload is not a single JSON object.
    """
    field_types = {field.name: field.dataType for field in PRICE_FIELDS}
    return _decode(messages_df, {name: field_types.get(name, TEXT) for name in fields})


def decode_prices_leniently(messages_df: DataFrame) -> DataFrame:
    """Decode like `decode_prices`, but ignore field name case and accept quoted numbers and fractional volumes."""

    def lowercase_keys(map_col: Column) -> Column:
        return map_from_header(transform(map_keys(map_col), lower), map_values(map_col))

    cells = col("cells")
    payload = let(parse_members(decode_utf8(col("msg_value"))), lowercase_keys)
    fields = {
        name: parse_number(cells[name]) if name in OHLCV_COLUMNS else cells[name]
        for name in PRICE_FIELDS.names
    }
    fields["volume"] = whole_volume(fields["volume"])
    return (
        messages_df.withColumn("cells", evaluate_once(payload))
        .withColumns(fields)
        .drop("cells")
    )


def decode_dead_letters(
    dlq_df: DataFrame, fields: Sequence[str] = ("symbol", "date", "error")
) -> DataFrame:
    """Add the given dead-letter fields as string columns, null if the payload is not a single JSON object."""
    return _decode(dlq_df, dict.fromkeys(fields, TEXT))


def decode_cells(dlq_df: DataFrame) -> DataFrame:
    """Add each dead letter's original `cells` map, null if the payload is not a single JSON object."""
    payload = parse_members(decode_utf8(col("msg_value")))
    return dlq_df.withColumn(
        "cells",
        evaluate_once(
            map_filter(payload, lambda name, _: ~name.isin("error", "timestamp"))
        ),
    )


def _decode(messages_df: DataFrame, field_types: dict[str, DataType]) -> DataFrame:
    if not field_types:
        return messages_df
    return messages_df.select(
        "*",
        evaluate_fields_once(
            parse_record(decode_utf8(col("msg_value")), columns(**field_types))
        ),
    )


def _create_text_map(entries: dict[str, Column]) -> Column:
    pairs = [
        part
        for name, value in entries.items()
        for part in (lit(name), value.cast("string"))
    ]
    return create_map(*pairs).cast(TEXT_MAP)


def _upsert_map_entries(map_col: Column, **entries: Column) -> Column:
    return map_concat(
        map_filter(map_col, lambda name, _: ~name.isin(*entries)),
        _create_text_map(entries),
    )


def _price_json() -> Column:
    """Serialize the nine price fields to JSON, including any extra cells as strings."""
    extra_fields = map_filter("cells", lambda name, _: ~name.isin(PRICE_FIELDS.names))
    strings_json = to_json(
        map_concat(
            _create_text_map({name: col(name) for name in _PRICE_TEXT_FIELDS}),
            extra_fields,
        )
    )
    # Serialize numbers manually: `to_json` would quote NaN and infinities, turning them into strings.
    numeric_entries = [
        expr(f"""'"{name}":' || coalesce(string({name}), 'null')""")
        for name in OHLCV_COLUMNS
    ]
    return concat(
        lit("{"), concat_ws(",", *numeric_entries, substr(strings_json, lit(2)))
    )

"""Column names and schemas for each pipeline stage."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

# Names that external systems depend on: the two topics, the provenance tag and the reporting table.
PRICE_TOPIC = "stock_prices"
DEAD_LETTER_TOPIC = "stocks_dlq"
CSV_SOURCE = "csv_file"
SERVING_TABLE = "stock_metrics_monthly"
PRICE_PARTITIONS = 4

PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_KEY = ["symbol", "date"]
MONTH_KEY = ["symbol", "month"]
HISTORY_COLUMNS = ["date", *OHLCV_COLUMNS, "symbol"]

# Partition and offset identify a message. Deduplication keeps the latest message per bar in arrival order.
POSITION_COLUMNS = ["msg_partition", "msg_offset"]
ARRIVAL_COLUMNS = ["kafka_timestamp", *POSITION_COLUMNS]

# When rows come from multiple feeds, this column ranks the feeds from oldest to newest.
GENERATION = "generation"

# Raw text of a malformed CSV line that doesn't match its header; null otherwise.
BAD_LINE = "bad_line"


class TopicNames(NamedTuple):
    """Destination topics for valid and rejected rows."""

    prices: str
    dead_letters: str


DEFAULT_TOPICS = TopicNames(PRICE_TOPIC, DEAD_LETTER_TOPIC)


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the fields given as keyword arguments."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_OHLCV_FIELDS = columns(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG)
_ARRIVAL_FIELDS = columns(kafka_timestamp=TIMESTAMP, msg_partition=INT, msg_offset=LONG)

WATCHLIST = columns(entry_id=LONG, symbol=TEXT)
QUOTE_PAYLOADS = columns(fetch_id=LONG, symbol=TEXT, fetched_at=TIMESTAMP, payload=TEXT)
FETCH_ERRORS = columns(fetch_id=LONG, symbol=TEXT, fetched_at=TIMESTAMP, error=TEXT)
HISTORY = columns(**dict.fromkeys(HISTORY_COLUMNS, TEXT))
HISTORY_ROWS = columns(columns(line_no=LONG), HISTORY)
CSV_FILES = columns(file_id=LONG, file_name=TEXT, content=TEXT)

MESSAGES = columns(
    _ARRIVAL_FIELDS, msg_key=BYTES, msg_value=BYTES, msg_headers=MapType(TEXT, TEXT)
)
PRICE_FIELDS = columns(
    columns(date=TEXT, symbol=TEXT), _OHLCV_FIELDS, processed_at=TEXT, source=TEXT
)

BRONZE = columns(PRICE_FIELDS, _ARRIVAL_FIELDS)
LANDED = columns(BRONZE, raw_value=BYTES)
QUARANTINE = columns(BRONZE, reason=TEXT, copies=LONG)
SILVER = columns(
    columns(date=DATE, symbol=TEXT),
    _OHLCV_FIELDS,
    processed_at=TEXT,
    kafka_timestamp=TIMESTAMP,
    daily_range=DOUBLE,
    price_change=DOUBLE,
    ingested_at=TIMESTAMP,
    msg_partition=INT,
    msg_offset=LONG,
)

METRICS = columns(
    avg_close=DOUBLE,
    max_high=DOUBLE,
    min_low=DOUBLE,
    avg_volume=LONG,
    net_price_change=DOUBLE,
    avg_daily_range=DOUBLE,
)
GOLD = columns(columns(symbol=TEXT, month=TEXT), METRICS)

HELD_CHANGES = columns(
    columns(symbol=TEXT, date=DATE),
    _OHLCV_FIELDS,
    _ARRIVAL_FIELDS,
    broken_rules=ArrayType(TEXT),
    is_jump=BOOLEAN,
)

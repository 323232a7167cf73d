"""Helpers for building small test inputs. All symbols and prices are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from candlemill.schemas import SILVER
from candlemill.sources.topics import FolderTopic

START = datetime(2024, 6, 1, tzinfo=timezone.utc)
WRITE_FAILURES = (PySparkException, Py4JJavaError)


class JobInterrupted(Exception):
    """Raised to simulate a job being interrupted mid-run."""


def stop(*_: object) -> None:
    """Raise `JobInterrupted`. Tests substitute this for the step where a job should fail."""
    raise JobInterrupted


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from mappings or tuples. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def add_parquet_file(
    directory: Path, schema: StructType, rows: Iterable[Mapping | Sequence]
) -> str:
    """Add one Parquet file to a directory, as an upstream system would."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schema, rows), directory / f"{uuid.uuid4().hex}.parquet"
    )
    return str(directory)


def make_price_fields(**overrides: object) -> dict:
    """Return the nine fields of a valid price message, with any overrides applied."""
    defaults = {
        "date": "2024-01-02",
        "symbol": "AAA",
        "open": 10.0,
        "high": 11.0,
        "low": 9.0,
        "close": 10.5,
    }
    return (
        defaults
        | {
            "volume": 100,
            "processed_at": "2024-06-01T00:00:00+00:00",
            "source": "csv_file",
        }
        | overrides
    )


def landed(offset: int, **overrides: object) -> dict:
    """Build a bronze row at the given Kafka offset."""
    return (
        make_price_fields()
        | {"kafka_timestamp": START, "msg_partition": 0, "msg_offset": offset}
        | overrides
    )


def make_message(
    offset: int,
    value: Mapping | str | bytes | None,
    timestamp: datetime = START,
    partition: int = 0,
) -> dict:
    """Build a message row for the price or dead-letter topic."""
    value = json.dumps(value) if isinstance(value, Mapping) else value
    value = value.encode() if isinstance(value, str) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "kafka_timestamp": timestamp,
        "msg_value": value,
    }


def read_topic_values(topic: FolderTopic) -> list[dict]:
    """Return a topic's message values in offset order, decoded with a standard JSON parser."""
    return [
        json.loads(row.msg_value)
        for row in topic.read().orderBy("msg_offset").collect()
    ]


def weekdays(count: int, start_date: str = "2023-01-02") -> list[date]:
    return np.busday_offset(start_date, np.arange(count), roll="forward").tolist()


def bars_from_closes(
    spark: SparkSession, closes: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build silver bars on consecutive weekdays, skipping days whose close is NaN."""
    rows = [
        {
            "symbol": symbol,
            "date": day,
            "open": close,
            "high": close,
            "low": close,
            "close": close,
            "volume": 100,
        }
        for symbol, series in closes.items()
        for day, close in zip(weekdays(len(series)), map(float, series))
        if not np.isnan(close)
    ]
    return make_dataframe(spark, SILVER, rows)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

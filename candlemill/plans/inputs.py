"""Shared inputs and setup helpers for the named queries."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.layers import rebuild_gold, rebuild_silver
from candlemill.lake import Lake
from candlemill.operators.gold import gold_rows
from candlemill.operators.messages import decode_prices
from candlemill.operators.silver import clean_bars
from candlemill.sources.database import Database, ServingTable, embedded_database
from candlemill.sources.scratch import materialize, create_scratch_folder
from candlemill.sources.tables import read_documents, read_table, table_path
from candlemill.streaming.consumer import Consumer

# Single-step queries use this timestamp instead of the current time, so their results are reproducible.
FIXED_CLOCK = datetime(2025, 1, 1, tzinfo=timezone.utc)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read all bronze messages, including invalid ones."""
    return read_table(spark, folder, "bronze_bars")


def read_pending_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode the pending messages on the price topic."""
    return decode_prices(read_documents(spark, folder, "price_messages"))


def read_clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Derive clean bars from the bronze table on the fly."""
    return clean_bars(bronze(spark, folder))


def materialize_bars(spark: SparkSession, folder: str, *value_cols: str) -> DataFrame:
    """Materialize `symbol`, `date` and `value_cols` of the clean bars for queries that read them repeatedly."""
    return materialize(
        read_clean_bars(spark, folder).select("symbol", "date", *value_cols)
    )


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the monthly gold metrics from the bronze table on the fly."""
    return gold_rows(read_clean_bars(spark, folder))


def create_lake_with_bronze(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake whose bronze layer is seeded with the bronze table."""
    return Lake.scratch(spark, [table_path(folder, "bronze_bars")])


def create_lake_with_gold(spark: SparkSession, folder: str) -> Lake:
    """Create a scratch lake with silver and gold built from the bronze table."""
    lake = create_lake_with_bronze(spark, folder)
    rebuild_silver(lake)
    rebuild_gold(lake)
    return lake


def create_lake_with_history(
    spark: SparkSession, folder: str, bronze_archives: Sequence[str] = ()
) -> Lake:
    """Create a scratch lake whose CSV history is a copy of the history table, preserving line numbers."""
    lake = Lake.scratch(spark, bronze_archives)
    lake.history.replace(read_documents(spark, folder, "history_rows"))
    return lake


def create_consumer(spark: SparkSession) -> Consumer:
    """Create a consumer with no checkpoints, so it reads its streams from the beginning."""
    return Consumer(create_scratch_folder(spark))


def get_serving_table(
    spark: SparkSession, database: Database | None, text_type: str = "STRING"
) -> ServingTable:
    """Return the serving table in `database`, or in a new embedded database if none is given."""
    return ServingTable(
        spark, database or embedded_database(spark), text_type=text_type
    )

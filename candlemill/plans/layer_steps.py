"""Individual pipeline steps from the price topic to the reporting table, for inspecting each step's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, md5

from candlemill.functions import periods
from candlemill.jobs.bronze import bronze_rows, land_messages
from candlemill.jobs.layers import refresh_serving, update_gold
from candlemill.lake import Lake
from candlemill.operators import silver
from candlemill.operators.gold import monthly_metrics
from candlemill.operators.ordering import top_n_rows
from candlemill.plans.inputs import (
    FIXED_CLOCK,
    read_pending_messages,
    read_clean_bars,
    bronze,
    gold,
    create_lake_with_gold,
    get_serving_table,
)
from candlemill.schemas import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    MONTH_KEY,
    POSITION_COLUMNS,
    PRICE_FIELDS,
    OHLCV_COLUMNS,
)
from candlemill.sources.database import Database, serving_rows
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import read_documents, stream_documents


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each price message into its nine schema fields."""
    return read_pending_messages(spark, folder).select(
        *POSITION_COLUMNS, *PRICE_FIELDS.names
    )


def flatten_message(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each price message into a row with its Kafka timestamp."""
    return bronze_rows(read_documents(spark, folder, "price_messages")).select(
        *PRICE_FIELDS.names, "kafka_timestamp"
    )


def stream_parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the price topic and return the size and MD5 hash of each raw payload stored by the sink."""
    lake = Lake.scratch(spark)
    land_messages(lake, stream_documents(spark, folder, "price_messages"))
    raw_value = col("raw_value")
    return lake.bronze.landed().select(
        *ARRIVAL_COLUMNS,
        length(raw_value).alias("raw_bytes"),
        md5(raw_value).alias("raw_md5")
    )


def stream_incremental_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the price topic twice with one checkpoint and return per-partition totals, showing exactly-once ingestion."""
    lake = Lake.scratch(spark)
    for _ in range(2):
        land_messages(lake, stream_documents(spark, folder, "price_messages"))
    by_partition = lake.bronze.landed().groupBy("msg_partition")
    return by_partition.agg(
        count("*").alias("messages"), F.max("msg_offset").alias("last_offset")
    )


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full bronze layer."""
    return bronze(spark, folder)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze rows with no null or NaN values."""
    return silver.drop_incomplete(bronze(spark, folder))


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete bronze rows with a positive close and volume and no out-of-range prices."""
    return silver.keep_tradable(drop_incomplete(spark, folder))


def parse_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parseable trade date in bronze as both a string and a date."""
    return silver.parse_trade_date(
        bronze(spark, folder).select(
            *POSITION_COLUMNS, col("date").alias("date_text"), "date"
        )
    )


def dedup_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid bars, keeping the latest message for each symbol and date."""
    return silver.deduplicate_bars(silver.valid_bars(bronze(spark, folder))).select(
        *BAR_KEY, *ARRIVAL_COLUMNS, *OHLCV_COLUMNS
    )


def daily_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's high minus its low, rounded to two decimal places."""
    return read_clean_bars(spark, folder).select(*BAR_KEY, "daily_range")


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's close minus its open, rounded to two decimal places."""
    return read_clean_bars(spark, folder).select(*BAR_KEY, "price_change")


def stamp_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars in the silver schema, with an ingestion timestamp and without the source column."""
    return silver.silver_rows(bronze(spark, folder), FIXED_CLOCK)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five bars, ordered by symbol and date."""
    return top_n_rows(
        read_clean_bars(spark, folder).select(*BAR_KEY, *OHLCV_COLUMNS), BAR_KEY, 5
    )


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month grouping key for each bar."""
    return read_clean_bars(spark, folder).select(
        *BAR_KEY, periods.month_key(col("date")).alias("month")
    )


def monthly_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bar count per symbol and month."""
    return _select_monthly_metric(spark, folder, "bars")


def monthly_avg_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average close per symbol and month."""
    return _select_monthly_metric(spark, folder, "avg_close")


def monthly_max_high(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum high per symbol and month."""
    return _select_monthly_metric(spark, folder, "max_high")


def monthly_min_low(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum low per symbol and month."""
    return _select_monthly_metric(spark, folder, "min_low")


def monthly_avg_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average volume per symbol and month."""
    return _select_monthly_metric(spark, folder, "avg_volume")


def monthly_net_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of intraday price changes per symbol and month."""
    return _select_monthly_metric(spark, folder, "net_price_change")


def monthly_avg_daily_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average daily range per symbol and month."""
    return _select_monthly_metric(spark, folder, "avg_daily_range")


def sort_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly metrics sorted by symbol, then month."""
    return gold(spark, folder).orderBy(MONTH_KEY)


def parquet_overwrite_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the gold layer with metrics computed directly from bronze, and read it back."""
    gold_table = Lake.scratch(spark).gold
    gold_table.replace(gold(spark, folder))
    return gold_table.read()


def serving_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly metrics with the reporting table's column order and types."""
    return serving_rows(monthly_metrics(read_clean_bars(spark, folder)))


def jdbc_create_table(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Run the initial database load, which creates the reporting table."""
    table = get_serving_table(spark, database)
    table.refresh(materialize(gold(spark, folder)))
    return table.read()


def jdbc_full_refresh(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Load gold into the reporting table, update gold from pending messages, and fully refresh the table."""
    lake = create_lake_with_gold(spark, folder)
    table = get_serving_table(spark, database)
    refresh_serving(lake, table)
    update_gold(lake, read_pending_messages(spark, folder))
    refresh_serving(lake, table)
    return table.read()


def _select_monthly_metric(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    return monthly_metrics(read_clean_bars(spark, folder)).select(*MONTH_KEY, metric)

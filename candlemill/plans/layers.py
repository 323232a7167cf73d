"""Queries for the bronze, silver and gold layers and the reporting table.

Serving queries take an optional `database` and default to an embedded one, which requires local mode.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.series import RETURN_LIMIT
from candlemill.jobs.bronze import compact_bronze, land_messages
from candlemill.jobs.export import control_totals, export_layers
from candlemill.jobs.gate import merge_with_quality_gate
from candlemill.jobs.layers import (
    catch_up,
    rebuild_gold,
    rebuild_quarantine,
    rebuild_silver,
    refresh_serving,
    update_gold,
    update_silver,
)
from candlemill.jobs.loads import daily_load, full_load
from candlemill.jobs.retire import count_store_and_archive_rows, retire_symbols
from candlemill.lake import Lake
from candlemill.operators.gold import metrics_as_of
from candlemill.operators.ordering import top_n_rows
from candlemill.plans.inputs import (
    read_pending_messages,
    bronze,
    gold,
    create_lake_with_bronze,
    create_lake_with_gold,
    create_lake_with_history,
    get_serving_table,
)
from candlemill.schemas import BAR_KEY, BRONZE, MONTH_KEY, POSITION_COLUMNS
from candlemill.sources.database import LONGEST_EMBEDDED_VARCHAR, Database
from candlemill.sources.tables import (
    read_documents,
    read_table,
    stream_documents,
    table_path,
)

AS_OF = datetime(2024, 10, 1, tzinfo=timezone.utc)
LOOKUP_MONTHS = ("2023-11", "2024-10")


def bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the price topic into an empty bronze layer and return the ingested rows."""
    lake = Lake.scratch(spark)
    land_messages(lake, stream_documents(spark, folder, "price_messages"))
    return lake.bronze.landed().select(BRONZE.names)


def silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver layer from bronze and return its bars."""
    lake = create_lake_with_bronze(spark, folder)
    rebuild_silver(lake)
    return lake.silver.read().drop("ingested_at", *POSITION_COLUMNS)


def gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold from bronze and return monthly price and volume metrics per symbol."""
    return create_lake_with_gold(spark, folder).gold.read()


def gold_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten gold rows, ordered by symbol and month."""
    return top_n_rows(gold(spark, folder), MONTH_KEY, 10)


def gold_as_of(spark: SparkSession, folder: str, moment: datetime = AS_OF) -> DataFrame:
    """Return point-in-time monthly metrics as of `moment`, flagging those restated since."""
    return metrics_as_of(bronze(spark, folder), moment)


def serving_refresh_job(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Build gold, fully refresh the reporting table from it, and return the table."""
    table = get_serving_table(spark, database)
    refresh_serving(create_lake_with_gold(spark, folder), table)
    return table.read()


def end_to_end_job(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Run the full pipeline on the quote payloads and stored history, and return the reporting table."""
    table = get_serving_table(spark, database)
    full_load(
        create_lake_with_history(spark, folder),
        table,
        read_documents(spark, folder, "quote_payloads"),
    )
    return table.read()


def daily_rerun_job(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Append pending messages to bronze, rebuild silver and gold, and return the refreshed reporting table."""
    lake = create_lake_with_gold(spark, folder)
    table = get_serving_table(spark, database)
    if database is None:
        refresh_serving(lake, table)
    daily_load(lake, table, stream_documents(spark, folder, "price_messages"))
    return table.read()


def serving_lookup_job(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    months: tuple[str, str] = LOOKUP_MONTHS,
    text_type: str = LONGEST_EMBEDDED_VARCHAR,
) -> DataFrame:
    """Load gold into a SQL-searchable table and look up the watchlist symbols for a range of months."""
    table = get_serving_table(spark, database, text_type)
    refresh_serving(create_lake_with_gold(spark, folder), table)
    return table.look_up(read_table(spark, folder, "watchlist"), *months)


def layer_export_job(
    spark: SparkSession,
    folder: str,
    silver_path: str | None = None,
    gold_path: str | None = None,
) -> DataFrame:
    """Export silver and gold to fixed paths before and after merging pending messages, and return control totals."""
    lake = create_lake_with_gold(spark, folder)
    paths = silver_path or lake.path("export/silver"), gold_path or lake.path(
        "export/gold"
    )
    export_layers(lake, *paths)
    update_gold(lake, read_pending_messages(spark, folder))
    export_layers(lake, *paths)
    return control_totals(spark, *paths)


def quality_gate_job(
    spark: SparkSession, folder: str, max_move: float = RETURN_LIMIT
) -> DataFrame:
    """Merge pending messages, skipping months with an invalid bar or price jump, and return each month's result."""
    return merge_with_quality_gate(
        create_lake_with_gold(spark, folder),
        read_pending_messages(spark, folder),
        max_move,
    ).months


def retire_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive non-watchlist symbols from the history and all layers, and count retained and archived rows per symbol."""
    lake = create_lake_with_history(spark, folder, [table_path(folder, "bronze_bars")])
    lake.bronze.rewrite(lambda df: df)
    rebuild_silver(lake)
    rebuild_gold(lake)
    retire_symbols(lake, read_table(spark, folder, "watchlist"))
    return count_store_and_archive_rows(lake)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the bronze messages excluded from silver and return each with its rejection reason."""
    lake = create_lake_with_bronze(spark, folder)
    rebuild_quarantine(lake)
    return lake.quarantine.read().select(
        *POSITION_COLUMNS, *BAR_KEY, "reason", "copies"
    )


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, upsert pending messages into it, and return the merge outcome for each incoming bar."""
    lake = create_lake_with_bronze(spark, folder)
    rebuild_silver(lake)
    return update_silver(lake, read_pending_messages(spark, folder))


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, update the months affected by pending messages, and return the changed rows."""
    return update_gold(
        create_lake_with_gold(spark, folder), read_pending_messages(spark, folder)
    )


def gold_catch_up_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pending messages, incrementally update silver and gold from the new bronze rows, and return gold."""
    lake = create_lake_with_gold(spark, folder)
    land_messages(lake, stream_documents(spark, folder, "price_messages"))
    catch_up(lake)
    return lake.gold.read()


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated copy of bronze by ingestion month and return each month's size."""
    return compact_bronze(create_lake_with_bronze(spark, folder))

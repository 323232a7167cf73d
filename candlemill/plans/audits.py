"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.audits import (
    coverage,
    dead_letters,
    estimates,
    landing,
    prices,
    suppliers,
    topic,
)
from candlemill.plans.inputs import read_clean_bars, bronze, materialize_bars
from candlemill.sources.tables import read_documents, read_table


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows at each stage to show where data is dropped, deduplicated or aggregated."""
    tables = {
        "history": "history_rows",
        "topic": "price_messages",
        "dead_letters": "dead_letters",
    }
    stages = {
        layer: read_table(spark, folder, table) for layer, table in tables.items()
    }
    return landing.layer_sizes(stages, bronze(spark, folder))


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nine message fields by landing month to detect declining feed quality."""
    return landing.column_profile(bronze(spark, folder))


def daily_landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each day's landed messages into new bars, late bars, duplicates and corrections."""
    return landing.landing_profile(bronze(spark, folder))


def bar_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each bar with its validity interval."""
    return landing.revision_history(bronze(spark, folder))


def closes_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest close as of each day, ignoring bars and corrections that arrived later."""
    return landing.closes_as_known(bronze(spark, folder))


def dlq_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize dead letters by day, reason and field."""
    return dead_letters.error_summary(read_table(spark, folder, "dead_letters"))


def dlq_unresolved_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find rejected bars that are still missing from silver."""
    return dead_letters.unresolved_bars(
        read_table(spark, folder, "dead_letters"), read_clean_bars(spark, folder)
    )


def topic_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bronze consumer lag for each partition of the price topic."""
    return topic.landing_backlog(
        read_table(spark, folder, "price_messages"), bronze(spark, folder)
    )


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset ranges missing from bronze."""
    return topic.offset_gaps(bronze(spark, folder))


def symbol_routing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each symbol's messages stayed in one partition, which message ordering depends on."""
    return topic.routing_audit(bronze(spark, folder))


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the field names and JSON types on the price topic, including those the schema drops."""
    return topic.schema_drift(read_documents(spark, folder, "price_messages"))


def salvageable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid bars on the price topic that the fixed schema drops for quoted numbers or capitalized field names."""
    return topic.salvageable_bars(read_documents(spark, folder, "price_messages"))


def provider_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find values the provider changed between consecutive fetches of a bar."""
    return suppliers.restated_values(read_documents(spark, folder, "quote_payloads"))


def repeated_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV files that were submitted more than once."""
    return suppliers.find_duplicate_files(read_table(spark, folder, "csv_files"))


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fetch outcomes for each symbol."""
    payloads_df = read_documents(spark, folder, "quote_payloads")
    return coverage.fetch_health(read_table(spark, folder, "watchlist"), payloads_df)


def symbol_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each watchlist symbol's latest bar and whether it is fresh, stale or absent."""
    return coverage.freshness(
        read_table(spark, folder, "watchlist"), read_clean_bars(spark, folder)
    )


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List watchlist symbols to refetch, their start dates, and whether the provider's compact response is enough."""
    return coverage.refetch_plan(
        read_table(spark, folder, "watchlist"), materialize_bars(spark, folder)
    )


def symbol_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbols that differ only in case or extra whitespace."""
    return coverage.spelling_variants(read_clean_bars(spark, folder))


def history_silver_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the CSV history with silver to find missing or changed bars."""
    return coverage.reconcile_history(
        read_table(spark, folder, "history_rows"), read_clean_bars(spark, folder)
    )


def bar_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find inconsistent bars that pass silver validation, such as those with a high below the low."""
    return prices.impossible_bars(read_clean_bars(spark, folder))


def bar_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return repaired prices for inconsistent bars fixable by swapping high and low or shifting a decimal point."""
    return prices.repairs(read_clean_bars(spark, folder))


def approx_distinct_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars in bronze."""
    return estimates.distinct_bars(bronze(spark, folder))


def approx_publish_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the latency between a row's validation and its topic timestamp."""
    return estimates.publish_latency(bronze(spark, folder))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter symbols on the topic for each landing month."""
    return estimates.heavy_symbols(bronze(spark, folder))

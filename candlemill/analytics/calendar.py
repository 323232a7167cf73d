"""The trading calendar: every weekday on which any symbol has a bar. Weekend bars are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lead,
    row_number,
    sequence,
    weekday,
    when,
)

from candlemill.analytics.series import symbol_window


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each trading `date` with its `day_number`. With at most 262 rows a year, it is safe to broadcast."""
    days = _filter_weekdays(bars).select("date").distinct()
    return days.withColumn("day_number", row_number().over(Window.orderBy("date")))


def missing_days(bars: DataFrame) -> DataFrame:
    """Return each range of missing trading days between consecutive bars of a symbol."""
    calendar = build_trading_calendar(bars)
    day_number = col("day_number")
    next_number = col("next_number")
    gaps = _with_day_numbers(bars, calendar).filter(next_number > day_number + 1)
    gaps = _with_calendar_date(
        _with_calendar_date(gaps, calendar, day_number + 1, "gap_start"),
        calendar,
        next_number - 1,
        "gap_end",
    )
    return gaps.select(
        "symbol",
        "gap_start",
        "gap_end",
        (next_number - day_number - 1).alias("missing_days"),
    )


def find_missing_days(bars: DataFrame) -> DataFrame:
    """Summarise each symbol's missing trading days, from its first bar to the end of the calendar.

    `missing_days` is their count, `since` the earliest, and `days_back` its 1-based position from the calendar's end.
    """
    calendar = build_trading_calendar(bars)
    day_number = col("day_number")
    first_missing = col("first_missing")
    end_exclusive = calendar.agg(F.max(day_number) + 1).scalar()
    coverage = (
        _with_day_numbers(bars, calendar)
        .groupBy("symbol")
        .agg(
            (F.min(day_number) + count("*")).alias("reach"),
            F.min(
                when(~col("next_number").eqNullSafe(day_number + 1), day_number + 1)
            ).alias("first_missing"),
        )
    )
    return _with_calendar_date(coverage, calendar, first_missing, "since").select(
        "symbol",
        (end_exclusive - col("reach")).cast("int").alias("missing_days"),
        "since",
        (end_exclusive - first_missing).alias("days_back"),
    )


def fill_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill closes over trading days between each symbol's first and last bar. Filled rows have zero volume."""
    calendar = build_trading_calendar(bars)
    day_number = col("day_number")
    is_filled = col("covered") > col("day_number")
    day_range = sequence(day_number, coalesce(col("next_number") - 1, day_number))
    days = (
        _with_day_numbers(bars, calendar)
        .withColumnRenamed("date", "source_date")
        .withColumn("covered", explode(day_range))
    )
    volume = when(is_filled, 0).otherwise(col("volume"))
    return _with_calendar_date(days, calendar, col("covered"), "date").select(
        "symbol",
        "date",
        "close",
        volume.alias("volume"),
        "source_date",
        is_filled.alias("filled"),
    )


def _filter_weekdays(bars: DataFrame) -> DataFrame:
    return bars.filter(weekday("date") < 5)


def _with_day_numbers(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    return bars.join(broadcast(calendar), "date").withColumn(
        "next_number", lead("day_number").over(symbol_window())
    )


def _with_calendar_date(
    df: DataFrame, calendar: DataFrame, day_number: Column, output_col: str
) -> DataFrame:
    date_lookup = calendar.select(
        col("day_number").alias("wanted"), col("date").alias(output_col)
    )
    return (
        df.withColumn("wanted", day_number)
        .join(broadcast(date_lookup), "wanted", "left")
        .drop("wanted")
    )

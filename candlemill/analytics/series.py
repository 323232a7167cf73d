"""Window specs and helpers for per-symbol time series.

Cleaned bars have one row per symbol and day, so the calendar bounds a symbol's row count regardless of
duplicate messages. That makes a window partition or an Arrow group per symbol safe at any table size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.schemas import BAR_KEY
from candlemill.session import get_target_parallelism

# Absolute daily returns above this limit are treated as splits or bad ticks.
RETURN_LIMIT = 0.4

Series = dict[str, np.ndarray]


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("symbol").orderBy("date")


def latest(num_bars: int) -> WindowSpec:
    """Return a rolling window over the symbol's last `num_bars` bars, including the current one."""
    return symbol_window().rowsBetween(1 - num_bars, 0)


def preceding(num_bars: int) -> WindowSpec:
    """Return a rolling window over the symbol's previous `num_bars` bars, excluding the current one."""
    return symbol_window().rowsBetween(-num_bars, -1)


def cumulative_window() -> WindowSpec:
    """Return a window over the symbol's bars up to and including the current one."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, 0)


def bar_number() -> Column:
    """Return the bar's 1-based row number within its symbol's series."""
    return row_number().over(symbol_window())


def lag_bars(value: Column | str, offset: int = 1) -> Column:
    """Return the symbol's `value` from `offset` bars earlier, regardless of calendar gaps."""
    return lag(value, offset).over(symbol_window())


def relative_range() -> Column:
    """Return the day's high-low range as a fraction of its close."""
    return (col("high") - col("low")) / col("close")


def compute_filtered_returns(bars: DataFrame) -> DataFrame:
    """Compute the close-to-close `daily_return`, dated by the later bar, dropping returns beyond `RETURN_LIMIT`."""
    returns = bars.select(
        *BAR_KEY, (col("close") / lag_bars("close") - 1).alias("daily_return")
    )
    return returns.where(F.abs("daily_return") <= RETURN_LIMIT)


def apply_per_symbol(
    df: DataFrame, func: Callable[[Series], Series | None], schema: str
) -> DataFrame:
    """Apply `func` to each symbol's columns in date order, for recurrences that window functions cannot express.

    `func` returns equal-length arrays for the columns of `schema`, or None to skip the symbol.
    """
    result_schema = StructType.fromDDL(f"symbol string, {schema}")
    arrow_schema = to_arrow_schema(result_schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        ordered = group.drop_columns("symbol").sort_by("date")
        result = func({name: ordered[name].to_numpy() for name in ordered.column_names})
        if result is None:
            return arrow_schema.empty_table()
        symbols = pa.repeat(group["symbol"][0], len(next(iter(result.values()))))
        return pa.table({"symbol": symbols, **result}, arrow_schema)

    repartitioned = df.repartition(get_target_parallelism(df.sparkSession), "symbol")
    return repartitioned.groupBy("symbol").applyInArrow(apply_to_group, result_schema)

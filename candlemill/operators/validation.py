"""Validation of untrusted rows before publishing.

Each input row has `cells`, a map from column name to string, and `bad_line`, which is null if the line
matched its header. This lets the same rules validate a CSV table, files that each have their own header,
and replayed dead letters.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from candlemill.functions.binding import evaluate_once
from candlemill.functions.csv_text import columns_to_map
from candlemill.functions.text import blank_to_null, parse_number, whole_volume
from candlemill.schemas import BAD_LINE, PRICE_TOPIC, PRICE_COLUMNS, OHLCV_COLUMNS

# Required columns, in the order they are checked. `date` is not required.
REQUIRED_COLUMNS = ["symbol", "open", "high", "low", "close", "volume"]


def pack_cells(df: DataFrame, keep: list[str]) -> DataFrame:
    """Pack all columns except `bad_line` and those in `keep` into the `cells` map."""
    bad_line = (
        col(BAD_LINE)
        if BAD_LINE in df.columns
        else lit(None).cast("string").alias(BAD_LINE)
    )
    cell_cols = [name for name in df.columns if name not in (*keep, BAD_LINE)]
    return df.select(*keep, bad_line, columns_to_map(cell_cols).alias("cells"))


def validate(df: DataFrame) -> DataFrame:
    """Add `symbol`, `date`, the typed OHLCV columns and `error`, which names the first rule a row fails.

    The rules: every required column exists, the line matches its header, the symbol is not blank, each price
    is numeric or blank, and the volume is a finite number that fits in 64 bits. Dates and signs are checked
    in the silver layer. Rejected rows have null OHLCV values; their `cells` are unchanged.
    """
    cells = col("cells")
    typed_df = df.withColumns(
        {name: blank_to_null(cells[name]) for name in ("symbol", "date")}
        | {name: parse_number(cells[name]) for name in OHLCV_COLUMNS}
    ).withColumn("volume", whole_volume(col("volume")))
    error_conditions = {
        **{
            f"missing_field:{name}": f"NOT map_contains_key(cells, '{name}')"
            for name in REQUIRED_COLUMNS
        },
        "bad_line": f"{BAD_LINE} IS NOT NULL",
        "bad_symbol": "symbol IS NULL",
        **{
            f"bad_number:{name}": f"{name} IS NULL AND cells['{name}'] != ''"
            for name in PRICE_COLUMNS
        },
        "bad_number:volume": "volume IS NULL",
    }
    first_error = coalesce(
        *[when(expr(condition), error) for error, condition in error_conditions.items()]
    )
    validated_df = typed_df.withColumn("error", evaluate_once(first_error))
    return validated_df.withColumns(
        {name: expr(f"if(error IS NULL, {name}, NULL)") for name in OHLCV_COLUMNS}
    )


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected DataFrames. Every row is in exactly one of the two."""
    error = col("error")
    return validated_df.filter(error.isNull()), validated_df.filter(error.isNotNull())


def summarize_files(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count total, sent and failed lines per file, with zeros for files that have no data lines."""
    counts_df = validated_df.groupBy("file_id").agg(
        count("*").alias("total"), count("error").alias("failed")
    )
    return (
        files_df.join(counts_df, "file_id", "left")
        .fillna(0, ["total", "failed"])
        .withColumns({"sent": col("total") - col("failed"), "topic": lit(PRICE_TOPIC)})
        .select("file_id", "file_name", "total", "sent", "failed", "topic")
    )

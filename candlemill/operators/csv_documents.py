"""Parse DataFrames in which each row holds an entire CSV file with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size, when

from candlemill.functions.binding import evaluate_once
from candlemill.functions.csv_text import (
    map_from_header,
    has_unclosed_quote,
    split_cells,
    split_lines,
)
from candlemill.schemas import BAD_LINE

LINE_KEY = ["file_id", "row_no"]


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with `file_id`, a 1-based `row_no`, the `header` names and the `line`."""
    lines = col("lines")
    return (
        files.select(
            "file_id", evaluate_once(split_lines(col("content"))).alias("lines")
        )
        .filter(size(lines) > 1)
        .withColumn("header", split_cells(lines[0]))
        .select(
            "file_id",
            "header",
            posexplode(F.slice(lines, 2, size(lines))).alias("index", "line"),
        )
        .select(
            "file_id", (col("index") + 1).cast("long").alias("row_no"), "header", "line"
        )
    )


def parse_cells(lines: DataFrame) -> DataFrame:
    """Parse `header` and `line` into the `cells` map used by validation.

    Short lines are padded with nulls. A line with extra cells or an unclosed quote is malformed,
    and its raw text is preserved in `bad_line`.
    """
    header = col("header")
    line = col("line")
    values = col("values")
    is_malformed = (size(values) > size(header)) | has_unclosed_quote(line)
    parsed_columns = {
        "cells": map_from_header(header, values),
        BAD_LINE: when(is_malformed, line),
    }
    return (
        lines.withColumn("values", split_cells(line))
        .withColumns(parsed_columns)
        .drop("header", "line", "values")
    )

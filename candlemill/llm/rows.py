"""Helpers for passing input columns through an operator without name collisions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

DOC_KEY_COLUMNS = ["doc", "variant"]

_MAX_ID = 2**63 - 1


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def null_to_max_id(column: str) -> Column:
    """Cast an id column to long, replacing nulls with the maximum id."""
    return coalesce(col(column).cast("long"), lit(_MAX_ID))


def build_doc_key() -> list[Column]:
    """Build `DOC_KEY_COLUMNS`, a non-null join key that also distinguishes different texts with the same id."""
    return [null_to_max_id("doc_id").alias("doc"), xxhash64("text").alias("variant")]


def nest_row(df: DataFrame, *helper_columns: Column | str) -> DataFrame:
    """Nest all columns in a `row` struct so they cannot collide with the `helper_columns` selected alongside it."""
    return df.select(F.struct("*").alias("row"), *helper_columns)


def unnest_row(df: DataFrame, *result_columns: Column | str) -> DataFrame:
    """Restore the columns nested by `nest_row` and append `result_columns`, replacing any with the same name."""
    replaced_names = {name.lower() for name in df.select(*result_columns).columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_names], *result_columns
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    temp_column = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {name: col(temp_column)[name] for name in df.schema[temp_column].dataType.names}
    ).drop(temp_column)

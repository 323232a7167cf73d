"""Checks on source data from the quote provider and CSV uploads, before it is published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
)

from candlemill.operators.groups import OrderedGroups
from candlemill.operators.quotes import flatten_quotes
from candlemill.schemas import BAR_KEY, OHLCV_COLUMNS
from candlemill.sources.scratch import materialize


def restated_values(payloads: DataFrame) -> DataFrame:
    """Return one row per OHLCV value that changed since the previous fetch containing the same bar.

    The history keeps only the latest values, so this is the only record of the provider's restatements.
    """
    quotes = materialize(flatten_quotes(payloads))
    versions = OrderedGroups.of(quotes, BAR_KEY, ["fetched_at", "fetch_id"])
    previous = col("before")
    changes = [
        struct(
            lit(name).alias("field"),
            previous[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in OHLCV_COLUMNS
    ]
    return (
        versions.with_previous("before", struct("fetch_id", *OHLCV_COLUMNS))
        .rows()
        .filter(previous.isNotNull())
        .select(
            *BAR_KEY,
            "fetch_id",
            previous["fetch_id"].alias("previous_fetch_id"),
            inline(array(*changes))
        )
        .filter("old_value != new_value")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return one row per group of files with identical content, regardless of file name. Only digests are shuffled."""
    digests = files.filter("content != ''").select(
        "file_id",
        "file_name",
        sha2("content", 256).alias("digest"),
        octet_length("content").alias("bytes"),
    )
    return (
        digests.groupBy("digest", "bytes")
        .agg(
            count("*").alias("copies"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            min_by("file_name", "file_id").alias("first_file_name"),
        )
        .filter("copies > 1")
    )

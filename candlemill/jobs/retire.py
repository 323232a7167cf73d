"""Archive symbols that are no longer on the watchlist from the history, bronze, silver and gold stores."""

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.types import StructType

from candlemill.lake import Lake
from candlemill.schemas import TEXT, columns
from candlemill.sources.batches import BatchFolder
from candlemill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Ordered upstream to downstream, so rebuilding a store cannot reintroduce a retired symbol.
STORES = ("history", "bronze", "silver", "gold")

_SOURCE_DELETED_MARKER = "_left_the_store"


class Retirement(NamedTuple):
    """The number of rows remaining in a store, and the total archived by this run and all earlier runs."""

    kept: int
    archived: int


def retire_symbols(lake: Lake, watchlist: DataFrame) -> Mapping[str, Retirement]:
    """Archive rows whose non-blank symbol has no exact match in the watchlist. An empty watchlist retires nothing."""
    symbols_df = materialize(watchlist.select("symbol").dropna().distinct())
    report = {}
    for store in STORES:
        kept_count = (
            getattr(lake, store).read().count()
            if symbols_df.isEmpty()
            else _archive_unwatched_rows(lake, store, symbols_df)
        )
        report[store] = Retirement(
            kept_count, get_archive(lake, store, columns(symbol=TEXT)).read().count()
        )
        log.info("%s: %d rows kept, %d archived", store, *report[store])
    return report


def get_archive(lake: Lake, store: str, schema: StructType) -> BatchFolder:
    """Return the archive for one of the `STORES`. It holds all the store's columns; `schema` selects those to read."""
    return BatchFolder(lake.spark, lake.path(f"retired/{store}"), schema)


def count_store_and_archive_rows(lake: Lake) -> DataFrame:
    """Count retained and archived rows per store and symbol. Null symbols are counted under the empty string."""
    tagged_dfs = []
    for store in STORES:
        sources = getattr(lake, store), get_archive(lake, store, columns(symbol=TEXT))
        for is_kept, source in zip((True, False), sources):
            tagged_dfs.append(
                source.read().select(
                    lit(store), coalesce("symbol", lit("")), lit(is_kept)
                )
            )
    combined_df = reduce(DataFrame.union, tagged_dfs).toDF("store", "symbol", "is_kept")
    return combined_df.groupBy("store", "symbol").agg(
        count_if("is_kept").alias("rows_kept"),
        count_if(~col("is_kept")).alias("rows_archived"),
    )


def _archive_unwatched_rows(lake: Lake, store: str, symbols_df: DataFrame) -> int:
    """Archive unwatched rows, then delete them. Rows archived earlier but never deleted are not archived again."""
    archive_folder = get_archive(lake, store, columns(symbol=TEXT))

    def list_pending_batches() -> list[str]:
        return [
            batch
            for batch in archive_folder.batches()
            if not (archive_folder.root / f"{batch}/{_SOURCE_DELETED_MARKER}").exists()
        ]

    def archive_and_filter(df: DataFrame) -> DataFrame:
        archive = get_archive(lake, store, df.schema)
        non_blank_df = df.filter("symbol != ''")
        retired_df = non_blank_df.join(symbols_df, "symbol", "left_anti").select(
            df.columns
        )
        archive.append(
            reduce(
                DataFrame.exceptAll,
                map(archive.read_batch, list_pending_batches()),
                retired_df,
            )
        )
        return df.filter("symbol IS NULL OR symbol = ''").unionByName(
            non_blank_df.join(symbols_df, "symbol", "left_semi")
        )

    kept_count = getattr(lake, store).rewrite(archive_and_filter)
    for batch in list_pending_batches():
        (archive_folder.root / batch).write_text(_SOURCE_DELETED_MARKER, "")
    return kept_count

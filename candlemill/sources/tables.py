"""Readers for the input tables, each stored as a `<table>.parquet` file or folder in a common directory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import stream_parquet

SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "quote_payloads": schemas.QUOTE_PAYLOADS,
    "history_rows": schemas.HISTORY_ROWS,
    "csv_files": schemas.CSV_FILES,
    "price_messages": schemas.MESSAGES,
    "dead_letters": schemas.MESSAGES,
    "bronze_bars": schemas.BRONZE,
}

_ROW_ID_COLUMNS = {
    "quote_payloads": "fetch_id",
    "history_rows": "line_no",
    "price_messages": "msg_offset",
    "dead_letters": "msg_offset",
}
_BYTES_PER_SPLIT = 16 * 2**20


def table_path(folder: str, table: str) -> str:
    """Return the path of `table` under `folder`."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table as a stream, including both existing files and files added later."""
    return stream_parquet(spark, table_path(folder, table), SCHEMAS[table])


def read_documents(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table whose rows are expensive to parse, repartitioning it if it is too small for one split per core."""
    return _repartition_if_small(read_table(spark, folder, table), folder, table)


def stream_documents(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table as a stream, repartitioning it as `read_documents` does."""
    return _repartition_if_small(stream_table(spark, folder, table), folder, table)


def _repartition_if_small(df: DataFrame, folder: str, table: str) -> DataFrame:
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if Folder(spark, table_path(folder, table)).size() >= num_cores * _BYTES_PER_SPLIT:
        return df
    # Hash-partition by row ID, since round-robin repartitioning would sort the rows first.
    return df.repartition(num_cores, _ROW_ID_COLUMNS[table])

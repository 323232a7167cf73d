"""Readers and writers for CSV files with a header, and the CSV-backed history store."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from candlemill.functions.csv_text import columns_to_map, split_cells
from candlemill.operators.ordering import with_message_order
from candlemill.schemas import BAD_LINE, HISTORY, TEXT, columns
from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import observe_row_count, empty_frame, stream_files
from candlemill.sources.snapshots import Snapshots

LINE_NUMBER = "line_no"
FILE_ORDER = "file_order"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Standard CSV that preserves values exactly: quotes are escaped by doubling and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit output files to about 60 MB.
_ROWS_PER_FILE = 1_000_000

# Size of the ID range that `monotonically_increasing_id` reserves for each task.
_IDS_PER_TASK = 2**33


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, as string columns plus `file_order` and `bad_line`.

    `file_order` sorts rows by their `line_no` column if present, then by their position in the files.
    Missing fields are padded with nulls. A line with extra fields also keeps its raw text in `bad_line`.
    A file with a mismatched header fails the read instead of having its fields mapped by position.
    Set `multiline` if quoted fields may contain line breaks; this makes large files non-splittable.
    """
    df, column_names, metadata_columns = _scan(spark, path, multiline)
    return df.withColumns(metadata_columns).drop(*set(df.columns) - set(column_names))


def read_cells(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Like `read_csv`, but pack the columns into a `cells` map to avoid name collisions with the two metadata columns."""
    df, column_names, metadata_columns = _scan(spark, path, multiline)
    return df.select(
        columns_to_map(column_names).alias("cells"),
        *[expr.alias(name) for name, expr in metadata_columns.items()],
    )


def stream_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the `.csv` files arriving under `path`, with one `schemas.CSV_FILES` row per file.

    `file_id` is the modification time in seconds followed by a hash of the path, so newer files sort last.
    """
    files_df = (
        stream_files(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path, pathGlobFilter="*.csv")
    )
    return files_df.selectExpr(
        "shiftleft(unix_seconds(modificationTime), 31) + pmod(xxhash64(path), shiftleft(1L, 31)) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "make_valid_utf8(string(content)) AS content",
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Write `df` to a new directory of CSV files, preserving row order, and return the row count."""
    df, get_row_count = observe_row_count(df)
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)
    return get_row_count()


class CsvHistory:
    """Historical bars stored as CSV. Each write creates a snapshot, so an interrupted run leaves the last one intact."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, path)

    def read(self) -> DataFrame:
        """Read the history as string columns plus `file_order`. Return an empty DataFrame if there are no files."""
        paths = self.snapshots.paths()
        if paths:
            return read_csv(self.spark, paths[0], multiline=True).drop(BAD_LINE)
        df, _, metadata_columns = _empty_csv_scan(self.spark)
        return df.withColumn(FILE_ORDER, metadata_columns[FILE_ORDER])

    def read_in_sequence(
        self, filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the rows selected by `filter_rows`, replacing `file_order` with an increasing `msg_order`.

        Each file is read by a single task, so the file's rank and the row index within the task give the order
        without a shuffle. A sort is only needed when the rows have a `line_no` column.
        """
        history_df = self.read()
        if LINE_NUMBER in history_df.columns:
            return with_message_order(filter_rows(history_df), [FILE_ORDER]).drop(
                FILE_ORDER
            )
        file_names = sorted(path.rpartition("/")[2] for path in history_df.inputFiles())
        file_ranks = {
            "file": pa.array(file_names, pa.string()),
            "rank": pa.array(range(len(file_names)), pa.int64()),
        }
        file_ranks_df = self.spark.createDataFrame(pa.table(file_ranks))
        filtered_df = filter_rows(history_df)
        file_order = filtered_df[FILE_ORDER]
        msg_order = (
            file_ranks_df["rank"] * _IDS_PER_TASK + file_order["row"] % _IDS_PER_TASK
        )
        ranked_df = filtered_df.join(
            file_ranks_df, file_order["file"] == file_ranks_df["file"]
        )
        return ranked_df.select(filtered_df["*"], msg_order.alias("msg_order")).drop(
            FILE_ORDER
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Overwrite the history with the result of `transform`, sorted by `file_order`, and return the row count."""
        return self.replace(transform(self.read()).orderBy(FILE_ORDER).drop(FILE_ORDER))

    def replace(self, df: DataFrame) -> int:
        """Overwrite the history with `df`, preserving row order, and return the row count."""
        version = self.snapshots.next_version()
        row_count = write_csv(df, (self.snapshots.root / version).path)
        self.snapshots.commit(version)
        return row_count


def _scan(
    spark: SparkSession, path: str, multiline: bool
) -> tuple[DataFrame, list[str], dict[str, Column]]:
    """Return the CSV rows, the header's column names, and the expressions for `file_order` and `bad_line`."""
    source = Folder(spark, path)
    corrupt_record_col = f"misfit_{uuid.uuid4().hex}"
    if not source.exists():
        raise FileNotFoundError(f"no CSV input at {path}")
    options = dict(
        _CSV_OPTIONS,
        multiLine=multiline,
        enforceSchema=source.is_file(),
        columnNameOfCorruptRecord=corrupt_record_col,
    )
    header_schema = spark.read.options(**options).csv(path).schema
    if not header_schema:
        return _empty_csv_scan(spark)
    df = (
        spark.read.options(**options)
        .schema(columns(header_schema, **{corrupt_record_col: TEXT}))
        .csv(path)
    )
    line_number = (
        col(LINE_NUMBER).try_cast("long")
        if LINE_NUMBER in header_schema.names
        else lit(0).cast("long")
    )
    file_metadata = df.metadataColumn("_metadata")
    file_order = _file_order(
        line_number, file_metadata["file_name"], file_metadata["file_block_start"]
    )
    bad_line = when(
        size(split_cells(col(corrupt_record_col))) > len(header_schema),
        col(corrupt_record_col),
    )
    return df, header_schema.names, {FILE_ORDER: file_order, BAD_LINE: bad_line}


def _file_order(line_number: Column, file_name: Column, block_start: Column) -> Column:
    return struct(
        line_number.alias("line"),
        file_name.alias("file"),
        block_start.alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def _empty_csv_scan(
    spark: SparkSession,
) -> tuple[DataFrame, list[str], dict[str, Column]]:
    zero = lit(0).cast("long")
    metadata_columns = {
        FILE_ORDER: _file_order(zero, lit(""), zero),
        BAD_LINE: lit(None).cast(TEXT),
    }
    return empty_frame(spark, HISTORY), HISTORY.names, metadata_columns

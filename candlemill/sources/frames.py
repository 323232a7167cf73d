"""DataFrame helpers shared by readers and writers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_BATCH_BYTES_PER_CORE = 2**30

# By default a file stream ignores files over a week older than the newest one, which could skip a copied backfill.
_MAX_FILE_AGE = "36500d"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def stream_files(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader with bounded micro-batches, limiting the work lost on interruption."""
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream rows from existing and new Parquet files at or under `path`."""
    return stream_files(spark).schema(schema).parquet(path)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return `rows` with an observation attached, and a function that returns the row count after the write."""
    observation = Observation()
    return rows.observe(
        observation, count("*").alias("rows")
    ), lambda: observation.get.get("rows", 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Partitions cached on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

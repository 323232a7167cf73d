"""Readers for the text operators' input tables: `documents`, `pages`, `benchmark` and `labels`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from candlemill.sources.filesystem import Folder
from candlemill.sources.tables import table_path

_BYTES_PER_SPLIT = 2**22


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an entire input table from Parquet."""
    return spark.read.parquet(table_path(folder, table))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read `documents`, repartitioning if it is too small for one split per core, as rows are expensive to process."""
    docs = read_input(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, table_path(folder, "documents")).size()
        >= parallelism * _BYTES_PER_SPLIT
    ):
        return docs
    return docs.repartition(parallelism, xxhash64("doc_id", "text"))

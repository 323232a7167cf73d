"""Materialize large intermediate tables in the shared scratch folder while limiting peak disk usage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlemill.session import changed_settings
from candlemill.sources.filesystem import Folder
from candlemill.sources.scratch import create_scratch_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_compressed(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like `materialize`, but use stronger (zstd) compression and delete shuffle files right after the write."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a `materialize_compressed` wrapper whose tables are deleted on exit and must not be read afterwards."""
    with Folder(spark, create_scratch_folder(spark)).draft() as temp_folder:
        yield lambda df: materialize_compressed(df, temp_folder.path)

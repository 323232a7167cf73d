"""Scratch storage in the cluster's shared directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared root for the application's lifetime and return its path."""
    folder = Folder(spark, get_shared_root(spark)) / f"candlemill-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it is computed only once."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

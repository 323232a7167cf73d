"""Run a streaming query with its own checkpoint."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from candlemill.session import (
    SHUFFLE_PARTITIONS,
    changed_settings,
    get_target_parallelism,
)
from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import empty_frame

_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Consumer:
    """A stream consumer. Its checkpoint and outputs must stay in sync, so both are stored under `home`.

    Without a trigger `interval` it processes all available data and stops; with one, such as `"1 minute"`,
    it runs indefinitely. In both cases the next run resumes from the checkpoint.
    """

    home: str
    interval: str | None = None

    def path(self, name: str) -> str:
        return f"{self.home}/{name}"

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Append `stream` to the Parquet folder `name` with exactly-once semantics and return the full output."""
        spark, path = stream.sparkSession, self.path(name)
        self._run(spark, stream.writeStream.format("parquet").option("path", path))
        if not Folder(spark, path).exists():
            return empty_frame(spark, stream.schema)
        return spark.read.schema(stream.schema).parquet(path)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> None:
        """Call `handler(batch, batch_id)` for each micro-batch. Aggregations require `mode` "update" or "complete".

        On restart, an uncommitted batch is replayed with the same rows and the same batch ID. The ID
        combines the query ID and the epoch ID, so it is unique across all streams.
        """

        def process_batch(batch: DataFrame, epoch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch, f"{query_id}-{epoch_id}")

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        self._run(stream.sparkSession, writer, has_state=mode != "append")

    def _run(
        self, spark: SparkSession, writer: DataStreamWriter, has_state: bool = False
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with _QUERY_START_LOCK, changed_settings(
            spark, self._settings(spark, has_state)
        ):
            query = (
                writer.option("checkpointLocation", self.path("checkpoint"))
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _settings(self, spark: SparkSession, has_state: bool) -> dict[str, str]:
        # Batch sizes vary, so let AQE coalesce the partitions of cached batches to avoid unnecessary tasks.
        settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
        if has_state:
            # Each state store partition writes a file per batch, so use only a few partitions per core.
            settings[SHUFFLE_PARTITIONS] = str(get_target_parallelism(spark))
        if Folder(spark, self.home).is_local() and not spark.conf.get(
            _FILE_MANAGER_SETTING, None
        ):
            # On a local filesystem, the default checkpoint file manager spawns several shell processes per rename.
            settings[_FILE_MANAGER_SETTING] = _PLAIN_FILE_MANAGER
        return settings

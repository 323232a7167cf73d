"""Message topic interfaces, with a Parquet-backed implementation for running without Kafka."""

from collections.abc import Callable, Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from candlemill.schemas import MESSAGES, TopicNames
from candlemill.sources.batches import BatchFolder
from candlemill.sources.filesystem import Folder


class Topic(Protocol):
    """A single topic, read with the `schemas.MESSAGES` schema."""

    name: str

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest retained offset."""


class Topics(Protocol):
    """The price and dead-letter topics, written together in a single pass over the data."""

    names: TopicNames
    by_name: Mapping[str, Topic]

    def publish(
        self, messages: DataFrame, batch_id: str | None = None
    ) -> dict[str, int]:
        """Publish each message to its `topic` in `msg_order` and return per-topic counts. Raise if a write fails."""


class FolderTopic(BatchFolder):
    """A folder-backed topic. Offsets increase in publish order but aren't consecutive."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path, MESSAGES)
        self.name = name

    def next_offset(self) -> int:
        return (
            self.latest().agg(F.max("msg_offset")).first()[0] + 1
            if self.batches()
            else 0
        )


class FolderTopics:
    """Topics stored as one folder each under `path`. Publishing is idempotent for a given batch ID."""

    def __init__(self, spark: SparkSession, path: str, names: TopicNames):
        self.names = names
        self.root = Folder(spark, path)
        self.by_name = {
            name: FolderTopic(spark, f"{path}/{name}", name) for name in names
        }

    def publish(
        self, messages: DataFrame, batch_id: str | None = None
    ) -> dict[str, int]:
        base_offsets = [
            when(col("topic") == name, topic.next_offset())
            for name, topic in self.by_name.items()
        ]
        with_offsets = messages.withColumn(
            "msg_offset", coalesce(*base_offsets) + col("msg_order")
        )
        sorted_df = with_offsets.select(*MESSAGES.names, "topic").sortWithinPartitions(
            "topic", "msg_offset"
        )
        observed_df, get_counts = observe_topic_counts(sorted_df, self.by_name)
        with self.root.draft() as staging_dir:
            observed_df.write.partitionBy("topic").parquet((staging_dir / "rows").path)
            for name, topic in self.by_name.items():
                if (partition_dir := staging_dir / f"rows/topic={name}").exists():
                    topic.adopt(partition_dir, batch_id)
        return get_counts()


def observe_topic_counts(
    messages: DataFrame, names: Iterable[str]
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return `messages` with an observation attached, and a function to get per-topic counts after the write."""
    observation = Observation()
    default_counts = dict.fromkeys(names, 0)
    count_exprs = [
        count_if(col("topic") == name).alias(name) for name in default_counts
    ]
    return (
        messages.observe(observation, *count_exprs),
        lambda: default_counts | observation.get,
    )

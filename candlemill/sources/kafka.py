"""Kafka topic readers and writers. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    map_entries,
    map_from_entries,
)

from candlemill.schemas import TopicNames
from candlemill.sources.topics import observe_topic_counts

_BATCH_MESSAGES_PER_CORE = 10_000_000


class KafkaTopic:
    """Reads a topic from the earliest offset using all cores, tolerating offsets removed by retention."""

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self.spark = spark
        self.name = name
        self.options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.options).load()
        )

    def stream(self) -> DataFrame:
        max_batch_messages = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_batch_messages
        )
        return from_kafka_records(reader.options(**self.options).load())


class KafkaTopics:
    """Publishes with `acks=all` and an idempotent producer, which preserves ordering across retries.

    Delivery is at-least-once, so labels are ignored: duplicate bars are removed in silver.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic_names: TopicNames,
        options: Mapping[str, str],
    ):
        options = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        self.names = topic_names
        self.by_name = {name: KafkaTopic(spark, name, options) for name in topic_names}
        self.options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **options,
        }

    def publish(
        self, messages_df: DataFrame, label: str | None = None
    ) -> dict[str, int]:
        records_df, get_topic_counts = observe_topic_counts(
            to_kafka_records(messages_df), self.by_name
        )
        records_df.write.format("kafka").options(**self.options).save()
        return get_topic_counts()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the message schema, keeping the first value for each duplicate header key."""
    header_keys = col("headers.key")
    unique_headers = F.filter(
        "headers",
        lambda header, index: array_position(header_keys, header["key"]) == index + 1,
    )
    return records_df.select(
        col("timestamp").alias("kafka_timestamp"),
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        map_from_entries(unique_headers)
        .cast("map<string,string>")
        .alias("msg_headers"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, repartitioning by key because Kafka only guarantees order per producer."""
    partition_key = coalesce(
        col("msg_key"), col("msg_order").cast("string").cast("binary")
    )
    return (
        messages_df.repartition(partition_key)
        .sortWithinPartitions("msg_order")
        .select(
            "topic",
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            col("msg_partition").alias("partition"),
            map_entries(col("msg_headers").cast("map<string,binary>")).alias("headers"),
        )
    )

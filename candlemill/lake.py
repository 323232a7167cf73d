"""Storage layout for each stage of the pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from candlemill import schemas
from candlemill.functions.periods import month_key, utc_month
from candlemill.schemas import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    DEFAULT_TOPICS,
    MONTH_KEY,
    TopicNames,
)
from candlemill.sources.batches import BatchFolder
from candlemill.sources.bronze import BronzeLayer
from candlemill.sources.csv import CsvHistory
from candlemill.sources.filesystem import Folder
from candlemill.sources.kafka import KafkaTopics
from candlemill.sources.scratch import create_scratch_folder
from candlemill.sources.snapshots import MonthlyTable, Snapshots, Table
from candlemill.sources.topics import FolderTopics, Topics
from candlemill.streaming.consumer import Consumer

_CONSUMERS = "consumers"


def silver_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the table of cleaned bars, partitioned by trade month and sorted by symbol and date."""
    return MonthlyTable(
        spark,
        path,
        schemas.SILVER,
        BAR_KEY,
        "trade_month",
        month_key(col("date")),
        ["ingested_at"],
    )


def compacted_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the table of bronze messages, partitioned by landing month and sorted in arrival order."""
    return MonthlyTable(
        spark,
        path,
        schemas.LANDED,
        ARRIVAL_COLUMNS,
        "landing_month",
        utc_month(col("kafka_timestamp")),
    )


class Lake:
    """The history, topics and layers under one root folder.

    Topics are backed by Kafka if `kafka_servers` is set, and by folders in the lake otherwise.
    `kafka_options` are passed to Spark's Kafka connector, e.g. for authentication.
    `bronze_archives` are Parquet paths holding bronze rows that predate this lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kafka_servers: str | None = None,
        kafka_options: Mapping[str, str] | None = None,
        topic_names: TopicNames = DEFAULT_TOPICS,
        bronze_archives: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.payloads = BatchFolder(
            spark, self.path("payloads"), schemas.QUOTE_PAYLOADS
        )
        self.history = CsvHistory(spark, self.path("history"))
        self.fetch_errors = Table(
            spark, self.path("fetch_errors"), schemas.FETCH_ERRORS
        )
        self.topics: Topics = (
            KafkaTopics(spark, kafka_servers, topic_names, kafka_options or {})
            if kafka_servers
            else FolderTopics(spark, self.path("topics"), topic_names)
        )
        self.prices, self.dead_letters = (
            self.topics.by_name[name] for name in topic_names
        )
        self.bronze = BronzeLayer(spark, self.path("bronze"), bronze_archives)
        self.compacted_bronze = compacted_table(spark, self.path("compacted_bronze"))
        self.silver = silver_table(spark, self.path("silver"))
        self.quarantine = Table(spark, self.path("quarantine"), schemas.QUARANTINE)
        self.gold = Table(spark, self.path("gold"), schemas.GOLD, MONTH_KEY)
        self.held_changes = Table(
            spark,
            self.path("held_changes"),
            schemas.HELD_CHANGES,
            [*BAR_KEY, *ARRIVAL_COLUMNS],
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, bronze_archives: Sequence[str] = ()
    ) -> "Lake":
        """Create an empty lake in the cluster's shared folder, scoped to the application's lifetime."""
        return cls(spark, create_scratch_folder(spark), bronze_archives=bronze_archives)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def consumer(self, name: str, interval: str | None = None) -> Consumer:
        """Return the named consumer, which resumes from its last checkpoint."""
        return Consumer(self.path(f"{_CONSUMERS}/{name}"), interval)

    def folders(self) -> dict[str, list[str]]:
        """Return the active folders of each versioned table, with patches listed last."""
        return {
            name: snapshots.paths() for name, snapshots in self._versioned().items()
        }

    def expired(self) -> list[str]:
        """List folders of superseded table versions, which a retention policy may delete once no job reads them."""
        consumers = Folder(self.spark, self.path(_CONSUMERS))
        outputs = [
            consumers / name / output
            for name in consumers.names()
            for output in (consumers / name).names()
        ]
        all_snapshots = [
            *self._versioned().values(),
            *(Snapshots(self.spark, output.path) for output in outputs),
        ]
        return [path for snapshots in all_snapshots for path in snapshots.expired()]

    def _versioned(self) -> dict[str, Snapshots]:
        names = (
            "history",
            "fetch_errors",
            "compacted_bronze",
            "silver",
            "quarantine",
            "gold",
            "held_changes",
        )
        tables = {name: getattr(self, name) for name in names} | {
            "rewritten_bronze": self.bronze.rewritten
        }
        return {name: table.snapshots for name, table in tables.items()}

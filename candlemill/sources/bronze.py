"""The append-only bronze layer."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.ordering import union_feeds
from candlemill.schemas import GENERATION, INT, LANDED, columns
from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import empty_frame, stream_parquet
from candlemill.sources.snapshots import Table

LANDED_FOLDER = "landed"


class BronzeLayer:
    """Combines the ingestion stream's output under `home` with earlier archives, which are read in place."""

    def __init__(self, spark: SparkSession, home: str, archives: Sequence[str] = ()):
        self.spark = spark
        self.home = home
        self.archives = list(archives)
        self.rewritten = Table(
            spark, f"{home}/rewritten", columns(LANDED, **{GENERATION: INT})
        )
        self._landed = Folder(spark, home) / LANDED_FOLDER

    def landed(self) -> DataFrame:
        """Read the rows ingested by this lake, excluding archives."""
        return (
            self._scan(self._landed.path)
            if self._landed.exists()
            else empty_frame(self.spark, LANDED)
        )

    def stream(self) -> DataFrame:
        """Stream the rows of `landed` as their batches are committed. Ingestion must have run at least once."""
        return stream_parquet(self.spark, self._landed.path, LANDED)

    def read(self) -> DataFrame:
        """Read all rows. `generation` is higher for ingested rows than archived ones and breaks ties in arrival order."""
        archive_feeds = [self._scan(*self.archives)] if self.archives else []
        feeds = [*archive_feeds, self.landed()]
        if not (superseded_files := set(self.rewritten.origin())):
            return union_feeds(*feeds)
        incremental_feeds = [
            self._scan(*sorted(_list_input_files(feed) - superseded_files))
            for feed in feeds
        ]
        return union_feeds(*incremental_feeds).unionByName(self.rewritten.read())

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Apply `transform` to all rows and write a snapshot that supersedes the existing files without modifying them."""
        df = self.read()
        return self.rewritten.replace(
            transform(df),
            origin=sorted(_list_input_files(df).union(self.rewritten.origin())),
        )

    def read_identified(self) -> DataFrame:
        """Like `read`, but raise if an archived row lacks the partition or offset needed to deduplicate messages."""
        df = self.read()
        if self.archives and (
            missing_position_count := df.filter(
                "msg_partition IS NULL OR msg_offset IS NULL"
            ).count()
        ):
            raise ValueError(
                f"{missing_position_count} archived bronze rows have no partition or offset"
            )
        return df

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, LANDED)
        return self.spark.read.schema(LANDED).parquet(*paths).select(LANDED.names)


def _list_input_files(df: DataFrame) -> set[str]:
    return set(map(unquote, df.inputFiles()))

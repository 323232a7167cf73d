"""An append-only Parquet directory with idempotent batch writes."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import observe_row_count, empty_frame, stream_parquet


class BatchFolder:
    """Stores each batch in a subdirectory named `<number>-<label>`, committed atomically by a rename."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, path)

    def read(self) -> DataFrame:
        if not self.root.exists():
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.root.path)
        )

    def stream(self) -> DataFrame:
        """Stream all rows from the beginning."""
        self.root.create()
        return stream_parquet(self.spark, self.root.path, self.schema)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [name for name in self.root.names() if name[0].isdigit()]

    def read_batch(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet((self.root / name).path)

    def latest(self) -> DataFrame:
        """Read the latest batch."""
        batches = self.batches()
        return (
            self.read_batch(batches[-1])
            if batches
            else empty_frame(self.spark, self.schema)
        )

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append `df` and return its row count, or skip it and return 0 if this label is already committed.

        A skipped batch is still computed, because a stream only saves its state while the batch is being consumed.
        """
        df, get_row_count = observe_row_count(df.select(self.schema.names))
        with self.root.draft() as staging_dir:
            df.write.parquet((staging_dir / "rows").path)
            return get_row_count() if self.adopt(staging_dir / "rows", label) else 0

    def adopt(self, source_dir: Folder, label: str | None = None) -> bool:
        """Commit a fully written Parquet directory as the next batch by renaming it, unless the label already exists."""
        label, committed_batches = label or uuid.uuid4().hex, self.batches()
        if any(name.partition("-")[2] == label for name in committed_batches):
            return False
        self.root.create()
        batch_number = (
            int(committed_batches[-1].partition("-")[0]) + 1 if committed_batches else 0
        )
        source_dir.rename(self.root / f"{batch_number:09d}-{label}")
        return True

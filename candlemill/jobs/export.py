"""Export the current silver and gold tables as plain Parquet at fixed paths, for readers without versioning support."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from candlemill.functions.periods import month_key
from candlemill.functions.rounding import exact_sum
from candlemill.lake import Lake
from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import observe_row_count

log = logging.getLogger(__name__)

_EXPORT_MARKER = "_candlemill_export"


def export_layers(lake: Lake, silver_path: str, gold_path: str) -> Mapping[str, int]:
    """Export each layer to its path, replacing the previous export, and return the row count per path."""
    counts = {}
    for table, path in ((lake.silver, silver_path), (lake.gold, gold_path)):
        table.snapshots.require()
        counts[path] = export_rows(table.read(), path)
        log.info("exported %d rows to %s", counts[path], path)
    return counts


def export_rows(df: DataFrame, path: str) -> int:
    """Write `df` to `path` as Parquet, replacing any previous export, and return the row count.

    The output is staged and then swapped in with two renames, so the path never mixes old and new files. The
    previous export is kept in `<path>.replaced` for a retention policy to clean up. Raises `ValueError` if the
    target is non-empty and is not a previous export.
    """
    target_dir = Folder(df.sparkSession, path)
    archive_dir = Folder(df.sparkSession, f"{target_dir.path}.replaced")
    if (names := target_dir.names()) and _EXPORT_MARKER not in names:
        raise ValueError(f"{path} holds files that are no earlier export")
    df, get_row_count = observe_row_count(df)
    with archive_dir.draft() as staging_dir:
        df.write.parquet((staging_dir / "rows").path)
        (staging_dir / "rows").write_text(_EXPORT_MARKER, "")
        if target_dir.exists():
            version = (
                max(
                    (int(name) for name in archive_dir.names() if name.isdigit()),
                    default=0,
                )
                + 1
            )
            target_dir.rename(archive_dir / f"{version:09d}")
        (staging_dir / "rows").rename(target_dir)
    return get_row_count()


def control_totals(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Compute row and symbol counts and close and volume totals per layer and trade month from the exported Parquet."""

    def sum_by_month(
        layer: str, df: DataFrame, close_col: str, volume_col: str
    ) -> DataFrame:
        return df.groupBy(lit(layer).alias("layer"), "month").agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            F.sum(close_col).alias("close_total"),
            expr(exact_sum(volume_col)).cast("double").alias("volume_total"),
        )

    bars_df = spark.read.parquet(silver_path).withColumn(
        "month", month_key(col("date"))
    )
    metrics_df = spark.read.parquet(gold_path)
    return sum_by_month("silver", bars_df, "close", "volume").union(
        sum_by_month("gold", metrics_df, "avg_close", "avg_volume")
    )

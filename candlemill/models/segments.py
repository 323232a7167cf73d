"""Cluster symbols into segments by price level, trading volume and daily range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, count, ln, sort_array

from candlemill.analytics.series import relative_range
from candlemill.functions.binding import let
from candlemill.functions.statistics import median_of_sorted
from candlemill.models.clustering import fit_centers, nearest_center, standardized
from candlemill.sources.scratch import materialize

FEATURES = ("log_price", "log_volume", "relative_range")


def segment_symbols(
    bars: DataFrame, segments: int = 4, min_bars: int = 20
) -> DataFrame:
    """Return each symbol's three features and its segment. Segments are numbered from 0 by ascending price level."""
    symbol_features = materialize(
        bars.groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            avg(ln("close")).alias("log_price"),
            avg(ln("volume")).alias("log_volume"),
            let(sort_array(collect_list(relative_range())), median_of_sorted).alias(
                "relative_range"
            ),
        )
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )
    scaled_features = standardized(symbol_features, FEATURES)
    centers = fit_centers(symbol_features, scaled_features, segments, attempts=2)
    return symbol_features.withColumn(
        "segment", nearest_center(scaled_features, centers)
    )

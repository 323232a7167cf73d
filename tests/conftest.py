from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from candlemill.lake import Lake
from candlemill.operators.groups import SKEW_THRESHOLD_SETTING
from candlemill.session import build_session, changed_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in UTC+5:45 to expose time-zone-dependent results. Tasks get two attempts."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the skew threshold so small groups are split, and stop AQE from coalescing their partitions."""
    overrides = {
        SKEW_THRESHOLD_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, overrides):
        yield

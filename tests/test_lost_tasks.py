"""Test that jobs produce the same rows and counts when tasks fail midway and are retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from candlemill.audits.landing import revision_history
from candlemill.operators.silver import silver_rows
from candlemill.plans.statements import render_sql
from candlemill.schemas import BRONZE
from candlemill.sources.tables import read_table
from tests.comparing import assert_matches_sql, get_data_dir


@pytest.fixture
def folder() -> str:
    return get_data_dir("sf0.001")


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this task is lost on purpose")

    return df.repartition(3).mapInArrow(yield_then_fail, df.schema)


def test_history_write_counts_are_correct_after_task_retries(spark, lake, folder):
    history_df = read_table(spark, folder, "history_rows")
    assert (
        lake.history.replace(fail_first_task_attempt(history_df))
        == lake.history.read().count()
        == history_df.count()
    )


def test_skewed_group_slicing_is_correct_after_task_retries(spark, folder, tiny_slices):
    revisions = revision_history(
        fail_first_task_attempt(read_table(spark, folder, "bronze_bars"))
    )
    assert assert_matches_sql(revisions, folder, render_sql("bar_revision_history")) > 0

"""Test that a merge shuffles only the affected target rows, not the whole layer. All symbols and prices are synthetic."""

import uuid
from collections.abc import Callable

import pytest
from candlemill.jobs.export import export_layers
from candlemill.jobs.gate import merge_with_quality_gate
from candlemill.operators import joins
from candlemill.schemas import BRONZE
from candlemill.sources import snapshots
from tests.building import make_dataframe, landed
from tests.comparing import assert_same_rows

SYMBOLS, DAYS = 20, 500
BAR_COUNT = SYMBOLS * DAYS


@pytest.fixture
def corrections(spark):
    """Return bronze rows that correct the close price of one bar per symbol."""
    return make_dataframe(
        spark,
        BRONZE,
        [landed(i + 1, symbol=f"S{i}", close=10.0) for i in range(SYMBOLS)],
    )


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("words", [1, 2**20], ids=["overfull sieve", "roomy sieve"])
def test_key_hash_prefilter_preserves_semi_and_anti_join_results(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    keys = [
        (name, number) for name in ("a", "b", None) for number in (*range(100), None)
    ]
    left_df = make_dataframe(spark, "name string, n long", keys * 2)
    right_df = make_dataframe(spark, "name string, n int", keys[::2] * 2)
    filtered_df = joins.prefilter_by_key_hash(left_df, right_df, left_df.columns)
    assert_same_rows(
        filtered_df.join(right_df, left_df.columns, "left_semi"),
        left_df.join(right_df, left_df.columns, "left_semi"),
    )
    assert_same_rows(
        joins.prefiltered_anti_join(left_df, right_df, left_df.columns),
        left_df.join(right_df, left_df.columns, "left_anti"),
    )

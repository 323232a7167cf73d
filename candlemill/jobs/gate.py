"""Data quality gate that validates changes before merging them and holds the symbol-months that fail."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, size, when

from candlemill.analytics.series import RETURN_LIMIT, lag_bars
from candlemill.audits.prices import violated_price_rules
from candlemill.functions.periods import month_key, resolve_run_time
from candlemill.jobs.layers import merge_bars
from candlemill.lake import Lake
from candlemill.operators.gold import monthly_metrics
from candlemill.operators.joins import prefilter_by_key_hash, prefiltered_anti_join
from candlemill.operators.silver import merge_outcomes, silver_rows
from candlemill.schemas import BAR_KEY, MONTH_KEY
from candlemill.sources.scratch import materialize

log = logging.getLogger(__name__)

HELD, RELEASED = "held", "released"


@dataclass(frozen=True)
class QualityGateReport:
    """Counts of changed symbol-months that were released or held, plus one row for each with its post-merge state."""

    released: int
    held: int
    months: DataFrame = field(repr=False)


def merge_with_quality_gate(
    lake: Lake,
    incoming_df: DataFrame,
    max_move: float = RETURN_LIMIT,
    now: datetime | None = None,
) -> QualityGateReport:
    """Merge new decoded messages into silver and gold, skipping symbol-months where any change fails validation.

    A change fails if it violates a price rule or its close moves by more than `max_move`. An affected symbol-month
    keeps its existing bars, and all of its changes are upserted into `lake.held_changes`. The merge is idempotent.
    """
    candidates_df = materialize(
        _with_month(silver_rows(incoming_df, resolve_run_time(now)))
    )
    changes_df = materialize(
        validate_changes(lake.silver.read(), candidates_df, max_move)
    )
    status_df = materialize(_compute_gate_status(changes_df))
    held_months_df = status_df.filter(col("status") == HELD)

    pruned_changes_df, pruned_bars_df = (
        prefilter_by_key_hash(df, held_months_df, MONTH_KEY)
        for df in (changes_df, candidates_df)
    )
    held_changes_df = pruned_changes_df.join(
        held_months_df, MONTH_KEY, "left_semi"
    ).join(pruned_bars_df.drop("month"), BAR_KEY)
    lake.held_changes.upsert(materialize(held_changes_df))
    merge_bars(
        lake,
        materialize(prefiltered_anti_join(candidates_df, held_months_df, MONTH_KEY)),
    )

    counts = {RELEASED: 0, HELD: 0} | dict(
        status_df.groupBy("status").count().collect()
    )
    log.info(
        "quality gate: %d symbol-months released, %d held",
        counts[RELEASED],
        counts[HELD],
    )
    pruned_silver_df = prefilter_by_key_hash(
        _with_month(lake.silver.read()), status_df, MONTH_KEY
    )
    bar_counts_df = monthly_metrics(pruned_silver_df).select(*MONTH_KEY, "bars")
    months_df = status_df.join(bar_counts_df, MONTH_KEY, "left").fillna({"bars": 0})
    return QualityGateReport(
        **counts,
        months=months_df.join(
            lake.gold.read().select(*MONTH_KEY, "avg_close"), MONTH_KEY, "left"
        )
    )


def validate_changes(
    existing_df: DataFrame, candidates_df: DataFrame, max_move: float = RETURN_LIMIT
) -> DataFrame:
    """Return the bars that a merge would insert or update, with their `broken_rules` and `is_jump` flag.

    Jumps are measured against the previous close in the post-merge series, whether or not that close is valid.
    """
    closes_df = prefilter_by_key_hash(
        existing_df.select(*BAR_KEY, "close"), candidates_df, ["symbol"]
    )
    outcomes_df = merge_outcomes(
        prefilter_by_key_hash(existing_df, candidates_df, BAR_KEY), candidates_df
    )
    staged_df = outcomes_df.unionByName(
        prefiltered_anti_join(closes_df, candidates_df, BAR_KEY),
        allowMissingColumns=True,
    )
    is_jump = coalesce(
        F.abs(col("close") / lag_bars("close") - 1) > max_move, lit(False)
    )
    changes_df = staged_df.withColumn("is_jump", is_jump).filter(
        "action IN ('insert', 'update')"
    )
    month = month_key(col("date")).alias("month")
    return changes_df.select(
        *BAR_KEY, month, violated_price_rules().alias("broken_rules"), "is_jump"
    )


def _with_month(bars_df: DataFrame) -> DataFrame:
    return bars_df.withColumn("month", month_key(col("date")))


def _compute_gate_status(changes_df: DataFrame) -> DataFrame:
    months_df = changes_df.groupBy(MONTH_KEY).agg(
        count("*").alias("changes"),
        count_if(size("broken_rules") > 0).alias("impossible"),
        count_if("is_jump").alias("jumps"),
    )
    return months_df.withColumn(
        "status", when(expr("impossible + jumps > 0"), HELD).otherwise(RELEASED)
    )

"""The long-only, fully invested minimum-variance portfolio.

The covariance matrix has a row per symbol and is never materialized. The dual problem has one variable per day (the
portfolio's scaled daily returns). Given those, each symbol's optimal holding depends only on its own returns. Newton's
method therefore runs on the dual, and each step is one pass that aggregates the per-symbol contributions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from candlemill.analytics.risk import TRADING_DAYS_PER_YEAR
from candlemill.analytics.vectors import MIN_DAYS, Panel, ReturnVectors

_STALE_DAYS = 5
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 200


class _NewtonIteration(NamedTuple):
    """The dual objective, Newton step, total holdings and portfolio variance at one iterate."""

    objective: float
    step: np.ndarray
    invested: float
    variance: float


def min_variance_portfolio(
    bars: DataFrame, shrinkage: float = 0.9, min_days: int = MIN_DAYS
) -> DataFrame:
    """Return each active symbol with its annualised `volatility`, its `weight`, and the `portfolio_volatility`.

    Off-diagonal covariances are multiplied by `shrinkage`, since there are too few observations to estimate them
    all reliably. Each task holds a days-by-days matrix in memory.
    """
    if not 0 <= shrinkage < 1:
        raise ValueError("the shrinkage must be at least 0 and below 1")
    latest_date = lit(bars.agg(F.max("date")).first()[0]).cast("date")
    active_symbols = (
        bars.filter(datediff(latest_date, "date") <= _STALE_DAYS)
        .select("symbol")
        .distinct()
    )
    vectors = ReturnVectors.of(
        bars.join(active_symbols, "symbol", "left_semi"), min_days
    )
    calendar = vectors.calendar()
    dual_vars, invested, variance = (
        _solve(vectors, calendar, shrinkage) if vectors.symbols else (None, 1.0, 0.0)
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            panel = Panel.of(batch, calendar)
            yield pa.record_batch(
                {
                    "symbol": panel.symbols,
                    "days": panel.present.sum(axis=1).astype(np.int64),
                    "volatility": panel.deviations * np.sqrt(TRADING_DAYS_PER_YEAR),
                    "weight": _compute_risk_exposures(panel, dual_vars, shrinkage)
                    / panel.deviations
                    / invested,
                }
            )

    weights = vectors.rows.mapInArrow(
        compute_weights, "symbol string, days long, volatility double, weight double"
    )
    return weights.withColumn(
        "portfolio_volatility", lit(float(np.sqrt(TRADING_DAYS_PER_YEAR * variance)))
    )


def _compute_risk_exposures(
    panel: Panel, dual_vars: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return each symbol's optimal holding times its standard deviation, or 0 if too correlated with the portfolio."""
    return np.maximum(
        1 / panel.deviations - shrinkage * (panel.unit_vectors @ dual_vars), 0
    ) / (1 - shrinkage)


def _solve(
    vectors: ReturnVectors, calendar: np.ndarray, shrinkage: float
) -> tuple[np.ndarray, float, float]:
    dual_vars = np.zeros(len(calendar))
    step_size = 1.0
    best = _evaluate_dual(vectors, calendar, dual_vars, shrinkage)
    for _ in range(_MAX_ITERATIONS):
        # Stop when the duality gap is small: 1 / (2 * objective) is a lower bound on any portfolio's variance.
        if 2 * best.objective * best.variance <= 1 + _TOLERANCE:
            return dual_vars, best.invested, best.variance
        trial = _evaluate_dual(
            vectors, calendar, dual_vars + step_size * best.step, shrinkage
        )
        if trial.objective <= best.objective:
            dual_vars = dual_vars + step_size * best.step
            best = trial
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError("the portfolio did not converge")


def _evaluate_dual(
    vectors: ReturnVectors,
    calendar: np.ndarray,
    dual_vars: np.ndarray,
    shrinkage: float,
) -> _NewtonIteration:
    def compute_partial_gram(panel: Panel) -> np.ndarray:
        exposures = _compute_risk_exposures(panel, dual_vars, shrinkage)
        active_rows = np.column_stack(
            [panel.unit_vectors, exposures, 1 / panel.deviations]
        )[exposures > 0]
        return active_rows.T @ active_rows

    total = vectors.add_up(calendar, compute_partial_gram)
    gram = total[:-2, :-2]
    portfolio_returns = total[-2, :-2]
    diagonal_variance = total[-2, -2]
    invested = total[-2, -1]
    hessian = np.eye(len(calendar)) + gram * shrinkage / (1 - shrinkage)
    return _NewtonIteration(
        objective=(
            shrinkage * dual_vars @ dual_vars + (1 - shrinkage) * diagonal_variance
        )
        / 2,
        step=np.linalg.solve(hessian, portfolio_returns - dual_vars),
        invested=invested,
        variance=(
            shrinkage * portfolio_returns @ portfolio_returns
            + (1 - shrinkage) * diagonal_variance
        )
        / invested**2,
    )

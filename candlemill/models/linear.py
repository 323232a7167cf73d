"""Fitting a linear model on the cases before a cutoff, and scoring it on the later ones beside a baseline."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_set, lit, size

from candlemill.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A weight for each named feature. It scores rows as a plain expression, so scoring needs no Python."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        return sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class Forecast:
    """The scored cases, the model, and its mean loss on them beside the baseline's (None without cases).

    Unless `is_fitted`, there was nothing to learn from, and the model is a rule of thumb.
    """

    rows: DataFrame = field(repr=False)
    model: LinearModel
    is_fitted: bool
    training_cases: int
    loss: float | None
    baseline_loss: float | None


@dataclass(frozen=True)
class TrainingResult:
    """A model, the number and the mean label of the cases that it learned from, and the `later` cases."""

    model: LinearModel
    is_fitted: bool
    cases: int
    mean_label: float | None
    later: DataFrame

    def evaluate(
        self, rows: DataFrame, measure: str, loss: Column, baseline_loss: Column
    ) -> Forecast:
        """Average and report both losses over the scored `rows`."""
        losses = rows.agg(avg(loss), avg(baseline_loss)).first()
        outcome = "trained" if self.is_fitted else "nothing was fitted"
        log.info(
            "%s on %d cases: %s %s, baseline %s", outcome, self.cases, measure, *losses
        )
        return Forecast(rows, self.model, self.is_fitted, self.cases, *losses)


def train(
    cases: DataFrame,
    cutoff: date,
    features: Sequence[str],
    label: Column,
    estimator: Callable[[int], Estimator],
    rule_of_thumb: LinearModel,
) -> TrainingResult:
    """Fit a model to the cases whose `date` is before the cutoff.

    `estimator` is given the number of different dates among them, on which its penalty may depend.
    Any two cases with different labels are fitted. With none, `rule_of_thumb` stands in, and the report says so.
    """
    stored = materialize(cases)
    earlier = stored.filter(col("date") < cutoff)
    later = stored.filter(col("date") >= cutoff)
    examples = earlier.withColumns(
        {"features": array_to_vector(array(*features)), "label": label.cast("double")}
    )
    count, dates, mean, varies = examples.agg(
        F.count("*"),
        size(collect_set("date")),
        avg("label"),
        F.max("label") > F.min("label"),
    ).first()
    if not varies:
        return TrainingResult(rule_of_thumb, False, count, mean, later)
    fitted = estimator(dates).fit(examples)
    model = LinearModel(
        dict(zip(features, fitted.coefficients.toArray().tolist())), fitted.intercept
    )
    return TrainingResult(model, True, count, mean, later)

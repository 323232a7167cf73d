"""Forecasts from a single model pooled across all symbols.

Features use only earlier bars, are independent of a symbol's price level, and are clipped so that bad ticks
cannot dominate the fit.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofmonth,
    exp,
    expr,
    least,
    lit,
    ln,
    when,
)

from candlemill.analytics.periods import lag_months
from candlemill.analytics.series import bar_number, preceding, lag_bars, relative_range
from candlemill.functions.periods import month_key, month_number, month_start
from candlemill.functions.rounding import exact_sum, rounded_quotient
from candlemill.functions.statistics import clip
from candlemill.models.linear import Forecast, LinearModel, train
from candlemill.schemas import BAR_KEY

HISTORY_BARS = 20

_MAX_MOVE = 0.1
_MIN_RANGE, _MAX_RANGE = 1e-3, 2.0
_MAX_FINITE_LOG = 700.0
_MAX_LOG_ODDS = 5.0
_MAX_LOG_GROWTH = 3.0

# Expected change in the log odds of a higher close per standard deviation of a feature.
_PLAUSIBLE_LOG_ODDS = 0.1


def next_day_direction(bars: DataFrame, cutoff: date) -> Forecast:
    """Predict the probability that a close exceeds the previous one, using logistic regression and log loss.

    Symbols are correlated, so many samples from one day carry little more information than a single sample.
    Regularization is therefore scaled by the number of training days rather than the number of samples.
    """
    close = col("close")
    daily_return = col("move")
    went_up = col("went_up")
    returns = bars.withColumns(
        {
            "move": clip(close / lag_bars(close) - 1, -_MAX_MOVE, _MAX_MOVE),
            "went_up": close > lag_bars(close),
        }
    )
    features = {
        "last_move": lag_bars(daily_return),
        "move_before": lag_bars(daily_return, 2),
        "week_move": avg(daily_return).over(preceding(5)),
        "month_move": avg(daily_return).over(preceding(HISTORY_BARS)),
        "share_unchanged": avg((daily_return == 0).cast("double")).over(preceding(3)),
    }
    training = train(
        _build_daily_samples(returns, features, ["went_up"]),
        cutoff,
        list(features),
        label=went_up,
        estimator=lambda num_days: LogisticRegression(
            regParam=1 / (_PLAUSIBLE_LOG_ODDS**2 * num_days)
        ),
        rule_of_thumb=LinearModel(
            {"last_move": -0.5, "month_move": 0.5, "share_unchanged": -2.0}
        ),
    )

    def log_loss(p_up: Column) -> Column:
        return -ln(when(went_up, p_up).otherwise(1 - p_up))

    log_odds = clip(training.model.score(), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    predictions = training.later.select(
        *BAR_KEY, went_up, (1 / (1 + exp(-log_odds))).alias("p_up")
    )
    base_rate = training.mean_label if training.cases else 0.5
    return training.evaluate(
        predictions, "log loss", log_loss(col("p_up")), log_loss(lit(base_rate))
    )


def next_day_range(bars: DataFrame, cutoff: date) -> Forecast:
    """Predict a bar's range as a fraction of its close, with the previous day's value as the baseline.

    The loss is absolute error. Fitting in log space targets the median of this skewed variable, which
    minimizes that loss.
    """
    log_range = col("size")
    ranges = bars.withColumn("actual", relative_range()).withColumns(
        {
            "baseline": lag_bars("actual"),
            "size": ln(clip(F.abs("actual"), _MIN_RANGE, _MAX_RANGE)),
        }
    )
    features = {
        "last_size": lag_bars(log_range),
        "week_size": avg(log_range).over(preceding(5)),
        "month_size": avg(log_range).over(preceding(HISTORY_BARS)),
    }
    training = train(
        _build_daily_samples(ranges, features, ["actual", "baseline", "size"]),
        cutoff,
        list(features),
        label=log_range,
        estimator=lambda _: LinearRegression(regParam=1e-4, solver="normal"),
        rule_of_thumb=LinearModel({"week_size": 0.4, "month_size": 0.6}),
    )
    predicted = exp(least(training.model.score(), lit(_MAX_FINITE_LOG)))
    predictions = training.later.select(
        *BAR_KEY, "actual", "baseline", predicted.alias("predicted")
    )
    errors = [F.abs(col(name) - col("actual")) for name in ("predicted", "baseline")]
    return training.evaluate(predictions, "absolute error", *errors)


def next_month_volume(bars: DataFrame, cutoff: date) -> Forecast:
    """Predict a month's mean volume, with the previous month as the baseline. The loss is the absolute log ratio.

    The model learns how strongly volume reverts toward three geometric means, which dampen spikes:
    the previous month's, that of its last ten days, and that of the preceding six months.
    """

    def log_growth_to(log_volume: Column) -> Column:
        return clip(log_volume - ln("baseline"), -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)

    six_month_window = (
        Window.partitionBy("symbol").orderBy("month_number").rangeBetween(-6, -1)
    )
    features = {
        "to_typical": log_growth_to(lag_months("typical", 1)),
        "to_closing": log_growth_to(lag_months("closing", 1)),
        "to_half_year": log_growth_to(avg("typical").over(six_month_window)),
    }
    training = train(
        _aggregate_monthly_volumes(bars)
        .withColumns(features)
        .filter(col("baseline").isNotNull()),
        cutoff.replace(day=1),
        list(features),
        label=log_growth_to(ln("actual")),
        estimator=lambda _: LinearRegression(regParam=1e-2, solver="normal"),
        rule_of_thumb=LinearModel({"to_typical": 0.3}, 0.02),
    )
    growth_factor = exp(clip(training.model.score(), -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH))
    month = month_key(col("date")).alias("month")
    predicted = (col("baseline") * growth_factor).alias("predicted")
    predictions = training.later.select(
        "symbol", month, "actual", "baseline", predicted
    )
    errors = [
        F.abs(ln(col(name) / col("actual"))) for name in ("predicted", "baseline")
    ]
    return training.evaluate(predictions, "absolute log ratio", *errors)


def _build_daily_samples(
    bars: DataFrame, features: Mapping[str, Column], extra_columns: list[str]
) -> DataFrame:
    samples = bars.withColumns({**features, "number": bar_number()}).filter(
        col("number") > HISTORY_BARS
    )
    return samples.select(*BAR_KEY, *extra_columns, *features)


def _aggregate_monthly_volumes(bars: DataFrame) -> DataFrame:
    """Compute mean volume, its one-month lag, and full- and late-month mean log volume per symbol and month start."""
    log_volume = ln("volume")
    return (
        bars.repartition("symbol")
        .groupBy("symbol", month_start(col("date")).alias("start"))
        .agg(
            expr(rounded_quotient(exact_sum("volume"), "count(*)")).alias("actual"),
            avg(log_volume).alias("typical"),
            coalesce(
                avg(when(dayofmonth("date") > 20, log_volume)), avg(log_volume)
            ).alias("closing"),
        )
        .withColumnRenamed("start", "date")
        .withColumn("month_number", month_number(col("date")))
        .withColumn("baseline", lag_months("actual", 1))
    )

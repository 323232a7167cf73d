"""Per-symbol GARCH(1,1) with variance targeting: the long-run variance is fixed at the mean squared return."""

import numpy as np
from pyspark.sql import DataFrame

from candlemill.analytics.series import (
    Series,
    compute_filtered_returns,
    apply_per_symbol,
)

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.02
_ZOOM, _ZOOM_LEVELS = 4, 3


def garch_volatility(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit `alpha` and `beta` by maximum likelihood and forecast volatility one day ahead."""

    def fit_symbol(series: Series) -> Series | None:
        returns = series["daily_return"]
        if len(returns) < min_returns or not returns.any():
            return None
        return {name: np.array([value]) for name, value in fit(returns).items()}

    schema = "alpha double, beta double, log_likelihood double, next_volatility double"
    return apply_per_symbol(compute_filtered_returns(bars), fit_symbol, schema)


def fit(returns: np.ndarray) -> dict[str, float]:
    """Fit the model with a coarse-to-fine grid search, since the likelihood can have multiple local maxima."""
    long_run_variance = np.mean(returns**2)
    scaled_sq_returns = returns**2 / long_run_variance
    grid = np.arange(0, MAX_PERSISTENCE, _GRID_STEP)
    alpha, beta = _grid_search(scaled_sq_returns.astype(np.float32), grid, grid)
    for level in range(1, _ZOOM_LEVELS + 1):
        offsets = np.arange(-_ZOOM, _ZOOM + 1) * _GRID_STEP / _ZOOM**level
        alpha, beta = _grid_search(scaled_sq_returns, alpha + offsets, beta + offsets)
    variances = 1 + alpha * _decayed_shock_sums(scaled_sq_returns, np.array([beta]))[0]
    log_likelihood = (
        _log_likelihood(scaled_sq_returns, variances[:-1])
        - len(returns) * np.log(long_run_variance) / 2
    )
    next_volatility = np.sqrt(long_run_variance * variances[-1])
    return {
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": log_likelihood,
        "next_volatility": next_volatility,
    }


def _grid_search(
    scaled_sq_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float]:
    alphas = alphas[alphas >= 0]
    betas = betas[(betas >= 0) & (betas <= MAX_PERSISTENCE)]
    alpha_indices, beta_indices = np.nonzero(
        np.add.outer(alphas, betas) <= MAX_PERSISTENCE
    )
    variances = _decayed_shock_sums(
        scaled_sq_returns, betas.astype(scaled_sq_returns.dtype)
    )[beta_indices, :-1]
    variances *= alphas[alpha_indices, None].astype(scaled_sq_returns.dtype)
    variances += 1
    best_index = np.argmax(_log_likelihood(scaled_sq_returns, variances))
    return float(alphas[alpha_indices[best_index]]), float(
        betas[beta_indices[best_index]]
    )


def _decayed_shock_sums(scaled_sq_returns: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute the exponentially decayed sum of past `scaled_sq_returns - 1` for each beta and day.

    The scaled variance is 1 plus alpha times this sum. The recurrence runs as a prefix scan whose stride
    doubles at each step, so it takes only a few array operations.
    """
    sums = np.tile(np.insert(scaled_sq_returns - 1, 0, 0), (len(betas), 1))
    decay, stride = betas[:, None], 1
    while stride < len(scaled_sq_returns):
        sums[:, stride:] += decay * sums[:, :-stride]
        decay, stride = decay * decay, 2 * stride
    return sums


def _log_likelihood(scaled_sq_returns: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return -(np.log(variances) + scaled_sq_returns / variances).sum(axis=-1) / 2

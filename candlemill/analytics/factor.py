"""The market factor: the first principal component of all symbols' returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlemill.analytics.vectors import MIN_DAYS, Panel, ReturnVectors

# Maximum number of elements in the basis sent to and from tasks, unless _MIN_WIDTH columns per day require more.
_BASIS_SIZE = 1_000_000
_MIN_WIDTH = 8
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 500


def market_factor(
    bars: DataFrame, min_days: int = MIN_DAYS, basis_size: int = _BASIS_SIZE
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of returns, and the explained variance ratio.

    With the unit return vectors as the rows of X, the loadings are the leading eigenvector of X X^T, which
    has a row per symbol. X^T X has the same eigenvalue but only a row per day, so it is solved instead,
    and each task projects its symbols onto the resulting eigenvector to get their loadings.
    """
    vectors = ReturnVectors.of(bars, min_days)
    if not vectors.symbols:
        return vectors.rows.select(
            "symbol", lit(0.0).alias("loading"), lit(0.0).alias("explained_share")
        )
    calendar = vectors.calendar()
    eigenvalue, factor = _leading_eigenpair(vectors, calendar, basis_size)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = (
                Panel.of(batch, calendar).unit_vectors @ factor / np.sqrt(eigenvalue)
            )
            yield pa.record_batch({"symbol": batch["symbol"], "loading": loadings})

    loadings = vectors.rows.mapInArrow(
        compute_loadings, "symbol string, loading double"
    )
    return loadings.withColumn("explained_share", lit(eigenvalue / vectors.symbols))


def _leading_eigenpair(
    vectors: ReturnVectors, calendar: np.ndarray, basis_size: int
) -> tuple[float, np.ndarray]:
    """Find the leading eigenpair of X^T X by subspace iteration.

    For up to 1,000 days, the default basis spans the full space and a single iteration is exact.
    """
    num_days = len(calendar)
    subspace = np.random.default_rng(0).standard_normal(
        (num_days, min(num_days, max(_MIN_WIDTH, basis_size // num_days)))
    )
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(subspace).Q
        subspace, column_sums = _multiply_gram_matrix(vectors, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        eigenvalue = float(eigenvalues[-1])
        factor = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(subspace @ eigenvectors[:, -1] - eigenvalue * factor)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, factor if column_sums @ factor >= 0 else -factor
    raise ArithmeticError("no single factor dominates the returns")


def _multiply_gram_matrix(
    vectors: ReturnVectors, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return X^T X times `basis` and the column sums of X, both aggregated across all tasks."""

    def compute_partial_product(panel: Panel) -> np.ndarray:
        unit_vectors = panel.unit_vectors
        return unit_vectors.T @ np.column_stack(
            [unit_vectors @ basis, np.ones(len(unit_vectors))]
        )

    total = vectors.add_up(calendar, compute_partial_product)
    return total[:, :-1], total[:, -1]

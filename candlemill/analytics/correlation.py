"""Exact pairwise correlations between symbols, using only the dates on which both have a return."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, row_number

from candlemill.analytics.vectors import (
    MIN_DAYS,
    Panel,
    ReturnVectors,
    materialize_comparisons,
)
from candlemill.operators.components import connected_components

# Compare correlations at nine decimal places so that floating-point noise doesn't affect results.
_CORRELATION_SCALE = 1e9

# Below this fraction of the sum of squares, a one-pass variance suffers from catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-4


def closest_peers(
    bars: DataFrame,
    count: int = 5,
    min_days: int = MIN_DAYS,
    block_symbols: int | None = None,
) -> DataFrame:
    """Return each symbol's top `count` peers by return correlation, breaking ties by ascending peer name."""

    def find_candidates(left: Panel, right: Panel) -> pa.RecordBatch:
        correlation, shared_days = correlations(left, right, min_days)
        batches = [_select_top_peers(left, right, correlation, shared_days, count)]
        if left is not right:
            batches.append(
                _select_top_peers(right, left, correlation.T, shared_days.T, count)
            )
        return pa.concat_batches(batches)

    schema = (
        "symbol string, peer string, correlation double, shared_days long, score double"
    )
    candidates = ReturnVectors.of(bars, min_days, block_symbols).compare_all(
        find_candidates, schema
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("score"), "peer")
    ranked = candidates.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= count
    )
    return materialize_comparisons(
        ranked.select("symbol", "position", "peer", "correlation", "shared_days")
    )


def clusters(
    bars: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_DAYS,
    block_symbols: int | None = None,
) -> DataFrame:
    """Cluster all symbols into connected components, with an edge wherever correlation is at least `threshold`.

    Each cluster is labelled by its minimum symbol. A dense cluster has a quadratic number of edges, so edges are
    never shuffled. Each task emits only a symbol's degree and the representative (`leader`) of its local component.
    """

    def find_local_components(left: Panel, right: Panel) -> pa.RecordBatch:
        adjacency = _quantize_correlation(
            correlations(left, right, min_days)[0]
        ) >= round(threshold * _CORRELATION_SCALE)
        src, dst = np.nonzero(adjacency)
        symbols = left.symbols
        degrees = adjacency.sum(axis=1)
        if left is not right:
            symbols, dst = pa.concat_arrays([symbols, right.symbols]), dst + len(
                symbols
            )
            degrees = np.append(degrees, adjacency.sum(axis=0))
        sort_order = pc.sort_indices(symbols).to_numpy()
        ranks = np.argsort(sort_order)
        roots = sort_order[
            _label_connected_components(len(symbols), ranks[src], ranks[dst])[ranks]
        ]
        batch = pa.record_batch(
            {"symbol": symbols, "leader": symbols.take(roots), "links": degrees}
        )
        return batch.filter(pa.array(degrees > 0))

    vectors = ReturnVectors.of(bars, min_days, block_symbols)
    local_components = materialize_comparisons(
        vectors.compare_all(
            find_local_components, "symbol string, leader string, links long"
        )
    )
    components = connected_components(local_components.select("symbol", "leader")).toDF(
        "symbol", "cluster", "cluster_size"
    )
    degrees = local_components.groupBy("symbol").agg(F.sum("links").alias("links"))
    all_symbols = (
        bars.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .join(degrees, "symbol", "left")
    )
    return all_symbols.withColumn("cluster", coalesce("cluster", "symbol")).fillna(
        {"cluster_size": 1, "links": 0}
    )


def correlations(
    left: Panel, right: Panel, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation of each pair over its shared days, and the number of shared days.

    The correlation is NaN for self-pairs, with fewer than `min_days` shared days, or if either side is constant on them.
    """
    shared_days = left.present @ right.present.T
    sum_x = left.returns @ right.present.T
    sum_y = left.present @ right.returns.T
    sum_sq_x = left.returns**2 @ right.present.T
    sum_sq_y = left.present @ (right.returns**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (
            left.returns @ right.returns.T - sum_x * sum_y / shared_days
        ) / np.sqrt(sq_dev_x * sq_dev_y)
    eligible = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    if left is right:
        np.fill_diagonal(eligible, False)
    correlation[~eligible] = np.nan
    ill_conditioned = eligible & (
        (sq_dev_x < _ILL_CONDITIONED_THRESHOLD * sum_sq_x)
        | (sq_dev_y < _ILL_CONDITIONED_THRESHOLD * sum_sq_y)
    )
    for row, column in zip(*np.nonzero(ill_conditioned)):
        shared_mask = left.present[row] * right.present[column] > 0
        x = left.returns[row, shared_mask]
        y = right.returns[column, shared_mask]
        correlation[row, column] = (
            np.corrcoef(x - x[0], y - y[0])[0, 1]
            if np.ptp(x) > 0 and np.ptp(y) > 0
            else np.nan
        )
    return np.clip(correlation, -1, 1), shared_days


def _quantize_correlation(correlation: np.ndarray) -> np.ndarray:
    return np.rint(correlation * _CORRELATION_SCALE)


def _select_top_peers(
    panel: Panel,
    peers: Panel,
    correlation: np.ndarray,
    shared_days: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    num_peers = len(peers.symbols)
    top_k = min(count, num_peers)
    # Peers are sorted by name, so the column index breaks ties. NaN sorts last.
    sort_keys = np.arange(num_peers) - _quantize_correlation(correlation) * num_peers
    columns = np.argpartition(sort_keys, top_k - 1, axis=1)[:, :top_k].ravel()
    rows = np.repeat(np.arange(len(panel.symbols)), top_k)
    is_valid = ~np.isnan(correlation[rows, columns])
    top_indices = rows[is_valid], columns[is_valid]
    return pa.record_batch(
        {
            "symbol": panel.symbols.take(top_indices[0]),
            "peer": peers.symbols.take(top_indices[1]),
            "correlation": correlation[top_indices],
            "shared_days": shared_days[top_indices].astype(np.int64),
            "score": _quantize_correlation(correlation[top_indices]),
        }
    )


def _label_connected_components(
    num_nodes: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum 0-based node ID in its component. `first` and `second` are edge endpoints."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[first] != parent[second]).any():
        roots = parent[first[unmerged]], parent[second[unmerged]]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent

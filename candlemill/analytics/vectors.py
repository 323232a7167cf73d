"""Return vectors and blockwise pairwise comparison that avoids materializing a row per pair.

Symbols are hash-partitioned into blocks. A task compares a pair of blocks (a tile) by matrix multiplication
and emits only the results, such as each symbol's top peers. Blocks are bounded in size and spilled to a
task-local temporary file. Only two panels are loaded at a time, so task memory is independent of the symbol count.
"""

import math
import tempfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from candlemill.analytics.series import compute_filtered_returns
from candlemill.session import changed_settings, get_target_parallelism
from candlemill.sources.scratch import materialize

MIN_DAYS = 60

# A block holds about 50 MB of returns and is compared in panels whose matrix products fit in the CPU cache.
_BLOCK_RETURNS = 4_000_000
_MIN_BLOCK_SIZE = 256
_PANEL_SYMBOLS = 512

# Arrow batch size for streaming blocks to a task. Tiles up to this size are not spilled to disk.
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class ReturnVectors:
    """Materialized `(symbol, days, returns)` rows, with the symbol count and the number of symbols per block."""

    rows: DataFrame
    symbols: int
    block_symbols: int

    @classmethod
    def of(
        cls, bars: DataFrame, min_days: int = MIN_DAYS, block_symbols: int | None = None
    ) -> "ReturnVectors":
        """Build vectors for symbols with at least `min_days` filtered returns and nonzero variance."""
        returns = col("returns")
        observations = collect_list(
            struct(unix_date("date").alias("day"), "daily_return")
        )
        vectors = materialize(
            compute_filtered_returns(bars)
            .groupBy("symbol")
            .agg(observations.alias("points"))
            .select(
                "symbol",
                col("points.day").alias("days"),
                col("points.daily_return").alias("returns"),
            )
            .filter(
                (size(returns) >= min_days) & (array_max(returns) > array_min(returns))
            )
        )
        num_symbols, max_days = vectors.agg(count("*"), F.max(size("days"))).first()
        if block_symbols is None:
            size_for_parallelism = math.ceil(
                num_symbols / math.sqrt(4 * get_target_parallelism(bars.sparkSession))
            )
            block_symbols = max(
                _MIN_BLOCK_SIZE,
                min(size_for_parallelism, _BLOCK_RETURNS // (max_days or 1)),
            )
        return cls(vectors, num_symbols, block_symbols)

    def calendar(self) -> np.ndarray:
        """Return the sorted distinct days on which any symbol has a return."""
        return np.sort(
            [day for (day,) in self.rows.select(explode("days")).distinct().collect()]
        )

    def add_up(
        self, calendar: np.ndarray, panel_fn: Callable[["Panel"], np.ndarray]
    ) -> np.ndarray:
        """Sum the `panel_fn` matrices over all panels, reducing by row. Their shape must depend only on the calendar."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(panel_fn(Panel.of(batch, calendar)) for batch in batches)
            if np.ndim(total):
                yield pa.record_batch(
                    {"row": np.arange(len(total)), "part": pa.array(list(total))}
                )

        partial_sums = self.rows.mapInArrow(
            sum_partition, "row long, part array<double>"
        )
        sums_by_row = dict(
            partial_sums.groupBy("row")
            .agg(Summarizer.sum(array_to_vector(col("part"))))
            .collect()
        )
        return np.array(
            [sums_by_row[row_idx].toArray() for row_idx in range(len(sums_by_row))]
        )

    def compare_all(self, compare_fn: "Comparison", schema: str) -> DataFrame:
        """Apply `compare_fn` blockwise across all pairs of symbols."""
        num_blocks = max(1, math.ceil(self.symbols / self.block_symbols))
        return compare_in_blocks(self.rows, [], lit(num_blocks), compare_fn, schema)


@dataclass(frozen=True)
class Panel:
    """A batch of return vectors aligned to a shared calendar. `returns` is 0 wherever the `present` mask is 0."""

    rows: pa.RecordBatch
    returns: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, calendar: np.ndarray) -> "Panel":
        days = batch["days"]
        indices = pc.list_parent_indices(days).to_numpy(), np.searchsorted(
            calendar, days.flatten().to_numpy()
        )
        returns, present = np.zeros((2, batch.num_rows, len(calendar)))
        returns[indices], present[indices] = batch["returns"].flatten().to_numpy(), 1
        return cls(batch, returns, present)

    @property
    def symbols(self) -> pa.Array:
        return self.rows["symbol"]

    @cached_property
    def unit_vectors(self) -> np.ndarray:
        """Each symbol's returns, mean-centered and L2-normalized so that dot products are cosine similarities."""
        return self._centered / np.linalg.norm(self._centered, axis=1, keepdims=True)

    @cached_property
    def deviations(self) -> np.ndarray:
        """Each symbol's sample standard deviation."""
        return np.linalg.norm(self._centered, axis=1) / np.sqrt(
            self.present.sum(axis=1) - 1
        )

    @property
    def _centered(self) -> np.ndarray:
        means = self.returns.sum(axis=1, keepdims=True) / self.present.sum(
            axis=1, keepdims=True
        )
        return self.returns - means * self.present


Comparison = Callable[[Panel, Panel], pa.RecordBatch]


def collect_calendar(batch: pa.RecordBatch) -> np.ndarray:
    """Return the sorted distinct days on which any vector in the batch has a return."""
    return np.sort(pc.unique(batch["days"].flatten()).to_numpy())


def compare_in_blocks(
    vectors: DataFrame,
    group_cols: Sequence[str],
    blocks: Column,
    compare_fn: Comparison,
    schema: str,
) -> DataFrame:
    """Split each group into `blocks` blocks and apply `compare_fn` so each of its symbol pairs is compared exactly once.

    Panels are sorted by symbol. For pairs within a panel, the same panel is passed as both arguments.
    Evaluate the result, or any DataFrame derived from it, with `materialize_comparisons`.
    """

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.SpooledTemporaryFile(_BATCH_BYTES) as spill_file:
            low_indices, high_indices, calendar = _write_panels(
                _iter_panel_batches(batches), spill_file
            )
            reader = pa.ipc.open_file(spill_file)
            is_same_block = low_indices == high_indices
            for left_idx in low_indices:
                left = Panel.of(reader.get_batch(left_idx), calendar)
                if is_same_block:
                    yield compare_fn(left, left)
                for right_idx in (
                    high_indices[left_idx + 1 :] if is_same_block else high_indices
                ):
                    yield compare_fn(
                        left, Panel.of(reader.get_batch(right_idx), calendar)
                    )

    tile_key = [*group_cols, "low", "high"]
    return (
        vectors.withColumn("block", pmod(xxhash64("symbol"), blocks))
        .withColumn("partner", explode(sequence(lit(0), blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .repartition(4 * get_target_parallelism(vectors.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, schema)
    )


def materialize_comparisons(df: DataFrame) -> DataFrame:
    """Materialize rows derived from `compare_in_blocks` with small Arrow batches. Spark's default loads whole blocks."""
    with changed_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)},
    ):
        return materialize(df)


def _iter_panel_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lazily rebatch a tile into panels that each contain rows from a single block."""
    buffers = {}
    for batch in batches:
        for block_id in pc.unique(batch["block"]).to_pylist():
            rows = batch.filter(pc.equal(batch["block"], block_id))
            if block_id in buffers:
                rows = pa.concat_batches([buffers[block_id], rows])
            while rows.num_rows > _PANEL_SYMBOLS:
                yield rows.slice(0, _PANEL_SYMBOLS)
                rows = rows.slice(_PANEL_SYMBOLS)
            buffers[block_id] = rows
    yield from buffers.values()


def _write_panels(
    panels: Iterator[pa.RecordBatch], file: IO[bytes]
) -> tuple[list[int], list[int], np.ndarray]:
    """Write each panel sorted by symbol. Return the panel indices of the low and high blocks, and their calendar."""
    first_batch = next(panels)
    indices_by_side = {"low": [], "high": []}
    calendar = collect_calendar(first_batch)
    with pa.ipc.new_file(file, first_batch.schema) as writer:
        for panel_idx, batch in enumerate(chain([first_batch], panels)):
            writer.write_batch(batch.sort_by("symbol"))
            calendar = np.union1d(calendar, collect_calendar(batch))
            for side, indices in indices_by_side.items():
                if batch["block"][0] == batch[side][0]:
                    indices.append(panel_idx)
    return indices_by_side["low"], indices_by_side["high"], calendar

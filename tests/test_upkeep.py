"""Tests for exports, the quality gate and symbol retirement, with a focus on reruns after interruption."""

import pyarrow.parquet as pq
import pytest
from candlemill.jobs.export import export_layers, export_rows
from candlemill.jobs.gate import merge_with_quality_gate
from candlemill.jobs.retire import retire_symbols
from candlemill.schemas import BRONZE, MESSAGES, SILVER, WATCHLIST
from tests.building import landed, stop


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="no earlier export"):
        export_rows(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]

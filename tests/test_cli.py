"""In-process tests for the command-line interface."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill import cli
from tests.building import timestamp_at, read_topic_values


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def drop_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("drop")


def test_queries_are_listed_with_descriptions(run):
    assert any(
        line.startswith("gold_job") and "monthly" in line
        for line in run("queries").splitlines()
    )


def test_missing_input_exits_with_error_message(run, lake):
    with pytest.raises(SystemExit, match="no CSV input at"):
        run("publish-csv", "--lake", lake.root, "--csv", lake.path("absent.csv"))


def test_drop_folder_files_are_published_once_oldest_first(run, lake, drop_folder):
    for minute, name in enumerate(["c.csv", "a.csv", "notes.txt", "b.csv"]):
        (drop_folder / name).write_text(
            f"symbol,open,high,low,close,volume\nAAA,1,1,1,1,{minute}"
        )
        os.utime(drop_folder / name, (timestamp_at(minutes=minute).timestamp(),) * 2)
    for _ in range(2):
        run("publish-files", "--lake", lake.root, "--files", str(drop_folder))
        assert [price["volume"] for price in read_topic_values(lake.prices)] == [
            0,
            1,
            3,
        ]


def test_topic_names_are_configurable(run, lake, drop_folder):
    (drop_folder / "bars.csv").write_text(
        "symbol,open,high,low,close,volume\nAAA,1,1,1,1,1\n,1,1,1,1,1"
    )
    common_args = (
        "--lake",
        lake.root,
        "--topic",
        "bars",
        "--dead-letter-topic",
        "rejects",
    )
    assert "sent=1, failed=1, topic='bars'" in run(
        "publish-csv", *common_args, "--csv", str(drop_folder)
    )
    assert sorted(os.listdir(lake.path("topics"))) == ["bars", "rejects"]
    assert int(run("land", *common_args)) == 1

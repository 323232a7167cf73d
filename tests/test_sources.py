"""Tests for stored tables, CSV files, topics and the reporting table, with a focus on write failures."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from candlemill.schemas import GOLD, INT, TEXT, TopicNames, columns
from candlemill.session import changed_settings
from candlemill.sources import snapshots
from candlemill.sources.batches import BatchFolder
from candlemill.sources.csv import FILE_ORDER, read_csv, write_csv
from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import stream_parquet
from candlemill.sources.kafka import KafkaTopics, from_kafka_records, to_kafka_records
from candlemill.sources.scratch import materialize, get_shared_root
from candlemill.sources.snapshots import MonthlyTable, Table
from candlemill.sources.topics import FolderTopics
from candlemill.streaming.consumer import Consumer
from tests.building import START, WRITE_FAILURES, add_parquet_file, make_dataframe
from tests.comparing import assert_same_rows

ROW_SCHEMA = columns(key=TEXT, period=TEXT, value=INT)
OUTGOING_MESSAGE_SCHEMA = (
    "topic string, msg_key binary, msg_value binary, msg_headers map<string,string>, msg_partition int, "
    "kafka_timestamp timestamp, msg_order long"
)


def with_failing_column(df, column: str):
    """Replace a column with an expression that raises an error when a task evaluates it."""
    return df.repartition(2).withColumn(
        column, raise_error("stopped").cast(df.schema[column].dataType)
    )


def make_metrics_row(symbol: str, volume: int = 1) -> tuple:
    return symbol, "2024-01", 1.01, 2.0, 0.5, volume, -0.25, 1.5


def test_table_replace_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    assert table.read().isEmpty()
    assert (
        table.replace(make_dataframe(spark, ROW_SCHEMA, [("a", "x", 1), ("b", "x", 2)]))
        == 2
    )
    first_snapshot = table.read()
    with pytest.raises(WRITE_FAILURES):
        table.replace(with_failing_column(first_snapshot, "value"))
    assert table.read().count() == 2
    assert table.snapshots.expired() == []

    assert table.replace(first_snapshot.filter("key = 'b'")) == 1
    assert_same_rows(table.read(), [("b", "x", 2)])
    assert first_snapshot.count() == 2
    assert Path(table.snapshots.expired()[0]).name == "v000000001"


def test_upsert_reads_only_affected_partitions_and_writes_only_changed_rows(
    spark, tmp_path
):
    table = MonthlyTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], "month", col("period")
    )
    table.replace(
        make_dataframe(
            spark,
            ROW_SCHEMA,
            [("a", "2024-01", 1), ("b", "2024-02", 2), ("c", "2024-02", 3)],
        )
    )
    partition_paths = table.snapshots.paths()
    change = table.upsert(
        make_dataframe(
            spark,
            ROW_SCHEMA,
            [("b", "2024-02", 20), ("c", "2024-02", 3), ("d", "2024-03", 4)],
        )
    )

    assert_same_rows(
        table.read().select("key", "value"), [("a", 1), ("b", 20), ("c", 3), ("d", 4)]
    )
    assert {Path(file).parent.name for file in change.before.inputFiles()} == {
        "month=2024-02"
    }
    *base_paths, patch_path = table.snapshots.paths()
    assert base_paths == partition_paths and sorted(
        pq.read_table(patch_path)["key"].to_pylist()
    ) == ["b", "d"]
    assert table.snapshots.expired() == []
    assert (
        table.upsert(make_dataframe(spark, ROW_SCHEMA, [])).after.isEmpty()
        and table.read().count() == 4
    )
    assert table.replace(make_dataframe(spark, ROW_SCHEMA, [])) == 0
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    "size, folders", [(1, 1), (50_000, 2)], ids=["small table", "large table"]
)
def test_patches_are_compacted_and_latest_value_is_kept(
    spark, tmp_path, monkeypatch, size, folders
):
    monkeypatch.setattr(snapshots, "MAX_PATCHES", 2)
    table = Table(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.replace(
        spark.range(size).selectExpr(
            "string(id) AS key", "'x' AS period", "0 AS value"
        ),
        origin=["here"],
    )
    for value in (7, 9, 8):
        table.upsert(make_dataframe(spark, ROW_SCHEMA, [("0", "x", value)]))
        assert table.read().agg(count("*"), F.sum("value")).first() == (size, value)
    assert len(table.snapshots.paths()) == folders
    table.compact()
    assert spark.read.parquet(*table.snapshots.paths()).agg(
        count("*"), F.sum("value")
    ).first() == (size, 8)
    assert table.origin() == ["here"]


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).names() == []
    names = ["a b", "a,b", "a%20b", "line\nbreak", "month=2024-01"]
    for name in names:
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).names() == sorted(names)


def test_table_reads_manifest_listing_only_partitions(spark, tmp_path):
    add_parquet_file(tmp_path / "v000000001", ROW_SCHEMA, [("a", "x", 1)])
    (tmp_path / "v000000001/_manifest.json").write_text('{"all": "v000000001"}')
    assert_same_rows(Table(spark, str(tmp_path), ROW_SCHEMA).read(), [("a", "x", 1)])


def test_upsert_ignores_stale_updates(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.replace(
        make_dataframe(
            spark,
            ROW_SCHEMA,
            [("a", "stored", 5), ("b", "stored", 5), ("c", "stored", 5)],
        )
    )
    change = table.upsert(
        make_dataframe(
            spark, ROW_SCHEMA, [("a", "new", 4), ("b", "new", 5), ("c", "new", 6)]
        ),
        newest=["value"],
    )
    assert [row.period for row in change.before.collect()] == ["stored"] * 3
    assert_same_rows(
        change.after, [("a", "stored", 5), ("b", "new", 5), ("c", "new", 6)]
    )


def test_partition_files_are_sorted_with_disjoint_key_ranges(
    spark, tmp_path, tiny_slices
):
    def make_batch(indices: range):
        return make_dataframe(
            spark,
            ROW_SCHEMA,
            [(f"{i * 7 % 400:03}", f"2024-0{i % 2 + 1}", 0) for i in indices],
        )

    table = MonthlyTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], "month", col("period")
    )
    for write, indices in (
        (table.replace, range(300)),
        (table.upsert, range(200, 400)),
    ):
        write(make_batch(indices))
        table.compact()
        files = sorted(Path(table.snapshots.paths()[0]).glob("*.parquet"))
        keys = [key for file in files for key in pq.read_table(file)["key"].to_pylist()]
        assert (
            len(files) > 1
            and keys == sorted(set(keys))
            and len(keys) == indices.stop // 2
        )


def test_stream_reads_backfilled_file_with_old_modification_time(spark, tmp_path):
    consumer = Consumer(str(tmp_path / "consumer"))
    folder = tmp_path / "files"
    add_parquet_file(folder / "new", ROW_SCHEMA, [("a", "x", 1)])
    consumer.append(stream_parquet(spark, str(folder), ROW_SCHEMA), "seen")
    (backfill_file,) = Path(
        add_parquet_file(folder / "old", ROW_SCHEMA, [("b", "x", 2)])
    ).iterdir()
    os.utime(backfill_file, (START.timestamp(), START.timestamp()))
    assert (
        consumer.append(stream_parquet(spark, str(folder), ROW_SCHEMA), "seen").count()
        == 2
    )


def test_failed_validation_leaves_table_unchanged(spark, tmp_path):
    def fail_validation(staged_df):
        raise ValueError(staged_df.count())

    table = MonthlyTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], "month", col("period")
    )
    with pytest.raises(ValueError, match="1"):
        table.replace(
            make_dataframe(spark, ROW_SCHEMA, [("a", "2024-01", 1)]), fail_validation
        )
    assert table.read().isEmpty()


def test_labelled_append_is_idempotent(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path / "batches"), ROW_SCHEMA)
    df = make_dataframe(spark, ROW_SCHEMA, [("a", "x", 1)])
    with pytest.raises(WRITE_FAILURES):
        folder.append(with_failing_column(df, "value"), "run-1")
    assert folder.read().isEmpty()
    assert [
        folder.append(df, label) for label in ("run-1", "run-1", "run-11", None)
    ] == [1, 0, 1, 1]
    assert folder.read().count() == 3


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " a ",
        " ",
        None,
        "a,b",
        'q"q',
        "\\",
        "#x",
        "two\nlines",
        "two\r\nlines",
        "NA",
        "null",
        "007",
        "\uff21",
    ]
    values += ["a\rb", "\t", "\0x", '"', "\ufeffx"]
    rows = [(value, str(i), value) for i, value in enumerate(values)]
    assert write_csv(
        make_dataframe(spark, "a string, `b.c` string, d string", rows),
        str(tmp_path / "csv"),
    ) == len(rows)
    actual_df = read_csv(spark, str(tmp_path / "csv"), multiline=True)
    assert_same_rows(actual_df.drop(FILE_ORDER), [(*row, None) for row in rows])


def test_row_order_is_preserved_across_splits_and_files(spark, tmp_path):
    for name, numbers in (("a.csv", range(300)), ("b.csv", range(300, 3000))):
        (tmp_path / name).write_text(
            "number\n" + "".join(f"{number}\n" for number in numbers)
        )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_csv(spark, str(tmp_path)).orderBy(FILE_ORDER).collect()
    assert [int(row.number) for row in rows] == list(range(3000))


def test_folder_topic_offsets_increase_independently(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path), TopicNames("x", "y"))
    for topic_names in ("xxy", "", "x"):
        messages = [
            (name, None, None, [], 0, START, msg_order)
            for msg_order, name in enumerate(topic_names)
        ]
        assert topics.publish(
            make_dataframe(spark, OUTGOING_MESSAGE_SCHEMA, messages)
        ) == {name: topic_names.count(name) for name in "xy"}
    assert_same_rows(
        topics.by_name["x"].read().select("msg_offset"), [(0,), (1,), (2,)]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["x", "y"]


def test_failed_publish_raises_and_sends_no_messages(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path), TopicNames("x", "y"))
    with pytest.raises(WRITE_FAILURES):
        topics.publish(
            with_failing_column(
                make_dataframe(
                    spark, OUTGOING_MESSAGE_SCHEMA, [("x", None, None, [], 0, START, 0)]
                ),
                "msg_partition",
            )
        )
    assert topics.by_name["x"].read().isEmpty()


def test_kafka_record_round_trip_preserves_order_and_content(spark):
    messages = [
        ("x", b"AAA", b"%d" % msg_order, [("row_no", "1")], 3, START, msg_order)
        for msg_order in (2, 0, 1)
    ]
    records = to_kafka_records(make_dataframe(spark, OUTGOING_MESSAGE_SCHEMA, messages))
    assert records.schema.simpleString() == (
        "struct<topic:string,key:binary,value:binary,partition:int,headers:array<struct<key:string,value:binary>>>"
    )
    received = from_kafka_records(
        records.withColumns({"timestamp": lit(START), "offset": lit(0)})
    )
    assert [
        (row.msg_key, row.msg_value, row.msg_partition, row.msg_headers)
        for row in received.collect()
    ] == [(b"AAA", value, 3, {"row_no": "1"}) for value in (b"0", b"1", b"2")]


def test_kafka_options_use_earliest_offsets_and_acks_all(spark):
    topics = KafkaTopics(
        spark,
        "broker.invalid:9092",
        TopicNames("prices", "rejects"),
        {"kafka.client.id": "test"},
    )
    expected_read_options = {
        "subscribe": "prices",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert expected_read_options.items() <= topics.by_name["prices"].options.items()
    assert {
        "kafka.acks": "all",
        "kafka.client.id": "test",
    }.items() <= topics.options.items()


def test_materialize_writes_under_shared_root(spark):
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)

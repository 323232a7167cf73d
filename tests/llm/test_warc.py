import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import AnalysisException, PythonException

from candlemill.llm import queries
from candlemill.llm.warc import read_archive, write_archive
from candlemill.llm.warc_records import decode_records, encode_record
from tests.llm import corpora
from tests.llm.corpora import (
    TABLES_DIR,
    assert_same_multiset,
    generate_text,
    read_table_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def crawl(spark):
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id % 150, 80))
        for page_id in range(-20, 200)
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def read_warc_files(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def reference_report(pages: list[tuple]) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                key
                for key, _, other_html in pages
                if (other_html or "") == (html or "") and key is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return rows


def test_encode_record_writes_expected_headers():
    record = encode_record(
        "<urn:x>", 7, b"http://a.example/a b\r\n", b"", "2024-01-02T00:00:00Z", None
    )
    warc_header, http_header, rest = record.split(b"\r\n\r\n", 2)
    lines = warc_header.split(b"\r\n")
    assert lines[:2] == [b"WARC/1.1", b"WARC-Type: response"] and rest == b"\r\n\r\n"
    assert b"WARC-Target-URI: http://a.example/a%20b%0D%0A" in lines
    assert b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" in lines
    assert b"Content-Length: %d" % (len(http_header) + 4) in lines


def test_decode_rejects_corrupt_records():
    record = encode_record("<urn:x>", 7, None, b"payload", "2024-01-02T00:00:00Z", None)
    # Synthetic corruption: an altered payload, a truncated record and leading junk.
    for corrupt_record in (
        record.replace(b"payload", b"paylaod"),
        record[:-6],
        b"junk\r\n" + record,
    ):
        with pytest.raises(ValueError):
            list(decode_records(io.BytesIO(corrupt_record)))


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    manifest = sorted(
        write_archive(
            crawl(spark), str(archive_dir), file_bytes=5000, min_shards=3
        ).collect()
    )
    files = read_warc_files(archive_dir)
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert {row.shard for row in manifest} == {0, 1, 2} and all(
        row.bytes <= 5000 for row in manifest
    )
    assert all(
        row.bytes > 4000
        for row, next_row in zip(manifest, manifest[1:])
        if row.shard == next_row.shard
    )
    records = decode_records(io.BytesIO(gzip.decompress(b"".join(files.values()))))
    assert [record.page_id for record in records] == list(range(-20, 200))
    assert {path.name for path in archive_dir.iterdir()} == {*files, "manifest"}


def test_rerun_of_interrupted_job_is_byte_identical_after_repartitioning(
    spark, tmp_path
):
    complete_dir = tmp_path / "whole"
    interrupted_dir = tmp_path / "stopped"
    write_archive(crawl(spark), str(complete_dir), file_bytes=5000, min_shards=4)
    interrupted_dir.mkdir()
    (interrupted_dir / "_left-behind.open").write_bytes(b"half a file")
    for name, content in list(read_warc_files(complete_dir).items())[:3]:
        (interrupted_dir / name).write_bytes(content)
    with pytest.raises(AnalysisException):
        read_archive(spark, str(interrupted_dir))
    write_archive(
        crawl(spark).repartition(5), str(interrupted_dir), file_bytes=5000, min_shards=4
    )
    assert read_warc_files(interrupted_dir) == read_warc_files(complete_dir)
    with pytest.raises(FileExistsError):
        write_archive(crawl(spark), str(interrupted_dir))


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [
        (3, "x://c", "long enough"),
        (1, None, "long enough"),
        (2, "x://é", "ab"),
        (4, "x://d", "ab"),
    ]
    write_archive(
        spark.createDataFrame(pages, PAGE_SCHEMA), str(tmp_path), revisit_bytes=3
    )
    rows = read_archive(spark, str(tmp_path)).orderBy("page_id").collect()
    expected = [
        (None, b"long enough"),
        ("x://é", b"ab"),
        ("x://c", None),
        ("x://d", b"ab"),
    ]
    assert [(row.url, row.payload) for row in rows] == expected and rows[
        2
    ].refers_to == rows[0].record_id

    (tmp_path / rows[0].file).write_bytes(b"")
    with pytest.raises(PythonException, match="the manifest lists"):
        read_archive(spark, str(tmp_path)).collect()


def test_handles_edge_case_rows(spark, tmp_path):
    pages = [
        (5, "x://a", "same"),
        (5, "x://a", "same"),
        (5, "x://b", "same"),
        (5, "x://a", "other"),
        (9, "", "same"),
    ]
    pages += [
        (9, "", "same"),
        (None, None, None),
        (None, "x", "own"),
        (3, "x", ""),
        (4, "x", generate_text(1, 300_000)),
    ]
    pages += [(-(2**63), "x\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00😀")]
    corpora.with_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA)
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_multiset(
        queries.archived_pages(spark, str(tmp_path)).drop("file").collect(),
        reference_report(pages),
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_archive(crawl(spark).limit(0), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_query_round_trips_all_pages(spark):
    expected = reference_report(
        read_table_rows(spark, "pages", "page_id", "url", "html")
    )
    assert_same_multiset(
        queries.archived_pages(spark, TABLES_DIR).drop("file").collect(), expected
    )

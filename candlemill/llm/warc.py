"""Sharded WARC archives with deterministic output, byte-identical regardless of input partitioning or retries.

Records are range-partitioned into sorted shards. Each shard's task compresses records individually and rolls over to
a new file before exceeding the size limit. Files are written under a temporary name and renamed when complete. The
manifest is committed last, and readers only read the files it lists. A failed task or interrupted job therefore
never exposes a partial archive, and a rerun produces the same files.

Tasks access the output directory through `pyarrow.fs`, so it can be on a shared mount, HDFS or an object store.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    desc_nulls_last,
    isnull,
    lit,
    lpad,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.rows import null_to_max_id, encode_utf8
from candlemill.llm.warc_records import decode_records, encode_record, record_id
from candlemill.session import get_target_parallelism
from candlemill.sources.filesystem import Folder
from candlemill.sources.scratch import materialize

MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, refers_to string, "
    "payload binary, file string"
)

_MANIFEST_FOLDER = "manifest"
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_BATCH_BYTES = 2**23
_BYTES_PER_READER = 2**27


def write_archive(
    pages: DataFrame,
    path: str,
    file_bytes: int = 10**9,
    shard_bytes: int = 2**33,
    min_shards: int = 32,
    revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row, ordered by page ID, and return the manifest.

    Payloads of at least `revisit_bytes` are deduplicated: pages with the lowest ID become response records, and the
    rest become revisit records referring to the first response. A null `html` is written as an empty payload, null
    IDs sort last, a null or empty URL reads back as null, and spaces and control characters in URLs are
    percent-encoded. Duplicate rows each get their own record. Other columns are ignored.

    Each file holds at most `file_bytes` compressed bytes, unless a single record is larger. The archive has up to
    `min_shards` shards, or more if needed to keep each near `shard_bytes` uncompressed. Raises `FileExistsError`
    if the directory already contains a manifest.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if (folder / _MANIFEST_FOLDER).exists():
        raise FileExistsError(f"{path} already holds an archive")
    folder.create()
    keyed_pages = pages.select(
        _sort_key().alias("key"),
        col("page_id").cast("long"),
        col("url").cast("binary"),
        encode_utf8("html").alias("payload"),
    )
    page_metadata = materialize(
        keyed_pages.select(
            "key",
            octet_length("payload").alias("size"),
            unhex(sha2("payload", 256)).alias("content"),
        )
    )
    bounds = _compute_shard_bounds(page_metadata, shard_bytes, min_shards)
    # Each revisit marker sorts just before its page, avoiding a join that would shuffle the payloads a second time.
    with_markers = keyed_pages.unionByName(
        _find_revisits(page_metadata, revisit_bytes), allowMissingColumns=True
    )
    sharded_df = with_markers.withColumn("shard", _shard_id(bounds)).repartitionById(
        len(bounds) + 1, "shard"
    )
    sorted_df = sharded_df.sortWithinPartitions(
        "shard", "key", desc_nulls_last("original")
    )
    uri = folder.uri()
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["shard"],
        ):
            yield pa.RecordBatch.from_pylist(
                list(
                    _write_shard(
                        uri, shard, _encode_gzip_members(rows, date), file_bytes
                    )
                ),
                schema,
            )

    with folder.draft() as staging_dir:
        manifest = (
            sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA)
            .repartition(1)
            .sortWithinPartitions("file")
        )
        manifest.write.json((staging_dir / _MANIFEST_FOLDER).path)
        (staging_dir / _MANIFEST_FOLDER).rename(folder / _MANIFEST_FOLDER)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, one row per archive file. Fails if the archive was not committed."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        (Folder(spark, path) / _MANIFEST_FOLDER).path, mode="FAILFAST"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Incrementally read the manifest's files as `RECORDS_SCHEMA`. Fails on a missing record or digest mismatch."""
    manifest = read_manifest(spark, path)
    num_files, total_bytes = manifest.agg(F.count("*"), F.sum("bytes")).first()
    num_partitions = max(
        1,
        min(
            num_files,
            max(get_target_parallelism(spark), (total_bytes or 0) // _BYTES_PER_READER),
        ),
    )
    uri = Folder(spark, path).uri()
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for records in _read_file(uri, entry["file"], entry["records"]):
                yield pa.RecordBatch.from_pylist(records, schema)

    return (
        manifest.select("file", "records")
        .repartition(num_partitions)
        .mapInArrow(read_partition, RECORDS_SCHEMA)
    )


def _sort_key() -> Column:
    """Build a 32-digit hex key that sorts by page ID, with a hash of the URL and HTML as a tiebreaker."""
    key_parts = [
        null_to_max_id("page_id").bitwiseXOR(-(2**63)),
        xxhash64("url", isnull("url"), "html"),
    ]
    return concat(*[lpad(F.hex(part), 16, "0") for part in key_parts])


def _find_revisits(page_metadata: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the key of each revisit page along with the key of its `original` response."""
    candidates = page_metadata.where(col("size") >= revisit_bytes)
    payload_groups = candidates.groupBy("content").agg(
        F.min("key").alias("original"), F.count("*").alias("pages")
    )
    duplicates = candidates.join(
        materialize(payload_groups.where("pages > 1")), "content"
    )
    return duplicates.where("left(key, 16) != left(original, 16)").select(
        "key", "original"
    )


def _compute_shard_bounds(
    page_metadata: DataFrame, shard_bytes: int, min_shards: int
) -> np.ndarray:
    """Compute boundary keys for similarly sized shards. Spark's own range bounds are nondeterministic."""
    record_bytes = col("size").cast("long") + _HEADER_BYTES
    total_bytes = page_metadata.agg(F.sum(record_bytes)).first()[0] or 1
    num_shards = max(min_shards, math.ceil(total_bytes / shard_bytes))
    hash_fraction = pmod(xxhash64("key"), lit(2**53)) / 2**53
    sample = (
        page_metadata.where(
            hash_fraction
            < record_bytes * (num_shards * _SAMPLES_PER_SHARD / total_bytes)
        )
        .select("key")
        .distinct()
    )
    keys = np.sort(np.array(sample.toArrow()["key"].to_pylist(), "S32"))
    return (
        np.unique(keys[np.arange(1, num_shards) * len(keys) // num_shards])
        if len(keys)
        else keys
    )


def _shard_id(bounds: np.ndarray) -> Column:
    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, np.array(keys.to_pylist(), "S32"), side="right"),
            pa.int32(),
        )

    return arrow_udf(assign_shards, "int")("key")


def _encode_gzip_members(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's ID and its WARC record, compressed as a gzip member."""
    for key, key_rows in groupby(rows, lambda row: row["key"]):
        refers_to, duplicate_index = None, 0
        for row in key_rows:
            if row["original"]:
                refers_to = record_id(row["original"])
                continue
            record = encode_record(
                record_id(key, duplicate_index),
                row["page_id"],
                row["url"],
                row["payload"],
                date,
                refers_to,
            )
            yield row["page_id"], gzip.compress(record, compresslevel=6, mtime=0)
            duplicate_index += 1


def _write_shard(
    uri: str, shard: int, members: Iterator[tuple[int | None, bytes]], file_bytes: int
) -> Iterator[dict]:
    """Write a shard's files and yield their manifest entries."""
    fs, folder = FileSystem.from_uri(uri)
    file_index, pending = 0, next(members, None)
    while pending:
        temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
        entry = {"shard": shard, "records": 0, "bytes": 0, "first_page_id": pending[0]}
        checksum = hashlib.sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            while pending and (
                not entry["records"] or entry["bytes"] + len(pending[1]) <= file_bytes
            ):
                entry["last_page_id"], member = pending
                stream.write(member)
                checksum.update(member)
                entry["records"] += 1
                entry["bytes"] += len(member)
                pending = next(members, None)
        # The name includes the content hash, so a file with this name from an earlier attempt is identical.
        file_name = f"{shard:06d}-{file_index:05d}-{checksum.hexdigest()[:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{file_name}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{file_name}")
        else:
            fs.delete_file(temp_path)
        yield {**entry, "file": file_name, "sha256": checksum.hexdigest()}
        file_index += 1


def _read_file(uri: str, file_name: str, expected_count: int) -> Iterator[list[dict]]:
    fs, folder = FileSystem.from_uri(uri)
    batch, batch_bytes, count = [], 0, 0
    with fs.open_input_stream(
        f"{folder}/{file_name}", compression=None
    ) as raw, gzip.open(raw) as stream:
        for count, record in enumerate(decode_records(stream), 1):
            batch.append({**record._asdict(), "file": file_name})
            batch_bytes += _HEADER_BYTES + len(record.payload or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if count != expected_count:
        raise ValueError(
            f"{file_name} has {count} records, but the manifest lists {expected_count}"
        )
    yield batch

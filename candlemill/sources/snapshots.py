"""Versioned tables with atomic commits.

An in-place overwrite deletes the old rows before the new ones exist and breaks concurrent readers.
Instead, every write goes to a new version folder and is committed by writing a small manifest last.
An interrupted write leaves a folder without a manifest, which readers ignore. Nothing is ever deleted:
`expired` lists the versions that a retention policy may remove. Concurrent writers are not supported.

Upserts are merge-on-read: only changed rows are written, as a patch that readers merge with the base data.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.types import StructType

from candlemill.operators.joins import prefilter_by_key_hash, prefiltered_anti_join
from candlemill.operators.ordering import keep_latest
from candlemill.sources.filesystem import Folder
from candlemill.sources.frames import observe_row_count, empty_frame

MAX_PATCHES = 16

_MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d{9})")
_DEFAULT_PARTITION = "all"
_MAX_PATCH_SHARE = 0.2
_MAX_PUSHED_KEYS = 100
_MAX_BROADCAST_PATCH_BYTES = 4 * 2**20

Check = Callable[[DataFrame], None]


class Manifest(NamedTuple):
    """A snapshot's partition folders, patch folders (oldest first) and lineage."""

    parts: Mapping[str, str]
    patches: Sequence[str] = ()
    origin: Sequence[str] = ()


class Snapshots:
    """The version history of a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)

    def current(self) -> str | None:
        """Return the latest committed version, if any."""
        newest_first = reversed(self._versions())
        return next(
            (
                version
                for version in newest_first
                if (self.root / f"{version}/{_MANIFEST}").exists()
            ),
            None,
        )

    def require(self) -> None:
        """Raise if the table was never written, so that a wrong path isn't mistaken for an empty table."""
        if not self.current():
            raise FileNotFoundError(f"nothing has been written to {self.root.path}")

    def manifest(self) -> Manifest:
        """Return the current manifest, with paths relative to the table root. Empty before the first commit."""
        version = self.current()
        data = (
            json.loads(self.root.read_text(f"{version}/{_MANIFEST}")) if version else {}
        )
        # Manifests written by version 0.1 of the library contain only the partition mapping.
        return Manifest(**data) if "parts" in data else Manifest(data)

    def paths(self) -> list[str]:
        """Return the current snapshot's paths. Without patches, any Parquet or CSV reader can load them directly."""
        partitions, patches, _ = self.manifest()
        return [
            f"{self.root.path}/{folder}" for folder in (*partitions.values(), *patches)
        ]

    def next_version(self) -> str:
        """Return the next version name not used by any write, committed or not."""
        versions = self._versions()
        return f"v{int(versions[-1][1:]) + 1 if versions else 1:09d}"

    def commit(self, version: str, manifest: Manifest | None = None) -> None:
        """Commit `version` with `manifest`. By default, the version's folder is treated as the entire table."""
        (self.root / version).write_text(
            _MANIFEST,
            json.dumps((manifest or Manifest({_DEFAULT_PARTITION: version}))._asdict()),
        )

    def expired(self) -> list[str]:
        """Return the paths of older versions that the current snapshot no longer references."""
        partitions, patches, _ = self.manifest()
        current = self.current() or ""
        referenced = {
            folder.split("/")[0] for folder in (*partitions.values(), *patches)
        }
        return [
            f"{self.root.path}/{name}"
            for name in self._versions()
            if name < current and name not in referenced
        ]

    def _versions(self) -> list[str]:
        return [name for name in self.root.names() if _VERSION_PATTERN.fullmatch(name)]


class UpsertResult(NamedTuple):
    """The table before and after an upsert, pruned to a subset that covers the upserted keys."""

    before: DataFrame
    after: DataFrame


class Table:
    """A Parquet table, sorted by its unique `key` if it has one. Reads are empty until the first write.

    Upserts ignore the `incidental` columns when detecting changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        incidental: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.incidental = list(incidental)
        self.snapshots = Snapshots(spark, path)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self.snapshots.manifest())

    def origin(self) -> list[str]:
        """Return the lineage recorded by the last `replace`."""
        return list(self.snapshots.manifest().origin)

    def replace(
        self, df: DataFrame, validator: Check | None = None, origin: Sequence[str] = ()
    ) -> int:
        """Overwrite the table with `df`, which may be derived from the table itself, and return the row count.

        `validator` runs on the written rows before the commit and may raise to abort it.
        """
        version = self.snapshots.next_version()
        partitions, row_count = self._write_sorted(
            df.select(self.schema.names), version
        )
        if validator:
            validator(self._scan(list(partitions.values())))
        self.snapshots.commit(version, Manifest(partitions, (), origin))
        return row_count

    def replace_unsorted(self, df: DataFrame, origin: Sequence[str] = ()) -> int:
        """Overwrite the table without a shuffle, for data that is already sorted or needs no ordering."""
        version = self.snapshots.next_version()
        row_count = self._write(df.select(self.schema.names), version)
        self.snapshots.commit(
            version, Manifest({_DEFAULT_PARTITION: version}, (), origin)
        )
        return row_count

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Apply `transform` to the table, overwrite it with the result and return the row count."""
        return self.replace(transform(self.read()), origin=self.origin())

    def upsert(self, updates: DataFrame, newest: Sequence[str] = ()) -> UpsertResult:
        """Upsert `updates`, which must be unique by key. An existing row is kept if its `newest` columns are greater."""
        updates = updates.select(self.schema.names)
        manifest = self.snapshots.manifest()
        if not manifest.parts:
            self.replace(updates, origin=manifest.origin)
            return UpsertResult(self._scan([]), self.read())
        read_pruned = self._around(updates)
        before = read_pruned(manifest)
        manifest = self._add_patch(manifest, self._changes(before, updates, newest))
        if len(manifest.patches) > MAX_PATCHES:
            self.compact(_MAX_PATCH_SHARE)
        return UpsertResult(before, read_pruned(self.snapshots.manifest()))

    def compact(self, min_patch_ratio: float = 0.0) -> None:
        """Compact patches into the base data, or into one patch if they total under `min_patch_ratio` of its size."""
        manifest = self.snapshots.manifest()
        if self._size(manifest.patches) < min_patch_ratio * self._size(
            list(manifest.parts.values())
        ):
            self._add_patch(manifest._replace(patches=()), self._patched(manifest))
        elif manifest.patches:
            self.replace(self.read(), origin=manifest.origin)

    def _around(self, updates: DataFrame) -> Callable[[Manifest], DataFrame]:
        """Return a reader that can use Parquet statistics to skip rows whose first key column isn't in `updates`."""
        key_values = [
            value
            for (value,) in updates.select(self.key[0])
            .distinct()
            .take(_MAX_PUSHED_KEYS + 1)
        ]
        predicate = (
            col(self.key[0]).isin(key_values)
            if len(key_values) <= _MAX_PUSHED_KEYS
            else lit(True)
        )
        return lambda manifest: self._rows(manifest).filter(predicate)

    def _changes(
        self, existing: DataFrame, updates: DataFrame, newest: Sequence[str]
    ) -> DataFrame:
        compared_cols = struct(
            *[name for name in self.schema.names if name not in self.incidental]
        )
        candidates = prefilter_by_key_hash(existing, updates, self.key)
        joined = updates.join(
            candidates.select(*self.key, compared_cols.alias("stored")),
            self.key,
            "left",
        )
        changed = joined.filter(~compared_cols.eqNullSafe(col("stored")))
        if newest:
            is_older = struct(*newest) < struct(*[f"stored.{name}" for name in newest])
            changed = changed.filter(~is_older)
        return changed.select(self.schema.names)

    def _add_patch(self, manifest: Manifest, df: DataFrame) -> Manifest:
        version = self.snapshots.next_version()
        if self._write(df.sortWithinPartitions(self.key), version):
            manifest = manifest._replace(patches=[*manifest.patches, version])
        self.snapshots.commit(version, manifest)
        return manifest

    def _rows(self, manifest: Manifest) -> DataFrame:
        base_df = self._scan(list(manifest.parts.values()))
        if not manifest.patches:
            return base_df
        patch_keys = self._scan(manifest.patches).select(self.key)
        if self._size(manifest.patches) <= _MAX_BROADCAST_PATCH_BYTES:
            unchanged = base_df.join(broadcast(patch_keys), self.key, "left_anti")
        else:
            unchanged = prefiltered_anti_join(base_df, patch_keys, self.key)
        return self._patched(manifest).unionByName(unchanged)

    def _patched(self, manifest: Manifest) -> DataFrame:
        df = self._scan(manifest.patches)
        if len(manifest.patches) < 2:
            return df
        # Paths under the table root start with the version number, so the latest patch sorts last.
        return keep_latest(
            df.withColumn("patch", col("_metadata.file_path")), self.key, ["patch"]
        ).drop("patch")

    def _write_sorted(self, df: DataFrame, version: str) -> tuple[dict[str, str], int]:
        return {_DEFAULT_PARTITION: version}, self._write(
            df.orderBy(self.key) if self.key else df, version
        )

    def _write(
        self, df: DataFrame, version: str, partition_by: str | None = None
    ) -> int:
        df, get_row_count = observe_row_count(df)
        df.write.parquet((self.snapshots.root / version).path, partitionBy=partition_by)
        return get_row_count()

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[(self.snapshots.root / name).path for name in folders]
        )

    def _size(self, folders: Sequence[str]) -> int:
        return sum((self.snapshots.root / name).size() for name in folders)


class MonthlyTable(Table):
    """A table partitioned by month, so that an upsert reads only the affected partitions.

    `month` is the partition expression, and folders are named `<month_name>=<month>`. Rows are range-partitioned
    evenly by month and key: a small month gets one file, a large one many, and file ranges never overlap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        month_name: str,
        month: Column,
        incidental: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, key, incidental)
        self.month_name = month_name
        self.month = month.alias(month_name)

    def _around(self, updates: DataFrame) -> Callable[[Manifest], DataFrame]:
        # Safe to collect: the number of distinct months is small regardless of the row count.
        partitions = {
            _DEFAULT_PARTITION,
            *(month for (month,) in updates.select(self.month).distinct().collect()),
        }
        read = super()._around(updates)

        def read_months(manifest: Manifest) -> DataFrame:
            return read(
                manifest._replace(
                    parts={
                        name: manifest.parts[name]
                        for name in partitions & set(manifest.parts)
                    }
                )
            )

        return read_months

    def _write_sorted(self, df: DataFrame, version: str) -> tuple[dict[str, str], int]:
        row_count = self._write(
            df.select("*", self.month).orderBy(self.month_name, *self.key),
            version,
            self.month_name,
        )
        folders = [
            name
            for name in (self.snapshots.root / version).names()
            if name.startswith(f"{self.month_name}=")
        ]
        return {name.split("=")[1]: f"{version}/{name}" for name in folders}, row_count

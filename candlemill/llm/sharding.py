"""Sharding balanced by byte size using fixed virtual slots, in pure Spark SQL.

A record's hash permanently determines its virtual slot, and a small slot map assigns each virtual slot to a shard.
When the data or the number of shards changes, the map is updated and saved as a new version, and only records in
reassigned slots move. Only per-slot totals are collected to the driver.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from candlemill.llm.copies import round_robin_bucket, number_duplicates
from candlemill.llm.rows import nest_row, unnest_row, encode_utf8
from candlemill.sources.filesystem import Folder


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping of virtual slots to shards, where `owners[slot]` is the slot's shard."""

    version: int
    shards: int
    owners: list[int]


class SlotMapStore:
    """Stores each version of a dataset's slot map as an immutable, atomically written JSON file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._folder.names()
            if name.endswith(".json")
        ]

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._folder.read_text(self._name(version))))

    def latest(self) -> SlotMap | None:
        return self.read(max(versions)) if (versions := self.versions()) else None

    def add(self, slot_map: SlotMap) -> None:
        """Save a new version. Fails if another job has already written the same version number."""
        name = self._name(slot_map.version)
        with self._folder.draft() as staging_dir:
            staging_dir.write_text(name, json.dumps(asdict(slot_map)))
            (staging_dir / name).rename(self._folder / name)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"


def assign_shards(
    docs: DataFrame,
    map_store: SlotMapStore,
    shards: int = 16,
    virtual_slots: int = 8192,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 1), `virtual_slot`, `shard`, zero-based `position` in the shard, and `map_version`.

    The latest map in `map_store` is reused while the largest and smallest shards differ by at most `tolerance` times
    the mean. Otherwise it is rebalanced and saved as the next version. `virtual_slots` only applies to the first
    version. The slot is derived from both id and text, so duplicate texts and rows with null ids spread evenly.
    Rows with the same id and text are assigned round-robin starting at that slot, so even a hot key causes no skew.
    """
    slot_map = map_store.latest()
    n_slots = len(slot_map.owners) if slot_map else virtual_slots
    df = nest_row(
        docs,
        "doc_id",
        xxhash64(col("doc_id").cast("long"), "text").alias("content"),
        (octet_length(encode_utf8("text")).cast("long") + 1).alias("size"),
    )
    df = number_duplicates(df).withColumn(
        "virtual_slot", round_robin_bucket(lit(n_slots)).cast("int")
    )

    slot_sizes = [0] * n_slots
    row_counts = [0] * n_slots
    for slot, size, row_count in (
        df.groupBy("virtual_slot").agg(F.sum("size"), count("*")).collect()
    ):
        slot_sizes[slot], row_counts[slot] = size, row_count
    owners = rebalance(
        slot_map.owners if slot_map else [None] * n_slots, slot_sizes, shards, tolerance
    )
    if slot_map is None or (slot_map.shards, slot_map.owners) != (shards, owners):
        slot_map = SlotMap(slot_map.version + 1 if slot_map else 1, shards, owners)
        map_store.add(slot_map)

    position_in_slot = (
        row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "content", "copy")
        )
        - 1
    )
    return unnest_row(
        df,
        "size",
        "virtual_slot",
        _lookup_by_slot(owners).cast("int").alias("shard"),
        (
            _lookup_by_slot(_slot_start_positions(slot_map, row_counts))
            + position_in_slot
        ).alias("position"),
        lit(slot_map.version).alias("map_version"),
    )


def rebalance(
    owners: Sequence[int | None],
    slot_sizes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Balance the shards, reassigning slots only as needed.

    Slots without a valid shard are assigned, largest first, to the least loaded shard. Slots then move from the most
    loaded shard with a movable slot to the least loaded one, while their gap exceeds `tolerance` times the mean.
    """
    if not 1 <= shards <= len(owners):
        raise ValueError(f"there can be 1 to {len(owners)} shards")
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    loads = [0] * shards
    new_owners = list(owners)

    def assign_slot(slot: int, shard: int) -> None:
        insort(slots_by_shard[shard], (slot_sizes[slot], slot))
        loads[shard] += slot_sizes[slot]
        new_owners[slot] = shard

    def find_least_loaded() -> int:
        return loads.index(min(loads))

    def try_move_slot() -> bool:
        target = find_least_loaded()
        for source in sorted(range(shards), key=loads.__getitem__, reverse=True):
            gap = loads[source] - loads[target]
            if (
                gap > tolerance * sum(loads) / shards
                and (index := _find_slot_to_move(slots_by_shard[source], gap))
                is not None
            ):
                size, slot = slots_by_shard[source].pop(index)
                loads[source] -= size
                assign_slot(slot, target)
                return True
        return False

    for slot in sorted(
        range(len(owners)),
        key=lambda slot: (owners[slot] not in range(shards), -slot_sizes[slot]),
    ):
        # Assign empty slots round-robin so that future records also spread evenly.
        assign_slot(
            slot,
            (
                owners[slot]
                if owners[slot] in range(shards)
                else find_least_loaded() if slot_sizes[slot] else slot % shards
            ),
        )
    while try_move_slot():
        continue
    return new_owners


def _find_slot_to_move(shard_slots: list[tuple[int, int]], gap: int) -> int | None:
    """Return the index of the slot whose size is closest to half the gap, or None if no move would narrow the gap."""
    pivot = bisect_left(shard_slots, (gap / 2,))
    candidates = [
        index
        for index in (pivot - 1, pivot)
        if 0 <= index < len(shard_slots) and 0 < shard_slots[index][0] < gap
    ]
    return min(
        candidates, key=lambda index: abs(2 * shard_slots[index][0] - gap), default=None
    )


def _slot_start_positions(slot_map: SlotMap, row_counts: Sequence[int]) -> list[int]:
    shard_row_counts = [0] * slot_map.shards
    start_positions = []
    for shard, row_count in zip(slot_map.owners, row_counts):
        start_positions.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    return start_positions


def _lookup_by_slot(values: Sequence[int]) -> Column:
    """Index `values` by `virtual_slot`, using a constant array that Spark parses once during query planning."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), col("virtual_slot"))

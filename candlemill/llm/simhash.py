"""Near-duplicate document detection using SimHash and an exact, tiled comparison of fingerprints.

Flipping one bit changes the population count (popcount) by one. Distinct fingerprints are therefore grouped into
tiles by popcount, and tile pairs whose popcounts differ by more than the radius are pruned. The remaining pairs are
compared by Hamming distance (XOR and bit count). There are no false negatives.

Popcount pruning alone leaves nearly half of all pairs, but matching fingerprints must also agree on at least one of
`radius + 1` bit bands. For larger corpora, fingerprints are replicated once per band and bucketed by that band's bits,
using more bits as the corpus grows. At radius 3, this keeps the cost per fingerprint constant up to two billion
fingerprints with no loss of recall. Each task holds at most one batch of tiles, and each tile pair emits fewer edges
than it has fingerprints.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from candlemill.llm.rows import DOC_KEY_COLUMNS, nest_row, build_doc_key, unnest_row
from candlemill.llm.texts import apply_text_udf
from candlemill.operators.components import connected_components
from candlemill.operators.ordering import keep_latest
from candlemill.session import get_target_parallelism
from candlemill.sources.scratch import materialize

_SEED = 42
_MIN_EFFICIENT_TILE_SIZE = 2048
# Approximate inverse of the probability that two random fingerprints have the same popcount.
_TYPICAL_DISTINCT_POPCOUNTS = 14
_CACHED_COMPARISONS = 2**17
_PAIRS_PER_TASK = 1024
_TILE = ["band", "ones", "tile"]
_OTHER_TILE = ["band", "other_ones", "other_tile"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    tile_size: int = 2**15,
    band_bits: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a 64-bit long) and `component_id` for each row, dropping other columns.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the minimum document ID in the
    connected component. It is null only if all IDs in the component are null. Texts without words have fingerprint 0
    and are matched like any other. `tile_size` and `band_bits` affect performance only.
    """
    fingerprints, representatives = _fingerprints_and_representatives(
        docs, shingle, radius, tile_size, band_bits
    )
    grouped = fingerprints.join(representatives, "fingerprint")
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    tile_size: int = 2**15,
    band_bits: int | None = None,
) -> DataFrame:
    """Keep exactly one unmodified row per group in `near_duplicate_groups`, choosing one with the minimum ID."""
    _, representatives = _fingerprints_and_representatives(
        docs, shingle, radius, tile_size, band_bits
    )
    keys_to_keep = representatives.filter("fingerprint = leader.fingerprint").select(
        "leader.doc", "leader.variant"
    )
    rows = nest_row(docs, *build_doc_key()).withColumn(
        "tie", xxhash64(col("row").dropFields("text").cast("string"))
    )
    return unnest_row(
        keep_latest(rows, DOC_KEY_COLUMNS, ["tie"]).join(
            keys_to_keep, DOC_KEY_COLUMNS, "left_semi"
        )
    )


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Compute the SimHash as a signed integer: a bit is set if over half the shingles' XXH64 hashes have it set.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[shift:] for shift in range(min(shingle, len(words)))])
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes(),
        signed=True,
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    tile_size: int = 2**15,
    band_bits: int | None = None,
) -> DataFrame:
    """Given distinct fingerprints, return edges with the same connected components as all pairs within `radius`."""
    band_bits = (
        _choose_band_bits(fingerprints.count(), radius)
        if band_bits is None
        else band_bits
    )
    tiles = _build_tiles(fingerprints, radius, band_bits, tile_size)
    left_tiles = tiles.toDF(*_TILE, "ours")
    right_tiles = tiles.toDF(*_OTHER_TILE, "theirs")
    # Tile pair rows are tiny but expensive to process, so set the partition count explicitly.
    pairs = materialize(_candidate_tile_pairs(tiles, radius))
    num_partitions = max(
        get_target_parallelism(fingerprints.sparkSession),
        pairs.count() // _PAIRS_PER_TASK,
    )
    paired_tiles = pairs.join(left_tiles, _TILE).join(right_tiles, _OTHER_TILE)
    paired_tiles = paired_tiles.repartition(num_partitions, *pairs.columns).select(
        "ours", "theirs"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                nodes, roots = _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                yield pa.record_batch({"fingerprint": nodes, "other": roots})

    return paired_tiles.mapInArrow(compare_tiles, "fingerprint long, other long")


def _fingerprints_and_representatives(
    docs: DataFrame, shingle: int, radius: int, tile_size: int, band_bits: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and a mapping from each distinct fingerprint to its group's first document."""
    if shingle < 1 or radius < 0:
        raise ValueError("a shingle has at least one word, and a radius isn't negative")

    def hash_texts(texts: pa.Array) -> dict:
        return {"bits": [fingerprint(text, shingle) for text in texts.to_pylist()]}

    rows = materialize(
        docs.select(
            "doc_id",
            *build_doc_key(),
            apply_text_udf(hash_texts, "bits long")["bits"].alias("fingerprint"),
        )
    )
    first_doc = F.min(struct(*DOC_KEY_COLUMNS, "doc_id", "fingerprint")).alias("first")
    distinct = materialize(rows.groupBy("fingerprint").agg(first_doc))
    components = connected_components(
        link_fingerprints(distinct, radius, tile_size, band_bits)
    )
    labeled = materialize(
        distinct.join(components, col("fingerprint") == col("node"), "left").drop(
            "node", "size"
        )
    )
    connected = labeled.filter("component IS NOT NULL")
    representatives = connected.join(
        connected.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    singletons = labeled.filter("component IS NULL").select(
        "fingerprint", col("first").alias("leader")
    )
    return rows, singletons.union(representatives.select(*singletons.columns))


def _choose_band_bits(count: int, radius: int) -> int:
    """Return the widest band that keeps typical tiles efficiently sized, or 0 if replication outweighs the savings."""
    bits = min(
        (count // (_TYPICAL_DISTINCT_POPCOUNTS * _MIN_EFFICIENT_TILE_SIZE)).bit_length()
        - 1,
        64 // (radius + 1),
    )
    return bits if 2**bits > radius + 1 else 0


def _build_tiles(
    fingerprints: DataFrame, radius: int, band_bits: int, tile_size: int
) -> DataFrame:
    """Group fingerprints by band value and popcount, then split each group into tiles of up to about `tile_size`."""
    if band_bits * (radius + 1) > 64:
        raise ValueError(
            f"{radius + 1} bands of {band_bits} bits don't fit a fingerprint"
        )
    bands = [
        array(
            lit(band),
            shiftrightunsigned(
                shiftleft("fingerprint", band * band_bits), 64 - band_bits
            ),
        )
        for band in range(radius + 1)
    ]
    band = explode(array(*bands)) if band_bits else lit(0)
    banded = fingerprints.select(
        "fingerprint", band.alias("band"), bit_count("fingerprint").alias("ones")
    )
    tile_counts = materialize(
        banded.groupBy("band", "ones").agg(
            ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    tiled = banded.join(tile_counts, ["band", "ones"]).withColumn(
        "tile", pmod(xxhash64("fingerprint"), col("tiles"))
    )
    return materialize(
        tiled.groupBy(_TILE).agg(collect_list("fingerprint").alias("members"))
    )


def _candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs whose popcounts differ by at most `radius`, without generating other pairs."""
    keys = tiles.select(_TILE)
    probes = keys.withColumn(
        "other_ones", explode(sequence("ones", col("ones") + radius))
    )
    return probes.join(keys.toDF(*_OTHER_TILE), ["band", "other_ones"]).filter(
        "ones < other_ones OR tile <= other_tile"
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles and connect each fingerprint to its component root instead of to all its neighbors."""
    nodes = np.concatenate((left, right))
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    roots = np.arange(len(nodes))
    block_size = max(1, _CACHED_COMPARISONS // len(right))
    for start in range(0, len(left), block_size):
        distances = np.bitwise_count(left[start : start + block_size, None] ^ right)
        if distances.min() <= radius:
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            roots = _union_components(
                roots, left_indices + start, right_indices + len(left)
            )
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges from `src` to `dst` and return each node's root."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

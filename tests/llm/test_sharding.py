import zlib
from collections import Counter

import pytest

from candlemill.llm import queries
from candlemill.llm.sharding import SlotMap, SlotMapStore, assign_shards, rebalance
from tests.comparing import get_data_dir
from tests.llm import corpora
from tests.llm.corpora import assert_same_multiset, make_documents, read_table_rows


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def corpus(spark):
    """Build a corpus in which a third of the rows share the same text."""
    return spark.range(6000).selectExpr(
        "id AS doc_id", "repeat('é', if(id % 3 = 0, 50, id % 97)) AS text"
    )


def compute_shard_skew(rows) -> float:
    shard_sizes: Counter = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return max(shard_sizes.values()) / min(shard_sizes.values())


def assert_contiguous_positions(positions: list[tuple]) -> None:
    counts = Counter(shard for shard, _ in positions)
    assert_same_multiset(
        positions,
        [
            (shard, position)
            for shard, count in counts.items()
            for position in range(count)
        ],
    )


def test_balanced_slot_map_is_reused_after_repartitioning(spark, maps):
    rows = assign_shards(corpus(spark), maps, 8).collect()
    assert compute_shard_skew(rows) < 1.01
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert_same_multiset(
        assign_shards(corpus(spark).repartition(3), maps, 8).collect(), rows
    )
    assert maps.versions() == [1]


def test_resharding_updates_slot_map_with_minimal_data_movement(spark, maps):
    rows_8, rows_9, rows_7 = (
        sorted(assign_shards(corpus(spark), maps, count).collect())
        for count in (8, 9, 7)
    )
    assert maps.versions() == [1, 2, 3] and [
        maps.read(version).shards for version in (1, 2, 3)
    ] == [8, 9, 7]
    assert compute_shard_skew(rows_9) < 1.02 and compute_shard_skew(rows_7) < 1.02
    assert [row.virtual_slot for row in rows_8] == [row.virtual_slot for row in rows_7]
    assert {
        new.shard for old, new in zip(rows_8, rows_9) if old.shard != new.shard
    } == {8}
    assert {
        old.shard for old, new in zip(rows_9, rows_7) if old.shard != new.shard
    } == {7, 8}


def test_heavily_duplicated_row_is_spread_across_all_shards(spark, maps):
    skewed_df = corpus(spark).selectExpr(
        "if(doc_id % 3 = 0, NULL, doc_id) AS doc_id", "text"
    )
    rows = assign_shards(skewed_df, maps, 8).collect()
    assert len(rows) == 6000 and compute_shard_skew(rows) < 1.01
    assert max(Counter(row.virtual_slot for row in rows).values()) < 10
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_rebalance_returns_expected_assignments():
    assert rebalance([0, 0, 0, 1], [5, 3, 1, 3], 2, 0.01) == [0, 1, 0, 1]
    assert rebalance([0, 1, 1, 2], [100, 4, 4, 0], 3, 0.01) == [0, 2, 1, 2]
    assert rebalance([None] * 4, [0] * 4, 2, 0.01) == [0, 1, 0, 1]
    with pytest.raises(ValueError):
        rebalance([0], [1], 0, 0.01)


def test_slot_map_version_cannot_be_overwritten(maps):
    maps.add(SlotMap(1, 1, [0]))
    with pytest.raises(OSError):
        maps.add(SlotMap(1, 2, [0, 1]))
    assert maps.latest() == SlotMap(1, 1, [0])


def test_handles_edge_case_rows_and_empty_input(spark, maps):
    assert assign_shards(make_documents(spark, []), maps).collect() == []
    rows = assign_shards(
        corpora.make_edge_case_documents(spark).selectExpr("*", "'stale' AS size"), maps
    ).collect()
    sizes = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text, _ in corpora.make_edge_case_rows()
    ]
    assert_same_multiset(((row.doc_id, row.size) for row in rows), sizes)
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    corpora.assert_conflicting_columns_preserved(rows)


def test_query_balances_bytes_without_python_udfs(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = queries.balanced_shards(spark, data_dir)
    rows = result_df.collect()
    texts = [
        (key, text.encode())
        for key, text in read_table_rows(
            spark, "documents", "doc_id", "text", folder=data_dir
        )
    ]
    assert_same_multiset(
        (row[:4] for row in rows),
        [(key, len(text) + 1, zlib.crc32(text), "bytes") for key, text in texts],
    )
    assert {row.shard for row in rows} == set(range(16)) and compute_shard_skew(
        rows
    ) < 1.01
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))

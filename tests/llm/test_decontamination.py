import hashlib
import re

import pytest

from candlemill.llm import queries
from candlemill.llm.decontamination import find_contamination, remove_contaminated
from tests.llm import corpora
from tests.llm.corpora import (
    TABLES_DIR,
    assert_same_multiset,
    make_documents,
    generate_text,
    read_table_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    ids_by_ngram: dict[tuple, set] = {}
    for item_id, item_text in items:
        words = split_words(item_text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def test_reports_match_spans_and_longest_match(spark):
    benchmark = spark.createDataFrame(
        [(10, "One two three four five six"), (9, "Hi there")], BENCHMARK_SCHEMA
    )
    docs = make_documents(
        spark,
        ["x TWO, three; four-five y hi there", "one two", "three four hi", "there"],
    )
    contaminated, *clean_rows = sorted(
        find_contamination(docs, benchmark, window=3).collect()
    )
    assert [tuple(match) for match in contaminated.matches] == [
        (1, 5, "10"),
        (6, 8, "9"),
    ]
    assert (
        contaminated.n_words,
        contaminated.n_hit,
        contaminated.longest_match,
        contaminated["items"],
    ) == (8, 6, 4, ["10", "9"])
    assert [(row.contaminated, row.longest_match) for row in clean_rows] == [
        (False, 0)
    ] * 3
    assert (
        sorted(remove_contaminated(docs, benchmark, window=3).collect())
        == docs.collect()[1:]
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}], ids=["whole", "in_blocks"]
)
def test_repetitive_texts_match_reference_implementation(spark, sizes):
    items = [(i % 9, generate_text(i, i, "a b")) for i in range(3, 16)]
    texts = [generate_text(i, i, "a b") for i in range(120)]
    result = find_contamination(
        make_documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        4,
        **sizes,
    )
    rows = [
        (row.n_words, row.n_hit, tuple(row["items"]))
        for row in sorted(result.collect())
    ]
    assert rows == [reference_contamination(text, items, 4) for text in texts]


def test_handles_edge_case_rows(spark):
    items = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 12)),
        (3, None),
        (4, "?!"),
    ]
    items.append((5, "日本語\u00a0😀"))
    rows = find_contamination(
        corpora.make_edge_case_documents(spark),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    ).collect()
    expected = [
        (doc_id, *reference_contamination(text, items, 10))
        for doc_id, text, _ in corpora.make_edge_case_rows()
    ]
    assert_same_multiset(
        ((row.doc_id, row.n_words, row.n_hit, tuple(row["items"])) for row in rows),
        expected,
    )
    corpora.assert_conflicting_columns_preserved(rows)


def test_handles_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
    assert (
        remove_contaminated(
            make_documents(spark, ["a", None]), benchmark.limit(0)
        ).count()
        == 2
    )


def test_query_matches_reference_implementation(spark):
    items = read_table_rows(spark, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in read_table_rows(spark, "documents", "doc_id", "text"):
        num_words, num_matched, item_ids = reference_contamination(text, items, 10)
        expected.append(
            (
                doc_id,
                num_words,
                num_matched,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                num_matched > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_multiset(
        queries.benchmark_overlap(spark, TABLES_DIR).drop("longest_match").collect(),
        expected,
    )

import hashlib
import random
import re
from pathlib import Path

import pytest

from candlemill.llm import queries
from candlemill.llm.repeats import TuningConfig, find_repeats, remove_repeats
from candlemill.sources.scratch import get_shared_root
from tests.llm import corpora
from tests.llm.corpora import (
    TABLES_DIR,
    assert_same_multiset,
    make_documents,
    generate_text,
    read_table_rows,
)


def reference_repeat_removal(docs: list[tuple], width: int) -> list[tuple]:
    """Return each document's ID, removed spans and remaining bytes, using a brute-force index of all byte windows."""
    texts = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in docs
    ]
    first_occurrences: dict[bytes, tuple] = {}
    for _, sort_key, text in texts:
        for start in range(len(text) - width + 1):
            window = text[start : start + width]
            first_occurrences[window] = min(
                first_occurrences.get(window, (sort_key, start)), (sort_key, start)
            )
    results = []
    for doc_id, sort_key, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if first_occurrences[text[start : start + width]] < (sort_key, start):
                mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
                ),
            )
        )
    return results


def to_result_tuples(rows) -> list[tuple]:
    assert all(
        row.n_bytes == row.n_removed + len(row.kept) == len((row.text or "").encode())
        for row in rows
    )
    return [(row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


def test_threshold_is_inclusive_and_matches_do_not_span_documents(spark):
    passage = generate_text(1, 60)[:200]
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[50:150]}]",
        passage[:60],
        passage[60:120],
    ]
    rows = sorted(find_repeats(make_documents(spark, texts).coalesce(1)).collect())
    assert [(row.n_removed, bytes(row.kept)) for row in rows if row.n_removed] == [
        (100, b"[]")
    ]


def test_detects_self_overlapping_repeats_near_threshold(spark):
    texts = [
        f"{generate_text(extra, 30)}({(generate_text(extra, 2) * 60)[: 100 + extra]}){generate_text(-extra, 9)}"
        for extra in range(60)
    ]
    assert_same_multiset(
        to_result_tuples(find_repeats(make_documents(spark, texts)).collect()),
        reference_repeat_removal(enumerate(texts), 100),
    )


@pytest.mark.parametrize(
    ("width", "sizing"),
    [
        (100, TuningConfig()),
        (100, TuningConfig(2, 3000, 500)),
        (100, TuningConfig(crowd=3, anchor_bytes=(32, 64))),
        (13, TuningConfig(4, 2000, 300)),
        (1, TuningConfig()),
    ],
)
def test_overlapping_and_frequent_passages_match_reference_implementation(
    spark, width, sizing
):
    rng = random.Random(width)
    sources = [generate_text(seed, 150, "ré ba ki ß 語") for seed in range(4)] + [
        "ab" * 200
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(200)
        return rng.choice(sources)[start : start + rng.randrange(250)] + generate_text(
            rng.random(), rng.randrange(4)
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(100)
    ]
    texts += [sources[0]] * 50 + [generate_text(9, 3000)] * 2
    rng.shuffle(texts)
    rows = find_repeats(make_documents(spark, texts), width, sizing).collect()
    assert_same_multiset(
        to_result_tuples(rows), reference_repeat_removal(list(enumerate(texts)), width)
    )


def test_detects_frequent_single_byte_runs_of_varying_length(spark):
    lengths = random.Random(0).sample(range(100, 140), 40)
    texts = [
        f"{generate_text(length, 9)}{'-' * length}{generate_text(length + 100, 9)}"
        for length in [*lengths, 450]
    ]
    rows = find_repeats(make_documents(spark, texts)).collect()
    assert_same_multiset(
        to_result_tuples(rows), reference_repeat_removal(list(enumerate(texts)), 100)
    )


def test_handles_edge_case_rows(spark):
    rows = find_repeats(corpora.make_edge_case_documents(spark)).collect()
    assert_same_multiset(
        to_result_tuples(rows),
        reference_repeat_removal(corpora.make_edge_case_rows(), 100),
    )
    corpora.assert_conflicting_columns_preserved(rows)


def test_removal_preserves_valid_utf8_and_drops_only_emptied_rows(spark):
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    docs = make_documents(spark, ["abcdeé", "xabcdeè!", "abcdeé", "", None]).selectExpr(
        "*", "7 AS kept"
    )
    rows = sorted(remove_repeats(docs, min_bytes=5).collect())
    assert rows == [
        (0, "abcdeé", "en", 7),
        (1, "x!", "en", 7),
        (3, "", "en", 7),
        (4, None, "en", 7),
    ]


def test_only_spans_remain_in_shared_directory(spark):
    def list_success_markers() -> set[Path]:
        return set(Path(get_shared_root(spark).removeprefix("file:")).rglob("_SUCCESS"))

    markers_before = list_success_markers()
    assert (
        find_repeats(make_documents(spark, [generate_text(1, 50)] * 2))
        .filter("n_removed > 0")
        .count()
        == 1
    )
    assert len(list_success_markers() - markers_before) == 1


def test_handles_empty_table(spark):
    assert find_repeats(make_documents(spark, [])).collect() == []


def test_query_matches_reference_implementation(spark):
    expected = []
    for doc_id, spans, remaining_bytes in reference_repeat_removal(
        read_table_rows(spark, "documents", "doc_id", "text"), 100
    ):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(remaining_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_same_multiset(
        queries.repeated_passages(spark, TABLES_DIR).collect(), expected
    )

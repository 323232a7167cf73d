import math
import re
from collections import Counter

import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.quality import (
    QualityThresholds,
    jensen_shannon,
    evaluate_quality,
    build_language_profiles,
)
from tests.comparing import get_data_dir
from tests.llm import corpora
from tests.llm.corpora import (
    assert_same_multiset,
    make_documents,
    generate_text,
    read_table_rows,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * num_repeated > len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [(doc_id, generate_text(doc_id, 200), "en") for doc_id in range(30)]
    rows += [
        (doc_id, generate_text(doc_id, 200, "eau oi ré que tion"), "fr")
        for doc_id in range(30, 60)
    ]
    return build_language_profiles(
        spark.createDataFrame(
            [*rows, (99, "too few words", "xx")], corpora.DOCUMENT_SCHEMA
        )
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[3, 0], [0, 7], [5, 5]]), np.array([10, 0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_language_profile_counts_common_words_across_documents(spark):
    docs = make_documents(spark, ["The the cat", "the dog dog", "a", None]).repartition(
        3
    )
    (profile,) = build_language_profiles(docs, common_words=2, min_words=1).values()
    assert profile.words.to_pylist() == [
        b"the",
        b"dog",
    ] and profile.word_counts.tolist() == [3, 2, 2]


def test_divergence_rejects_documents_that_pass_count_checks(spark, references):
    clean_text = generate_text(100, 300)
    texts = [
        clean_text,
        clean_text.upper(),
        " ".join(map(str, range(300))),
        generate_text(101, 300, "xa xe xi xo xu xy qa qe qi qo"),
    ]
    rows = sorted(evaluate_quality(make_documents(spark, texts), references).collect())
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True, False, False, False]
    assert (
        rows[1].word_distance == rows[0].word_distance and rows[3].class_distance < 0.1
    )


def test_unknown_language_falls_back_to_nearest_profile(spark, references):
    assert sorted(references) == ["en", "fr"]
    for lang in (None, "xx"):
        row = evaluate_quality(
            make_documents(spark, [generate_text(7, 300, "eau oi ré que tion")], lang),
            references,
        ).first()
        assert (row.reference, row.kept) == ("fr", True)


def test_short_texts_skip_divergence_checks(spark, references):
    row = evaluate_quality(
        make_documents(spark, ["NO WAY 123"]),
        references,
        QualityThresholds(min_words=1),
    ).first()
    assert (row.class_distance, row.word_distance, row.kept) == (None, None, True)


def test_handles_edge_case_rows(spark):
    docs = (
        corpora.make_edge_case_documents(spark)
        .withColumnRenamed("doc_id", "id")
        .selectExpr("*", "'stale' AS kept")
    )
    rows = evaluate_quality(docs, build_language_profiles(docs)).collect()
    expected = [
        (doc_id, *reference_quality_counts(text))
        for doc_id, text, _ in corpora.make_edge_case_rows()
    ]
    assert_same_multiset(
        ([row.id, *(row[name] for name in COUNT_COLUMNS)] for row in rows), expected
    )
    assert all(row.kept is False for row in rows if row.base_failed)
    corpora.assert_conflicting_columns_preserved(rows)


def test_handles_missing_documents_or_profiles(spark):
    assert build_language_profiles(make_documents(spark, [])) == {}
    assert evaluate_quality(make_documents(spark, []), {}).collect() == []
    rows = sorted(
        evaluate_quality(
            make_documents(spark, [generate_text(1, 99), None]), {}
        ).collect()
    )
    assert [(row.kept, row.reference) for row in rows] == [(True, None), (False, None)]


def test_query_matches_reference_counts_and_agrees_with_quality_labels(spark):
    data_dir = get_data_dir("sf0.01")
    rows = queries.quality_verdicts(spark, data_dir).collect()
    texts = read_table_rows(spark, "documents", "doc_id", "text", folder=data_dir)
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in texts]
    assert_same_multiset(
        ([row.doc_id, *(row[name] for name in COUNT_COLUMNS)] for row in rows), expected
    )
    labels = dict(
        read_table_rows(spark, "labels", "doc_id", "quality", folder=data_dir)
    )
    for label in (0, 1):
        label_matches = [
            row.kept == label
            for row in rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert np.mean(label_matches) > 0.95

import random
import zlib
from dataclasses import replace
from itertools import combinations, cycle, islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from candlemill.llm import queries
from candlemill.llm.factorization import SparseExamples, Machine
from candlemill.llm.sampling import assign_fold
from candlemill.llm.toxicity import fit_toxicity, hashed_terms, score_toxicity
from tests.comparing import get_data_dir
from tests.llm import corpora
from tests.llm.corpora import (
    TABLES_DIR,
    assert_same_multiset,
    make_documents,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_predictions_and_gradients():
    rng = np.random.default_rng(0)
    model = Machine(np.arange(4), -0.5, rng.normal(size=4), rng.normal(size=(3, 4)))
    examples = SparseExamples(2, np.array([0, 0, 0]), np.array([0, 1, 3]))
    labels = np.array([1, 0])
    sample_weights = np.array([2, 1])
    interactions = sum(
        model.vectors[:, i] @ model.vectors[:, j] for i, j in combinations([0, 1, 3], 2)
    )
    log_odds = np.array([model.weights[[0, 1, 3]].sum() + interactions, 0]) - 0.5
    assert model.probabilities(examples) == pytest.approx(1 / (1 + np.exp(-log_odds)))

    loss, gradients = model.loss(examples, labels, sample_weights)
    for name in ("bias", "weights", "vectors"):
        delta = 1e-7 * rng.normal(size=np.shape(getattr(model, name)))
        perturbed_loss, _ = replace(model, **{name: getattr(model, name) + delta}).loss(
            examples, labels, sample_weights
        )
        assert perturbed_loss - loss == pytest.approx(
            np.sum(delta * getattr(gradients, name)), rel=1e-4
        )


def test_hashed_terms_are_case_insensitive_words_and_stems():
    text_indices, terms = hashed_terms(
        pa.array([b"Grumpiest, GRUMPIEST", b"grumpiness", b"", b"no on"])
    )
    term_sets = [set(terms[text_indices == i]) for i in range(4)]
    assert (
        list(map(len, term_sets)) == [8, 8, 0, 4]
        and len(term_sets[0] & term_sets[1]) == 4
    )


def test_frequent_term_threshold_is_one_percent():
    text_indices, _ = hashed_terms(pa.array([b"b" + b" a" * 99, b"b" + b" a" * 100]))
    assert np.bincount(text_indices).tolist() == [4, 3]


def test_learns_interaction_that_linear_model_cannot(spark):
    # Synthetic insults and group names. A text is toxic only if it contains one of each, not two of the same kind.
    insults = ["blorf", "snarg", "quux", "drell"]
    groups = ["zibs", "morps", "yarls", "feeps"]
    rng, texts = random.Random(0), []
    for doc_id in range(1800):
        pairs = [
            rng.sample(insults, 2),
            rng.sample(groups, 2),
            [rng.choice(insults), rng.choice(groups)],
        ]
        texts.append(" ".join([generate_text(doc_id, 6), *pairs[doc_id % 3]]))
    docs = make_documents(spark, texts)
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(1500)], LABEL_SCHEMA
    )

    def compute_accuracy(factors: int) -> float:
        rows = score_toxicity(
            docs.filter("doc_id >= 1500"), fit_toxicity(docs, labels, factors=factors)
        ).collect()
        return np.mean([(row.score >= 0.7) == (row.doc_id % 3 == 2) for row in rows])

    assert compute_accuracy(factors=8) > 0.97 and compute_accuracy(factors=0) < 0.75


def test_learns_interaction_with_large_vocabulary(spark):
    # Synthetic insults, group names and filler words. Each insult or group name is equally frequent in both classes.
    insults = ["blorf", "snarg", "quux", "drell"]
    groups = ["zibs", "morps", "yarls", "feeps"]
    rng = random.Random(0)
    vocabulary = ["".join(word) for word in product("acehijktuw", repeat=5)]
    texts = []
    rng.shuffle(vocabulary)
    filler = cycle(vocabulary)
    for doc_id in range(4600):
        pairs = [
            rng.sample(insults, 2),
            rng.sample(groups, 2),
            [rng.choice(insults), rng.choice(groups)],
        ]
        texts.append(
            " ".join(
                [*islice(filler, 25), *rng.sample(vocabulary, 10), *pairs[doc_id % 3]]
            )
        )
    docs = make_documents(spark, texts)
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(4000)], LABEL_SCHEMA
    )
    rows = score_toxicity(
        docs.filter("doc_id >= 4000"), fit_toxicity(docs, labels)
    ).collect()
    assert np.mean([(row.score >= 0.7) == (row.doc_id % 3 == 2) for row in rows]) > 0.97


def test_learns_single_word_signal_from_few_labels(spark):
    # Each toxic text contains one of these synthetic insults.
    insults = ["blorf", "snarg", "quux", "drell"]
    texts = [
        f"{generate_text(doc_id, 60)} {'' if doc_id % 5 else insults[doc_id % 4]}"
        for doc_id in range(400)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)], LABEL_SCHEMA
    )
    docs = make_documents(spark, texts)
    rows = score_toxicity(
        docs.filter("doc_id >= 100"), fit_toxicity(docs, labels)
    ).collect()
    assert {row.doc_id for row in rows if row.score >= 0.7} == set(range(100, 400, 5))


def test_downsampling_preserves_base_rate(spark):
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 100)) for doc_id in range(1000)], LABEL_SCHEMA
    )
    docs = make_documents(spark, ["the same words"] * 1000)
    assert score_toxicity(
        docs, fit_toxicity(docs, labels, max_rows=100)
    ).first().score == pytest.approx(0.1, abs=0.01)


def test_handles_edge_case_rows(spark):
    label_rows = [
        (4, 1),
        (4, 0),
        (5, 1),
        (1, 0),
        (2, 0),
        (6, None),
        (None, 1),
        (7, 0),
        (8, 7),
        (9, 0),
        (404, 1),
    ]
    docs = corpora.make_edge_case_documents(spark)
    labels = corpora.with_conflicting_columns(
        spark.createDataFrame(label_rows, LABEL_SCHEMA)
    )
    rows = score_toxicity(
        docs.withColumn("score", lit("stale")), fit_toxicity(docs, labels)
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(corpora.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4]
    corpora.assert_conflicting_columns_preserved(rows)


def test_handles_empty_inputs_and_single_class_labels(spark):
    docs = make_documents(spark, ["a b", "a c"])
    labels = spark.createDataFrame([(0, 0), (1, 0)], LABEL_SCHEMA)
    assert (
        score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).first().score == 0.5
    )
    assert score_toxicity(docs, fit_toxicity(docs, labels)).first().score < 0.2
    assert (
        score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).collect()
        == []
    )


def test_query_detects_held_out_toxic_documents(spark):
    data_dir = get_data_dir("sf0.1")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    labels = dict(read_table_rows(spark, "labels", "doc_id", "toxic", folder=data_dir))
    y_pred, y_true = np.array(
        [
            (row.predicted, labels[row[0]])
            for row in rows
            if row.held_out and row[0] in labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() > 0.9 and y_pred[y_true == 1].mean() > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = spark.read.parquet(f"{TABLES_DIR}/labels.parquet")
    flipped_labels = labels.withColumn(
        "toxic", when(assign_fold(3) == 1, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(f"{TABLES_DIR}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_multiset(
        *(
            queries.toxicity_scores(spark, data_dir).collect()
            for data_dir in (TABLES_DIR, str(tmp_path))
        )
    )

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from candlemill.llm import queries
from candlemill.llm.language import (
    fit_language_model,
    fit_svm,
    identify_languages,
    filter_by_language,
    char_ngram_features,
)
from candlemill.llm.sampling import assign_fold, sample_per_label
from tests.comparing import get_data_dir
from tests.llm import corpora
from tests.llm.corpora import (
    TABLES_DIR,
    assert_same_multiset,
    make_documents,
    generate_text,
    read_table_rows,
)

# Synthetic languages. The first two differ by one syllable, and the last belongs to no known language family.
SYLLABLES = {
    "es": "de la que os ar ción",
    "pt": "de la que os ar ção",
    "it": "di che gli zz one",
    "de": "sch ung ein keit ü",
    "zz": "日 本 語 の",
}


def make_labelled_documents(spark, seeds):
    rows = [
        (seed, generate_text(seed, 60, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]
    return spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_documents(spark, range(40)), max_rows=30)


def test_svm_maximizes_margin():
    features = np.array([[2.0, 1], [9, 1], [-2, 1], [-7, -3]] * 50)
    labels = np.array([1, 1, -1, -1] * 50)
    assert fit_svm(features, labels) == pytest.approx([0.5, 0], abs=0.01)


def test_pairwise_classifiers_compare_only_families_or_languages_within_a_family(model):
    assert (model.families.rivals, len(model.families.weights)) == (
        ["Germanic", "Romance", "zz"],
        3,
    )
    per_family = [
        (classifier.rivals, len(classifier.weights)) for classifier in model.languages
    ]
    assert per_family == [(["de"], 0), (["es", "it", "pt"], 3), (["zz"], 0)]


def test_distinguishes_similar_languages_on_unseen_texts(spark, model):
    rows = identify_languages(
        make_labelled_documents(spark, range(100, 130)), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_features_cover_full_text_and_do_not_leak_across_documents():
    batch_features = char_ngram_features(
        pa.array([b"ab", b"", b"x" * 99_999 + b"Cd", b"12"])
    )
    assert np.array_equal(
        batch_features[2], char_ngram_features(pa.array([b"x" * 99_999 + b"cd!"]))[0]
    )
    assert not np.array_equal(
        batch_features[2], char_ngram_features(pa.array([b"x" * 99_999 + b"ce"]))[0]
    )
    assert np.linalg.norm(batch_features, axis=1) == pytest.approx([1, 0, 1, 0])


def test_filter_keeps_confident_predictions_in_target_languages(spark, model):
    docs = make_documents(
        spark,
        [
            generate_text(1, 50, SYLLABLES["de"]),
            generate_text(1, 50, SYLLABLES["it"]),
            "1 + 1",
            None,
        ],
    )
    assert sorted(filter_by_language(docs, model).collect()) == docs.collect()[:2]
    assert [
        row.doc_id for row in filter_by_language(docs, model, wanted=["it"]).collect()
    ] == [1]
    assert filter_by_language(docs, model, min_score=0.99999).collect() == []


def test_handles_edge_case_rows(spark):
    docs = corpora.make_edge_case_documents(spark).withColumn("score", lit("stale"))
    rows = identify_languages(docs, fit_language_model(docs)).collect()
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (("en", "de") if has_letter else ("und",))
            and 0 <= row.score <= has_letter
        )
    corpora.assert_conflicting_columns_preserved(rows)


def test_handles_one_or_zero_training_languages(spark):
    docs = make_documents(spark, ["abc"])
    assert identify_languages(docs, fit_language_model(docs)).first().lang_pred == "en"
    untrained_model = fit_language_model(make_documents(spark, ["abc"], lang=None))
    assert identify_languages(docs, untrained_model).first().lang_pred == "und"
    assert (
        identify_languages(docs.limit(0), fit_language_model(docs.limit(0))).collect()
        == []
    )


def test_sample_is_bounded_and_keeps_rare_labels_regardless_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 3, 'rare', 'usual') AS label", "least(id, 6000) AS key"
    )
    sample = sample_per_label(df, "key", 40).collect()
    assert sorted(row.label for row in sample) == ["rare"] * 3 + ["usual"] * 40
    assert_same_multiset(
        sample_per_label(df.repartition(5), "key", 40).collect(), sample
    )


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    rows = queries.document_languages(spark, data_dir).collect()
    labels = dict(
        read_table_rows(spark, "documents", "doc_id", "lang", folder=data_dir)
    )
    assert_same_multiset(
        (row[:2] for row in rows),
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = spark.read.parquet(f"{TABLES_DIR}/documents.parquet")
    relabelled = docs.withColumn(
        "lang", when(assign_fold(4) == 2, "xx").otherwise(col("lang"))
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_multiset(
        *(
            queries.document_languages(spark, data_dir).collect()
            for data_dir in (TABLES_DIR, str(tmp_path))
        )
    )

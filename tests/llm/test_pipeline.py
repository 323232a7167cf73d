import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.llm.tokens import ID_TYPE, default_tokenizer
from candlemill.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    TABLES_DIR,
    assert_same_multiset,
    make_documents,
    generate_text,
)


def decode_documents(chunks) -> dict[int, str]:
    token_ids_by_doc: dict[int, list] = {}
    for row in sorted(chunks):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text(1, 3000)
    question = generate_text(2, 12)
    unique_text = generate_text(3, 40)
    texts = [
        original,
        "12 + 34",
        original.upper(),
        f"{unique_text}|{original[:300]}",
        f"{generate_text(4, 30)} {question}",
        None,
    ]
    docs = make_documents(spark, texts).withColumns(
        {"source": lit("web"), "n_chars": length("text").cast("long")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert decode_documents(corpus_pipeline.run(spark, str(tmp_path)).collect()) == {
        0: original,
        3: f"{unique_text}|",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, name, stage):
    docs = materialize(
        corpora.make_edge_case_documents(spark).withColumn(
            "n_chars", length("text").cast("long")
        )
    )
    result = stage(spark, docs, TABLES_DIR)
    rows = result.collect()
    assert -5 in {row.doc_id for row in rows}
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        corpora.assert_conflicting_columns_preserved(rows)
    assert stage(spark, docs.limit(0), TABLES_DIR).collect() == []


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a loss made up for the test")

    docs = spark.read.parquet(f"{TABLES_DIR}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, docs.mapInArrow(fail_first_attempt, docs.schema), TABLES_DIR)
        )
    assert_same_multiset(
        docs.collect(), corpus_pipeline.run(spark, TABLES_DIR).collect()
    )

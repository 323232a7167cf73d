"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <new output folder>

Every stage takes `(spark, docs, sf_dir)`. Its output is materialized as Parquet in shared storage and read
back by the next stage, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from candlemill.llm import decontamination, language, packing, repeats, simhash, tokens
from candlemill.llm.tables import read_corpus, read_input
from candlemill.session import build_session
from candlemill.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the `lang` labels and drop documents with no letters or no confident prediction.

    Unlabeled rows are scored like any other. If no row is labeled, no language can be identified and all are dropped.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs), min_score=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates, including exact duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans repeating at least 100 bytes of earlier text, drop emptied documents and recompute `n_chars`."""
    deduplicated = repeats.remove_repeats(docs, min_bytes=100)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, read_input(spark, sf_dir, "benchmark"), window=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a 2048-token sequence."""
    chunks = tokens.token_pieces(
        docs, tokens.default_tokenizer(), capacity=2048, end_id=0
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), capacity=2048
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` in order on the `documents` table in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument("tables")
    parser.add_argument("out")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.tables)).write.parquet(
        arguments.out
    )

"""Queries that apply each text operator to a full table with production settings. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring_index,
)

from candlemill.llm import (
    decontamination,
    language,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    tokens,
    toxicity,
    url_filter,
    warc,
)
from candlemill.llm.rows import encode_utf8
from candlemill.llm.sampling import assign_fold
from candlemill.llm.tables import read_corpus, read_input
from candlemill.sources.scratch import materialize, create_scratch_folder

URL_RULES = """
    SELECT * FROM VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
    AS rules(host, path, verdict)
"""

# DuckDB SQL equivalent of `url_verdicts` that checks every rule against every page.
URL_VERDICTS_SQL = f"""
    WITH rules AS ({URL_RULES}),
    urls AS (
        SELECT
            row_number() OVER () AS place,
            page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rules.host || rules.path) DESC) = 1
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language profile, and pass/fail flags."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.build_language_profiles(docs)).drop(
        "text", "lang"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page. Pages that match no rule are allowed."""
    verdicts = url_filter.apply_url_rules(
        read_input(spark, data_dir, "pages").select("page_id", "url"),
        spark.sql(URL_RULES),
    )
    return verdicts.drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_input(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group at Hamming radius 3."""
    groups = simhash.near_duplicate_groups(
        read_corpus(spark, data_dir), shingle=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100 bytes or more, with a digest of the rest."""
    deduplicated = repeats.find_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = tokens.token_pieces(
        read_corpus(spark, data_dir),
        tokens.default_tokenizer(),
        capacity=2048,
        end_id=0,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", assign_fold(4).eqNullSafe(2).alias("held_out")
    )
    return language.identify_languages(
        docs, language.fit_language_model(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read the records back, resolving revisits to their original responses."""
    archive_dir = create_scratch_folder(spark)
    warc.write_archive(
        read_input(spark, data_dir, "pages"), archive_dir, revisit_bytes=0
    )
    records = warc.read_archive(spark, archive_dir).withColumn(
        "size", octet_length("payload").cast("long")
    )
    records = materialize(records.drop("payload", "url"))
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("refers_to"), col("page_id").alias("original"), "size"
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop("size")
        .join(originals, "refers_to", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        col("size").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original").alias("refers_to"),
        "file",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a model fit on `labels` and flag scores >= 0.7. A third of the documents are `held_out`."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", assign_fold(3).eqNullSafe(1).alias("held_out")
    )
    labels = read_input(spark, data_dir, "labels").filter(assign_fold(3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 16 shards balanced by byte size. `slot` is a document's position in its shard."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", "text", crc32(encode_utf8("text")).alias("text_crc32")
    )
    return sharding.assign_shards(
        docs, sharding.SlotMapStore(spark, create_scratch_folder(spark)), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )

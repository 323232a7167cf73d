"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
TABLES_DIR = get_data_dir("sf0.001")

# Names that collide with the operators' internal helper columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "found",
    "content",
    "start",
    "rank",
    "key",
    "label",
    "tie",
    "count",
    "a.b c",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu ran ste vi wo zu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], lang: str | None = "en"
) -> DataFrame:
    return spark.createDataFrame(
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and an ID collision."""
    shared_text = generate_text(1, 80)
    return [
        (-5, generate_text(2, 60), "en"),
        (1, None, "en"),
        (2, "", None),
        (3, " \t\n\r\n", "en"),
        (4, shared_text, "en"),
        (4, shared_text, "en"),
        (5, shared_text, None),
        (6, f"{generate_text(3, 20)} {shared_text}", "de"),
        (6, generate_text(4, 70), "de"),
        (None, f"{shared_text} é {generate_text(5, 30)}", "de"),
        (None, None, None),
        (
            7,
            "ÉTÉ İstanbul 日本語\u00a0😀 \x00 \u2028 A\x1fB <|endoftext|> x  \n\n y's",
            "de",
        ),
        (8, "-" * 5000, "en"),
        (9, "12 34", "en"),
        (2**62, generate_text(6, 120_000), "en"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_same_multiset(actual, expected) -> None:
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"


def read_table_rows(
    spark: SparkSession, table: str, *columns: str, folder: str = TABLES_DIR
) -> list[tuple]:
    return [
        tuple(row)
        for row in spark.read.parquet(f"{folder}/{table}.parquet")
        .select(*columns)
        .collect()
    ]

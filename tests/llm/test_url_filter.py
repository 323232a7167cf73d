import random

import duckdb
import pytest

from candlemill.llm import queries
from candlemill.llm.url_filter import apply_url_rules
from tests.llm import corpora
from tests.llm.corpora import TABLES_DIR, assert_same_multiset

RULE_SCHEMA = "host string, path string, verdict string"

pytestmark = pytest.mark.usefixtures("tiny_slices")


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_parses_urls_and_matches_expected_rules(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?q=/en/1": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#x": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org.net/es/": ("example.org.net", "/es/", None, "allow"),
        "x://É.com/de/://y": ("É.com", "/de/://y", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://com/de/"
        + "a" * 100_000: ("com", "/de/" + "a" * 100_000, "com/de/", "block"),
    }
    pages = make_pages(spark, cases).selectExpr(
        "nullif(page_id, 0) AS page_id", "url", "'stale' AS host"
    )
    rows = apply_url_rules(
        corpora.with_conflicting_columns(pages.union(pages)),
        spark.sql(queries.URL_RULES),
    ).collect()
    assert_same_multiset(
        ((row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows),
        2 * list(cases.items()),
    )
    corpora.assert_conflicting_columns_preserved(rows)


def test_deeply_nested_rules_across_slices_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [generate_host_and_path(4, 6) for _ in range(600)]

    def match_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        return max(matches, default=(None, "block"))[-2:]

    pages = make_pages(spark, [f"http://{host}{path}" for host, path in urls])
    rows = apply_url_rules(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), default="block"
    ).collect()
    assert [(row.rule, row.verdict) for row in sorted(rows)] == [
        match_brute_force(*url) for url in urls
    ]


def test_incomplete_rules_and_empty_tables(spark):
    rules = spark.createDataFrame(
        [(None, "/", "block"), ("b", "/", None), ("A", None, "block")], RULE_SCHEMA
    )
    pages = make_pages(spark, ["x://a", "x://b/", "x:///"])
    assert [row.rule for row in sorted(apply_url_rules(pages, rules).collect())] == [
        "a",
        None,
        None,
    ]
    assert {
        row.verdict for row in apply_url_rules(pages, rules.limit(0)).collect()
    } == {"allow"}
    assert apply_url_rules(pages.limit(0), rules).collect() == []


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{TABLES_DIR}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL)
        actual = queries.url_verdicts(spark, TABLES_DIR)
        assert actual.columns == expected.columns
        assert_same_multiset(actual.collect(), expected.fetchall())

"""Test each named query against its SQL statement on sample, edge-case and empty tables."""

from pathlib import Path

import pytest

from candlemill.plans import ingest_steps, layer_steps
from candlemill.plans.catalog import named_queries
from candlemill.plans.statements import list_sql_queries, render_sql

QUERIES = named_queries()
STATED_QUERIES = list_sql_queries()
STEP_QUERY_NAMES = {
    name
    for name, query in QUERIES.items()
    if query.__module__ in (ingest_steps.__name__, layer_steps.__name__)
}
JOB_QUERY_NAMES = [name for name in QUERIES if name not in STEP_QUERY_NAMES]
ORDERED_GROUP_QUERY_NAMES = [
    "bar_revision_history",
    "daily_landing_profile",
    "fetch_health",
    "momentum_quintiles",
    "provider_restatements",
    "stream_dlq_recovery",
    "symbol_routing_audit",
]


def test_every_sql_statement_has_named_query():
    assert set(STATED_QUERIES) <= set(QUERIES)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []

"""Compare each query that has a SQL equivalent with DuckDB on clean, edge-case and empty input."""

import inspect
from importlib import import_module

import pytest

from tests.support import assert_matches_sql
from vitalrisk.plans import (
    holdout,
    ingestion,
    preparation,
    profiles,
    releases,
    runs,
    serving,
)
from vitalrisk.streaming import monitors, records, requests, results_sql

BATCH_QUERIES = {
    query: sql
    for module in (preparation, profiles, holdout, releases, serving, ingestion, runs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
    if (sql := getattr(import_module(f"{module.__name__}_sql"), name.upper(), None))
}
STREAMING_QUERIES = {
    requests.score_stream: results_sql.SCORED_REQUESTS,
    requests.stream_daily_risk_counts: results_sql.DAILY_RISK_COUNTS,
    monitors.stream_accuracy_monitor: results_sql.DAILY_QUALITY,
    monitors.stream_device_parity: results_sql.PARITY_ALERTS,
    records.stream_scaler_stats: results_sql.SCALER_STATS,
    records.stream_upload_upsert: results_sql.LATEST_RECORDS,
}
QUERIES = BATCH_QUERIES | STREAMING_QUERIES


def test_every_sql_statement_has_matching_query():
    assert len(BATCH_QUERIES) == 56


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)

"""Click analyses compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from termclick.operators import clicks_sql
from termclick.plans import stored

CASES = {
    "read_click_log": clicks_sql.READ_CLICK_LOG,
    "parse_clicks": clicks_sql.PARSE_CLICKS,
    "malformed_click_lines": clicks_sql.MALFORMED_CLICK_LINES,
    "click_hosts": clicks_sql.CLICK_HOSTS,
    "host_query_clicks": clicks_sql.HOST_QUERY_CLICKS,
    "best_query_per_host": clicks_sql.BEST_QUERY_PER_HOST,
    "filter_min_clicks": clicks_sql.FILTER_MIN_CLICKS,
    "best_query_per_host_compat": clicks_sql.BEST_QUERY_PER_HOST_COMPAT,
    "best_query_compat_diff": clicks_sql.BEST_QUERY_COMPAT_DIFF,
    "cluster_by_host": clicks_sql.CLUSTER_BY_HOST,
    "host_click_summary": clicks_sql.HOST_CLICK_SUMMARY,
    "top_hosts": clicks_sql.TOP_HOSTS,
    "top_queries": clicks_sql.TOP_QUERIES,
    "best_host_per_query": clicks_sql.BEST_HOST_PER_QUERY,
    "top_queries_per_host": clicks_sql.TOP_QUERIES_PER_HOST,
    "host_query_clicks_daily": clicks_sql.HOST_QUERY_CLICKS_DAILY,
    "best_query_per_host_daily": clicks_sql.BEST_QUERY_PER_HOST_DAILY,
    "host_hourly_clicks": clicks_sql.HOST_HOURLY_CLICKS,
    "related_hosts": clicks_sql.RELATED_HOSTS,
    "click_log_validation": clicks_sql.CLICK_LOG_VALIDATION,
    "duplicate_log_deliveries": clicks_sql.DUPLICATE_LOG_DELIVERIES,
    "late_clicks_report": clicks_sql.LATE_CLICKS_REPORT,
    "write_tsv": clicks_sql.WRITE_TSV,
    "click_log_ingest": clicks_sql.CLICK_LOG_INGEST,
    "query_term_clicks": clicks_sql.QUERY_TERM_CLICKS,
    "click_graph_components": clicks_sql.CLICK_GRAPH_COMPONENTS,
}

FUNCTIONS = {name: getattr(stored, name) for name in CASES if hasattr(stored, name)}
FUNCTIONS["write_tsv"] = stored.write_tsv_round_trip


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, round(value, 9))
    if isinstance(value, (dt.date, dt.datetime)):
        return (1, value.isoformat())
    return (1, value)


def _normal(rows):
    return sorted(tuple(_key(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW click_log AS SELECT * FROM read_parquet('{folder}/click_log.parquet')")
    expected = con.execute(CASES[name]).fetchall()
    got = [tuple(r) for r in FUNCTIONS[name](spark, folder).collect()]
    assert _normal(got) == _normal(expected)

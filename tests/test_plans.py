"""Physical plans: Python runs only in the archive reader, and filters reach the scan."""

from __future__ import annotations

import re

import pytest

from termclick.plans import stored

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "host_query_clicks",
        "best_query_per_host",
        "best_query_per_host_compat",
        "top_queries_per_host",
        "host_hourly_clicks",
        "click_log_validation",
        "related_hosts",
    ],
)
def test_click_queries_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(stored, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES + ("MapInArrow",))


ARCHIVE_STEPS = {"plan_chunks", "_inflate_chunk_rows"}


def test_document_frequency_uses_python_only_to_decode_archives(spark, sf001):
    plan = plan_of(stored.document_frequency(spark, sf001))
    steps = set(re.findall(r"MapInArrow (\w+)\(", plan))
    assert steps == ARCHIVE_STEPS
    assert not any(node in plan for node in PYTHON_NODES)


def test_click_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(stored.host_query_clicks(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan


def test_best_query_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_of(stored.best_query_per_host(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_compatible_ranking_keeps_few_rows_per_task_and_counts_clicks_once(spark, sf001):
    best = stored.best_query_per_host_compat(spark, sf001)
    best.collect()
    plan = plan_of(best)
    assert "WindowGroupLimit" in plan
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("name", ["term_idf", "document_tfidf"])
def test_term_weights_start_from_stored_documents(spark, sf001, name):
    assert "MapInArrow" not in plan_of(getattr(stored, name)(spark, sf001))

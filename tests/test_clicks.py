"""Click line parsing, hosts and best queries on hand-derived cases."""

from __future__ import annotations

import datetime as dt

import pytest
from result_rows import rows
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from termclick.operators import clicks as C

LINE_SCHEMA = "log_file string, line_no bigint, line string"


def lines(spark, texts, log_file="clicklog/2026-11-02/12/node01-000-00000.tsv"):
    return spark.createDataFrame([(log_file, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_valid_lines_split_into_query_and_url(spark):
    df = lines(spark, ["q\tu\textra", "\tu", "q\t\tx", '"a b\tu'])
    got = [(r.query, r.url) for r in C.parse_clicks(df, on_malformed=C.DROP).orderBy("line_no").collect()]
    assert got == [("q", "u"), ("", "u"), ("q", ""), ('"a b', "u")]


MALFORMED = ["q", "q\t", "q\t\t", "\t", "", "   "]


def test_malformed_lines_are_dropped_or_quarantined(spark):
    df = lines(spark, ["ok\tu"] + MALFORMED)
    assert C.parse_clicks(df, on_malformed=C.DROP).count() == 1
    assert sorted(r.line for r in C.malformed_click_lines(df).collect()) == sorted(MALFORMED)


def test_null_line_is_malformed(spark):
    df = spark.createDataFrame([("f", 1, None), ("f", 2, "q\tu")], LINE_SCHEMA)
    assert C.parse_clicks(df, on_malformed=C.DROP).count() == 1
    assert C.malformed_click_lines(df).count() == 1


def test_fail_mode_raises_on_a_malformed_line(spark):
    df = lines(spark, ["ok\tu", "broken"])
    with pytest.raises((PySparkException, CapturedException), match="malformed click log line"):
        C.parse_clicks(df).collect()


HOSTS = {
    "http://example.com/a?b#c": "example.com",
    "http://example.com?x=1": "example.com",
    "https://WWW.Example.com:8080/x": "WWW.Example.com:8080",
    "http://u:p@example.com/": "u:p@example.com",
    "http://[::1]:80/": "[::1]:80",
    "http://пример.рф/я": "пример.рф",
    "example.com/path": "example.com",
    "//cdn.example.com/x": "cdn.example.com",
    "http:/example.com/x": "example.com",
    "example.com:8080/x": "8080",
    "/docs/page": "docs",
    "mailto:a@example.com": "a@example.com",
    "file:///etc/hosts": "",
    "?q=1": "",
    "": "",
}


def test_hosts_are_raw_authorities(spark):
    df = lines(spark, [f"q\t{u}\textra" for u in HOSTS])
    got = {r.url: r.host for r in C.click_hosts(df).collect()}
    assert got == HOSTS


def test_click_time_needs_exact_form_and_real_time(spark):
    df = lines(
        spark,
        [
            "q\tu\t2026-11-02T12:40:21Z",
            "q\tu\t2026-02-30T12:00:00Z",
            "q\tu\t2026-11-02T24:00:00Z",
            "q\tu\t1793622021",
            "q\tu\t2026-11-02 12:40:21",
            "q\tu",
            "q\tu\t2026-11-02T12:40:21Z\tsrc=app",
        ],
    )
    got = [r.click_time for r in C.parsed_clicks(df).orderBy("line_no").collect()]
    t = dt.datetime(2026, 11, 2, 12, 40, 21)
    assert got == [t, None, None, None, None, None, t]


# The 34 clicks of the best-query cases: host -> [(query, clicks)].
CASES = {
    "a": [("apple", 3), ("banana", 2), ("cherry", 1)],
    "b": [("apple", 2), ("zebra", 5)],
    "c": [("solo", 4)],
    "d": [("ant", 2), ("bee", 2), ("cat", 1)],
    "e": [("", 2), ("kiwi", 3), ("lime", 1)],
    "f": [("x", 1), ("y", 1)],
    "g": [("Ａ", 2), ("\U0001f600", 2)],
}


@pytest.fixture()
def case_counts(spark):
    clicks = [(h, q) for h, qs in CASES.items() for q, n in qs for _ in range(n)]
    assert len(clicks) == 34
    df = spark.createDataFrame(clicks, "host string, query string")
    return C.host_query_clicks(df)


def test_true_best_query(case_counts):
    assert rows(C.best_query_per_host(case_counts)) == [
        ("a", "apple", 3), ("b", "zebra", 5), ("c", "solo", 4), ("d", "ant", 2),
        ("e", "kiwi", 3), ("f", "x", 1), ("g", "Ａ", 2),
    ]
    assert [h for h, _, _ in rows(C.best_query_per_host(case_counts, 3))] == ["a", "b", "c", "e"]


def test_compatible_best_query(case_counts):
    assert rows(C.best_query_per_host_compat(case_counts)) == [
        ("a", "apple", 2), ("b", "apple", 1), ("d", "ant", 1), ("e", "", 2), ("g", "Ａ", 1),
    ]
    assert [h for h, _, _ in rows(C.best_query_per_host_compat(case_counts, 2))] == ["a", "e"]
    with_zero = rows(C.best_query_per_host_compat(case_counts, 0))
    assert ("c", "", 0) in with_zero and ("f", "", 0) in with_zero


def test_compat_diff_lists_changed_hosts(case_counts):
    got = rows(C.best_query_compat_diff(case_counts))
    assert [r[0] for r in got] == ["b", "c", "e", "f"]
    assert got[1] == ("c", "solo", 4, None, None)


def test_raising_threshold_only_removes_rows(case_counts):
    previous = set(rows(C.best_query_per_host(case_counts, 0)))
    for m in range(1, 7):
        current = set(rows(C.best_query_per_host(case_counts, m)))
        assert current <= previous
        previous = current


def test_rankings(case_counts):
    top = rows(C.top_queries_per_host(case_counts, 2))
    assert [r for r in top if r[0] == "d"] == [("d", 1, "ant", 2), ("d", 2, "bee", 2)]
    assert rows(C.top_hosts(case_counts, 3)) == [(1, "b", 7), (2, "a", 6), (3, "e", 6)]
    summary = {h: (c, d, s) for h, c, d, s in rows(C.host_click_summary(case_counts))}
    assert summary["b"] == (7, 2, 5 / 7)
    best_host = dict((q, h) for q, h, _ in rows(C.best_host_per_query(case_counts)))
    assert best_host["apple"] == "a"


def test_cluster_by_host_layout(spark):
    clicks = [(h, q) for h, qs in CASES.items() for q, n in qs for _ in range(n)]
    df = spark.createDataFrame(clicks, "host string, query string")
    laid = C.cluster_by_host(df, 3)
    parts = laid.rdd.glom().collect()
    seen = {}
    for i, part in enumerate(parts):
        keys = [(r.host, r.query) for r in part]
        assert keys == sorted(keys)
        for r in part:
            assert seen.setdefault(r.host, i) == i
        by_host = {}
        for r in part:
            by_host.setdefault(r.host, []).append(r.pos)
        for positions in by_host.values():
            assert positions == list(range(1, len(positions) + 1))


def test_query_terms(spark):
    df = spark.createDataFrame(
        [("h", "Red red shoes"), ("h", "red shoes"), ("k", "red shoes"), ("k", "123"), ("k", "")],
        "host string, query string",
    )
    got = rows(C.query_term_clicks(df))
    assert got == [("red", 3, 2), ("shoes", 3, 2)]


def test_approx_distinct_queries_counts_the_empty_query(spark):
    df = spark.createDataFrame(
        [("h", ""), ("h", ""), ("k", ""), ("k", "a"), ("k", "b")], "host string, query string"
    )
    assert rows(C.approx_distinct_queries_per_host(df)) == [("h", 1.0), ("k", 3.0)]


def test_with_host_adds_the_authority(spark):
    df = spark.createDataFrame([(u,) for u in HOSTS], "url string")
    assert {r.url: r.host for r in C.with_host(df).collect()} == HOSTS


def test_click_time_rejects_impossible_days(spark):
    df = lines(
        spark,
        ["q\tu\t2024-02-29T00:00:00Z", "q\tu\t2026-02-29T00:00:00Z", "q\tu\t2026-04-31T10:00:00Z", "q\tu\t2026-13-01T10:00:00Z"],
    )
    got = [r.click_time for r in C.parsed_clicks(df).orderBy("line_no").collect()]
    assert got == [dt.datetime(2024, 2, 29), None, None, None]


def test_fail_mode_fails_when_only_rows_are_counted(spark):
    with pytest.raises((PySparkException, CapturedException), match="malformed click log line"):
        C.parse_clicks(lines(spark, ["q\tu", "broken"])).count()


def test_click_time_with_a_carriage_return_is_none(spark):
    df = lines(spark, ["q\thttp://h/\t2026-11-02T10:00:00Z\r"])
    assert C.parsed_clicks(df).first()["click_time"] is None


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = lines(spark, ["q\thttp://h/\t2026-03-29T01:30:00Z", "q\thttp://h/\t2026-03-29T02:30:00Z", "q\thttp://h/\t2026-03-29T03:30:00Z"])
        got = rows(C.host_hourly_clicks(C.parsed_clicks(df)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("h", dt.datetime(2026, 3, 29, hour), 1) for hour in (1, 2, 3)]

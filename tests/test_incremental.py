"""Batch-by-batch maintenance: same result as one batch run, and batches applied once."""

from __future__ import annotations

import datetime as dt

from archive_files import archive_tables, encode_archive
from result_rows import rows

from termclick.operators import clicks as C
from termclick.operators.terms import document_frequency
from termclick.plans import incremental
from termclick.sources.archive import read_archive

ARCHIVES = {
    "corpus/crawl=2026-11-01/a.z": encode_archive(["red fox", "red dog", ""]),
    "corpus/crawl=2026-11-01/a-copy.z": encode_archive(["red fox", "red dog", ""]),
    "corpus/crawl=2026-11-03/b.z": encode_archive(["blue fox", "Red"]),
}


def test_document_frequency_incremental_matches_full_run(spark, tmp_path):
    data, index = archive_tables(spark, ARCHIVES)
    expected = rows(document_frequency(read_archive(data, index)))
    store = str(tmp_path / "store")
    # First only the earlier crawl, as if the run stopped there.
    first = {k: v for k, v in ARCHIVES.items() if "2026-11-01" in k}
    d1, i1 = archive_tables(spark, first)
    incremental.document_frequency_incremental(spark, d1, i1, store)
    got = rows(incremental.document_frequency_incremental(spark, data, index, store))
    assert got == expected
    again = rows(incremental.document_frequency_incremental(spark, data, index, store))
    assert again == expected


def test_best_query_incremental_matches_full_run(spark, tmp_path):
    t1, t2 = dt.datetime(2026, 11, 2, 13, 5), dt.datetime(2026, 11, 2, 14, 5)
    # Made-up click log rows in three deliveries (one without ingestion time).
    raw = [
        ("f1", 1, "apple\thttp://a.test/", None),
        ("f1", 2, "pear\thttp://a.test/", None),
        ("f2", 1, "pear\thttp://a.test/", t1),
        ("f2", 2, "pear\thttp://b.test/", t1),
        ("f2", 3, "broken line", t1),
        ("f3", 1, "apple\thttp://a.test/", t2),
        ("f3", 2, "apple\thttp://a.test/", t2),
    ]
    lines = spark.createDataFrame(raw, "log_file string, line_no bigint, line string, ingested_at timestamp_ntz")
    store = str(tmp_path / "store")
    got = rows(incremental.best_query_incremental(spark, lines, store))
    counts = C.host_query_clicks(C.parsed_clicks(lines, on_malformed=C.DROP))
    assert got == rows(C.best_query_per_host(counts)) == [("a.test", "apple", 3), ("b.test", "pear", 1)]
    assert rows(incremental.latest_counts(spark, store)) == rows(counts)
    assert rows(incremental.best_query_incremental(spark, lines, store)) == got
    quarantined = incremental.malformed_lines(spark, store).select("line").collect()
    assert [r.line for r in quarantined] == ["broken line"]


def test_later_deliveries_without_a_time_are_counted(spark, tmp_path):
    # Made-up click log rows: a second file, also without ingestion time, overturns the first one's best query.
    first = [("f1", 1, "apple\thttp://a.test/", None), ("f1", 2, "fig\thttp://b.test/", None)]
    later = [("f2", n, "pear\thttp://a.test/", None) for n in (1, 2)]
    schema, store = "log_file string, line_no bigint, line string, ingested_at timestamp_ntz", str(tmp_path / "store")
    incremental.best_query_incremental(spark, spark.createDataFrame(first, schema), store)
    both = spark.createDataFrame(first + later, schema)
    for _ in range(2):
        got = rows(incremental.best_query_incremental(spark, both, store))
        assert got == [("a.test", "pear", 2), ("b.test", "fig", 1)]
    assert rows(incremental.best_query_incremental(spark, both, store, min_clicks=2)) == [("a.test", "pear", 2)]


def test_archives_that_join_an_applied_crawl_are_counted_once(spark, tmp_path):
    store = str(tmp_path / "store")
    first = dict(list(ARCHIVES.items())[:1])
    incremental.document_frequency_incremental(spark, *archive_tables(spark, first), store)
    data, index = archive_tables(spark, ARCHIVES)
    for _ in range(2):
        got = rows(incremental.document_frequency_incremental(spark, data, index, store))
        assert got == rows(document_frequency(read_archive(data, index)))
        record = rows(incremental.applied_archives(spark, store))
        assert [(path[-8:], documents, added) for path, documents, added in record] == [
            ("a-copy.z", 3, 4),
            ("1-01/a.z", 3, 4),
            ("1-03/b.z", 2, 3),
        ]


def test_merged_runs_hold_one_row_for_each_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_RUNS", 2)
    data, index = archive_tables(spark, ARCHIVES)
    terms, clicks = str(tmp_path / "terms"), str(tmp_path / "clicks")
    for n in range(1, 4):  # one archive more each time; the third run makes the store merge
        some = archive_tables(spark, dict(list(ARCHIVES.items())[:n]))
        got = rows(incremental.document_frequency_incremental(spark, *some, terms))
        assert got == rows(document_frequency(read_archive(*some)))
        assert len(incremental.live_runs(spark, terms)) == (n if n < 3 else 1)
    stored = incremental._runs(spark, terms, "terms", incremental.TERMS_SCHEMA)
    assert rows(stored) == got and incremental.merge_term_runs(spark, terms) == []
    assert rows(incremental.document_frequency_incremental(spark, data, index, terms)) == got
    assert incremental.applied_archives(spark, terms).count() == 3

    # Made-up click log rows, a file for each run; in the last one another query becomes the best.
    schema = "log_file string, line_no bigint, line string, ingested_at timestamp_ntz"
    raw = [("f1", 1, "pear\thttp://a.test/", None), ("f2", 1, "broken line", None), ("f3", 1, "fig\thttp://a.test/", None), ("f4", 1, "fig\thttp://a.test/", None)]
    for n in range(1, 5):
        lines = spark.createDataFrame(raw[:n], schema)
        counts = C.host_query_clicks(C.parsed_clicks(lines, on_malformed=C.DROP))
        assert rows(incremental.best_query_incremental(spark, lines, clicks)) == rows(C.best_query_per_host(counts))
        assert rows(incremental.latest_counts(spark, clicks)) == rows(counts)
    assert len(incremental.live_runs(spark, clicks)) == 2
    assert incremental.malformed_lines(spark, clicks).count() == 1

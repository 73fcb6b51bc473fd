"""Whole jobs on small inputs built in a temporary folder."""

from __future__ import annotations

import gzip
import os
from datetime import datetime

import pytest
from archive_files import archive_tables, encode_archive, write_archive_files
from result_rows import rows

from termclick.operators.clicks import MalformedLineError
from termclick.plans import jobs
from termclick.sources.archive import MissingIndexError

# Made-up click log lines for the tests.
CLEAN_LOG = [
    "apple\thttp://a.test/x\t2026-11-02T12:00:00Z",
    "apple\thttp://a.test/y",
    "banana\thttp://a.test/",
    "zebra\thttps://B.test:8080/",
    "zebra\thttps://B.test:8080/\t1793622021",
    "\thttp://c.test/",
]


def write_log(folder, name, lines, compress=False):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if compress else data)


def part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def read_lines_in_name_order(folder):
    out = []
    for name in part_files(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_best_query_job_writes_sorted_output(spark, tmp_path):
    src = str(tmp_path / "in")
    write_log(src, "2026-11-02/12/a.tsv", CLEAN_LOG[:3])
    write_log(src, "2026-11-02/13/b.tsv.gz", CLEAN_LOG[3:], compress=True)
    out = str(tmp_path / "out")
    got = rows(jobs.best_query_job(spark, src, out))
    assert got == [("B.test:8080", "zebra", 2), ("a.test", "apple", 2), ("c.test", "", 1)]
    assert read_lines_in_name_order(out) == ["B.test:8080\tzebra\t2", "a.test\tapple\t2", "c.test\t\t1"]
    with pytest.raises(jobs.OutputExistsError):
        jobs.best_query_job(spark, src, out)


def test_best_query_job_compat(spark, tmp_path):
    src = str(tmp_path / "in")
    write_log(src, "a.tsv", CLEAN_LOG)
    got = rows(jobs.best_query_job_compat(spark, src, str(tmp_path / "out")))
    assert got == [("a.test", "apple", 1)]


def test_malformed_line_fails_before_writing(spark, tmp_path):
    src = str(tmp_path / "in")
    write_log(src, "a.tsv", CLEAN_LOG + ["no tab here"])
    out = str(tmp_path / "out")
    with pytest.raises(MalformedLineError, match="a.tsv"):
        jobs.best_query_job(spark, src, out)
    assert not os.path.exists(out)


def test_lenient_job_quarantines_malformed_lines(spark, tmp_path):
    src = str(tmp_path / "in")
    bad = ["no tab here", "q\t", "", "no tab here"]
    write_log(src, "a.tsv", CLEAN_LOG + bad)
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "quarantine")
    got = rows(jobs.best_query_job_lenient(spark, src, out, quarantine))
    assert got == [("B.test:8080", "zebra", 2), ("a.test", "apple", 2), ("c.test", "", 1)]
    assert sorted(r.value for r in spark.read.text(quarantine).collect()) == sorted(bad)


ARCHIVES = {
    "corpus/crawl=2026-11-01/a.z": encode_archive(["The cat", "the dog", ""]),
    "corpus/crawl=2026-11-02/b.z": encode_archive(["cat cat bird"]),
}


def test_document_frequency_job(spark, tmp_path):
    src = str(tmp_path / "in")
    write_archive_files(src, ARCHIVES)
    out = str(tmp_path / "out")
    got = rows(jobs.document_frequency_job(spark, src, out, bytes_per_task=16))
    assert got == [("bird", 1), ("cat", 2), ("dog", 1), ("the", 2)]
    assert read_lines_in_name_order(out) == ["bird\t1", "cat\t2", "dog\t1", "the\t2"]


def test_document_frequency_job_fails_on_missing_index(spark, tmp_path):
    src = str(tmp_path / "in")
    write_archive_files(src, {**ARCHIVES, "corpus/crawl=2026-11-03/c.z": (b"xx", None)})
    out = str(tmp_path / "out")
    with pytest.raises(MissingIndexError, match="c.z"):
        jobs.document_frequency_job(spark, src, out)
    assert not os.path.exists(out)


def test_archive_to_table_replaces_covered_crawls(spark, tmp_path):
    data, index = archive_tables(spark, ARCHIVES)
    target = str(tmp_path / "docs")
    first = rows(jobs.archive_to_table(spark, data, index, target))
    again = rows(jobs.archive_to_table(spark, data, index, target))
    assert first == again and len(first) == 4
    assert {c for c, *_ in first} == {"2026-11-01", "2026-11-02"}


def test_click_log_ingest_splits_valid_and_quarantined(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", i + 1, line, None) for i, line in enumerate(CLEAN_LOG + ["bad"])],
        "log_file string, line_no bigint, line string, ingested_at timestamp_ntz",
    )
    target, quarantine = str(tmp_path / "clicks"), str(tmp_path / "quarantine")
    got = jobs.click_log_ingest(spark, lines, target, quarantine)
    assert got.count() == len(CLEAN_LOG)
    assert [(r.line_no, r.line) for r in spark.read.parquet(quarantine).select("line_no", "line").collect()] == [
        (7, "bad")
    ]


def test_refiled_clicks_are_written_once_under_their_hour(spark, tmp_path):
    # Made-up log lines: repeated deliveries, equal lines at other places, late, undated and malformed ones.
    old = "logs/2026-11-02/12/node.tsv"
    timed, late, plain = "a\thttp://a/\t2026-11-02T12:59:59Z", "b\thttp://b/\t2026-11-01T23:00:00Z", "\thttp://c/\r\t\t"
    log = [(old, 1, timed), (old, 1, timed), (old, 2, timed), (old, 3, late), (old, 4, plain), (old, 5, "bad"), (old, 5, "bad")]
    log += [(old, 6, None), ("elsewhere.tsv", 1, plain), (None, None, late)]
    log += [(old, n, f"word{n}\thttp://a/") for n in range(10, 210)]
    lines = spark.createDataFrame(log, "log_file string, line_no bigint, line string")
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "quarantine")
    got = jobs.click_log_refile_job(spark, lines, out, quarantine, target_bytes=1000)
    noon, night = datetime(2026, 11, 2, 12), datetime(2026, 11, 1, 23)
    wanted = [(noon, timed), (noon, timed), (night, late), (night, late), (noon, plain), (None, plain)]
    wanted += [(noon, r[2]) for r in log[10:]]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(wanted, key=repr)
    assert sorted(spark.read.parquet(quarantine).select("line_no", "line").collect()) == [(5, "bad"), (6, None)]

    assert sorted(os.listdir(tmp_path)) == ["out", "quarantine"]
    assert sorted(os.listdir(tmp_path / "out/clicklog")) == ["2026-11-01", "2026-11-02", "undated"]
    size = sum(len(line) + 1 for hour, line in wanted if hour == noon)
    assert len([f for f in os.listdir(tmp_path / "out/clicklog/2026-11-02/12") if f.endswith(".txt")]) <= 1 + size / 1000

    with pytest.raises(Exception, match="exist"):
        jobs.click_log_refile_job(spark, lines, out, quarantine + "2")
    none = jobs.click_log_refile_job(spark, lines.limit(0), out + "2", quarantine + "2")
    assert none.count() == 0

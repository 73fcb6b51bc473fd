"""Phrase search against a plain search through all documents."""

from __future__ import annotations

import random

import regex
from termclick.plans import jobs, stored

RECORDS = "path string, record_no bigint, text string, status string"


def words(text):
    return [w.lower() for w in regex.findall(r"\p{L}+", text or "")]


def plain(texts, queries):
    """Documents and places in which the words of each query stand in a row."""
    docs, rows = [f" {' '.join(words(t))} " for t in texts], []
    for query in set(queries) - {None}:
        phrase = words(query)
        if phrase:
            pattern = regex.compile(rf"(?<= ){' '.join(phrase)}(?= )")
            found = [len(pattern.findall(d, overlapped=True)) for d in docs]
            rows.append((query, sum(map(bool, found)), sum(found)))
    return sorted(rows)


def test_equals_a_plain_search(spark, tmp_path):
    r = random.Random(5)
    texts = [" ".join(r.choice(["lo", "Lo,", "la", "li-lo", "the", "x9y"]) for _ in range(r.randrange(40))) for _ in range(80)] + ["", "lo lo lo"]
    records = spark.createDataFrame([("p", i, t, "ok") for i, t in enumerate(texts)] + [("p", 99, None, "corrupt")], RECORDS)
    queries = [" ".join(r.choice(["lo", "LA", "li", "the", "x", "none", "7"]) for _ in range(r.randrange(6))) for _ in range(60)] + ["lo lo", None, "lo lo"]
    asked = spark.createDataFrame([(q,) for q in queries], "query string")
    found = jobs.phrase_search_job(spark, records, asked, str(tmp_path / "index"), str(tmp_path / "found"))
    assert sorted(map(tuple, found.collect())) == plain(texts, queries)
    assert spark.read.parquet(str(tmp_path / "index")).columns == ["term", "path", "record_no", "places"]
    written = spark.read.parquet(str(tmp_path / "found")).where("phrase = array('lo', 'lo') and record_no = 81").collect()
    assert [r["occurrences"] for r in written] == [2]


def test_stored_queries(spark, odd):
    texts = [r["text"] for r in stored.records(spark, odd).where("status = 'ok'").select("text").collect()]
    found = {r["query"]: tuple(r) for r in stored.phrase_search_job(spark, odd).collect()}
    queries = [r["query"] for r in stored.parse_clicks(spark, odd).select("query").distinct().collect()]
    assert set(found) == {q for q in queries if words(q)}
    some = sorted(found)[::25]
    assert [found[q] for q in some] == plain(texts, some)

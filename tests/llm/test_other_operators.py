"""Mixing, URL decisions, nearest neighbours and the whole pipeline."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termclick.llm import mixing as M
from termclick.llm import nearest as A
from termclick.llm import url_filter as U


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full) or 1
        targets = {s: 2 * sizes[s] if s in full else rest * weight[s] / free for s in order}
        over = {s for s in order if s not in full and targets[s] > 2 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_mix_comes_near_its_targets(spark):
    r = random.Random(4)
    rows = [(i, "w " * int(r.paretovariate(1.2) * 20), r.choice(["a", "a", "a", "b", "c", None, "é"]), "x") for i in range(400)]
    rows += [(400, None, "a", "x"), (401, "", "empty", "x"), (5, rows[5][1], rows[5][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, tilt string")
    mix = M.mixed(docs).collect()
    sizes, taken = Counter(), Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    for x in mix:
        taken[x["source"]] += x["taken"]
        assert x["taken"] in (0, x["size"], 2 * x["size"]) and x["source_size"] == sizes[x["source"]]
    targets = plain_targets(sizes)
    assert len(mix) == len(rows)
    assert {x["source"]: round(x["target"], 6) for x in mix} == {s: round(t, 6) for s, t in targets.items()}
    assert {s: (taken[s], t) for s, t in targets.items() if abs(taken[s] - t) > 0.02 * t + 20} == {}
    assert sorted(map(str, M.mixed(docs.repartition(7)).collect())) == sorted(map(str, mix))


@pytest.mark.parametrize("share", [0.3, 1.0, 1.9])
def test_one_long_document_among_many_empty_ones_is_balanced(spark, share):
    """Sizes a million times the mean must not keep the steps from ending."""
    sizes = spark.createDataFrame([("a", 0, 10**6), ("a", 997, 1), ("b", 1, 10**6), ("b", 10**6, 1)], "source string, size bigint, n bigint")
    targets = spark.createDataFrame([("a", 997, 997 * share), ("b", 2 * 10**6, 2e6 * share)], "source string, source_size bigint, target double")
    tilts = M.balanced_tilts(sizes, targets)
    taken = M._with_source(sizes, tilts, 4).groupBy("source", "target").agg(F.sum(F.col("n") * F.col("size") * M._rate()).alias("taken"))
    for row in taken.collect():
        assert row["taken"] == pytest.approx(row["target"], rel=1e-3)


def test_empty_mix(spark):
    assert M.mixed(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id bigint, url string, html string, host string")


def test_rules_decide_by_host_and_path(spark):
    urls = {
        "http://WWW.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/12#t": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "no-scheme.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = U.judged_urls(pages(spark, [(u, None) for u in urls])).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == list(urls.values())


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    bad = '<a href="http://bad.com/de/1">x</a>'
    good = "<a href='https://good.net/'>x</a>"
    rows = [("http://bad.com/de/1", None), ("http://farm.net/", bad), ("http://far.net/", '<a href="//farm.net/">'), ("http://fine.org/", good), ("http://good.net/", "")]
    got = {r["host"]: r["verdict"] for r in U.judged_urls(pages(spark, rows)).collect()}
    assert got == {"bad.com": "block", "farm.net": "block", "far.net": "block", "fine.org": "allow", "good.net": "allow"}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [("http://bad.com/de/1", None), ("http://h0.net/", '<a href="http://bad.com/de/1">')]
    rows += [(f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">') for i in range(1, 20)]
    got = {r["host"]: r["verdict"] for r in U.judged_urls(pages(spark, rows)).collect()}
    assert len(got) == 21 and set(got.values()) == {"block"}


def test_no_pages(spark):
    assert U.judged_urls(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_neighbours_are_found_with_exact_distances(spark):
    r = np.random.default_rng(3)
    points = r.normal(size=(1500, 12)) + r.integers(0, 4, (1500, 1)) * 3
    points[100:160] = points[7]  # many copies of one vector, more than an answer holds
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    rows += [(2000, None, 1), (2100, [0.0] * 12, 1), (2200, [float("nan")] * 12, 1), (2300, [None] + [1.0] * 11, 1), rows[100]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank int")
    got = {}
    for x in A.nearest(table, table.where("vec_id % 100 = 0"), block=4).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
    assert set(got) == set(range(0, 1500, 100))
    right = 0
    for q, found in got.items():
        d = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(1500), d)) if i != q][:10]
        right += len({i for i, _ in found} & set(best))
        assert len(found) == 10 and all(abs(d[i] - s) < 1e-12 for i, s in found)
    assert right >= 0.9 * 10 * len(got)
    assert [i for i, _ in got[100]] == [7, *range(101, 110)]


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert A.nearest(none, none).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pipeline_keeps_clean_documents(spark, request, folder):
    import corpus_pipeline

    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    result = corpus_pipeline.run(spark, path)
    assert result.columns == [*docs.columns, "copies"]
    ids = [r["doc_id"] for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.3 * docs.count() < len(ids) < docs.count()


def pipeline_documents(spark, rows):
    rows = [(i, t, None, "a", len(t)) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def prose(n, r):
    """Made-up words."""
    return " ".join("".join(r.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def test_different_texts_without_or_under_one_id_are_all_kept(spark):
    import corpus_pipeline

    r = random.Random(4)
    a, b, c, d = (prose(60, r) for _ in range(4))
    docs = pipeline_documents(spark, [(None, a), (None, b), (None, a), (7, c), (7, d), (8, d), (None, c)])
    kept = corpus_pipeline.unlike_documents(spark, docs, "").collect()
    assert Counter((x["doc_id"], x["text"]) for x in kept) == Counter([(None, a), (None, b), (7, c), (7, d)])


def test_rows_sharing_an_id_are_taken_as_often_as_the_mix_says(spark):
    import corpus_pipeline

    r = random.Random(4)
    rows = [(i % 2 or None, prose(r.randrange(5, 50), r)) for i in range(200)]
    rows += rows[:20]
    taken = corpus_pipeline.mixed_sources(spark, pipeline_documents(spark, rows), "").collect()
    words = sum(len(t.split()) for _, t in rows)
    assert abs(sum(x["copies"] * len(x["text"].split()) for x in taken) - 1.5 * words) < 0.01 * words


def test_pipeline_sorts_the_tables_that_it_joins(spark):
    import corpus_pipeline

    docs = pipeline_documents(spark, [(1, "one two"), (2, "three four")])
    for stage in (corpus_pipeline.unlike_documents, corpus_pipeline.mixed_sources):
        plan = stage(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
        assert "strategy=merge" in plan.split("Join ", 2)[1].splitlines()[0]

"""Corrections of queries, compared with measuring all pairs of made-up queries."""

from __future__ import annotations

import random

from result_rows import rows

from termclick.operators.spelling import query_corrections


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(counts: dict[str, int]) -> list[tuple]:
    found = []
    for q, n in counts.items():
        near = []
        for other, m in counts.items():
            if m > n and abs(len(q) - len(other)) <= 2 and (d := distance(q, other)) <= min(2, len(q) // 3):
                near.append((-m, d, other.encode(), other))
        if near:
            m, d, _, other = min(near)
            found.append((q, n, other, -m, d))
    return sorted(found)


def misspelt(r: random.Random, text: str, letters: str) -> str:
    for _ in range(r.randrange(1, 4)):
        at = r.randrange(len(text) + 1)
        text = text[:at] + r.choice(["", *letters]) + text[at + r.randrange(2) :]
    return text


def test_corrections_equal_those_of_all_pairs(spark):
    r = random.Random(5)
    letters = "abé😀 "
    counts = {"": 3, " ": 2, "a": 9}
    for length in [2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 19, 20, 21, 33] * 3:
        word = "".join(r.choice(letters) for _ in range(length))
        counts[word] = r.randrange(1, 9)
        for _ in range(12):
            counts[misspelt(r, word, letters)] = r.randrange(1, 7)
    clicks = [(q,) for q, n in counts.items() for _ in range(n)] + [(None,), (None,)]
    got = rows(query_corrections(spark.createDataFrame(clicks, "query string")))
    want = expected(counts)
    assert len(want) > 200 and got == want


def test_very_long_queries_and_no_clicks(spark):
    long = "x y" * 2000
    clicks = [(long,), (long,), (long[:3000] + "z" + long[3001:],)]
    assert [(r["correction_clicks"], r["edits"]) for r in query_corrections(spark.createDataFrame(clicks, "query string")).collect()] == [(2, 1)]
    assert query_corrections(spark.createDataFrame([], "query string")).collect() == []


def test_keys_are_never_sent_whole_to_every_task(spark):
    clicks = spark.createDataFrame([("apple pie",), ("apple pie",), ("aple pie",)], "query string")
    found = query_corrections(clicks)
    assert [r["correction"] for r in found.collect()] == ["apple pie"]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()

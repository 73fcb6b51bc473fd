"""Word pairs and traffic bursts against plain counts and searches."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import Counter

import pytest
import regex

from termclick.operators.bursts import burst_runs, traffic_bursts
from termclick.operators.pairs import term_pairs
from termclick.plans import stored


def plain_pairs(texts):
    pairs = Counter()
    for text in texts:
        terms = [t.lower() for t in regex.findall(r"\p{L}+", text or "")]
        pairs.update(zip(terms, terms[1:]))
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    rows = []
    for (x, y), n in pairs.items():
        a, b = first[x], second[y]
        if n >= 5 and n * total >= 2 * a * b:
            cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
            rows.append((x, y, n, 2 * sum(o * math.log(o * total / e) for o, e in cells if o)))
    return sorted(rows)


def same_rows(found, expected):
    found = sorted(map(tuple, found))
    assert [r[:-1] for r in found] == [r[:-1] for r in expected]
    assert [r[-1] for r in found] == pytest.approx([r[-1] for r in expected], rel=1e-6, abs=1e-6)


def test_pairs_equal_a_plain_count(spark, odd):
    r = random.Random(1)
    texts = [None, "", "one", "Same same same same same same"]
    texts += [" ".join(r.choice(["New York", "new, YORK!", "a", "b", "c1d", "York"]) for _ in range(40)) for _ in range(30)]
    records = [("p", i, t, "ok" if t is not None else "corrupt") for i, t in enumerate(texts)]
    found = term_pairs(spark.createDataFrame(records, "path string, record_no bigint, text string, status string"))
    same_rows(found.collect(), plain_pairs(texts))
    texts = [r["text"] for r in stored.records(spark, odd).where("status = 'ok'").select("text").collect()]
    same_rows(stored.term_pairs(spark, odd).collect(), plain_pairs(texts))


def best_division(counts):
    """The cheapest division of hours into calm and burst ones, by trying all."""
    rate, cost = sum(counts) / len(counts), math.log(len(counts))
    best = None
    for states in itertools.product([0, 1], repeat=len(counts)):
        starts = sum(s and not before for s, before in zip(states, (0, *states)))
        price = cost * starts + sum(rate - c * math.log(2) for c, s in zip(counts, states) if s)
        if best is None or price < best[0] - 1e-12:
            best = (price, states)
    runs, at = [], 0
    for state, hours in itertools.groupby(best[1]):
        n = len(list(hours))
        if state:
            c = sum(counts[at : at + n])
            runs.append((at, at + n - 1, c, c * math.log(2) - rate * n))
        at += n
    return runs


def test_bursts_are_the_cheapest_division():
    r = random.Random(2)
    for _ in range(150):
        counts = [r.choice([0, 0, 1, 2, r.randrange(30)]) for _ in range(r.randrange(1, 12))]
        if any(counts):
            some = [(i, c) for i, c in enumerate(counts) if c]
            found = burst_runs([i for i, _ in some], [c for _, c in some], len(counts))
            expected = best_division(counts)
            assert [f[:3] for f in found] == [e[:3] for e in expected]
            assert [f[3] for f in found] == pytest.approx([e[3] for e in expected])


def test_planted_burst_is_found(spark):
    start = datetime.datetime(2026, 11, 1)
    rows = [("a", start + datetime.timedelta(hours=h, minutes=m)) for h in range(100) for m in range(20 if h in (40, 41, 43) else 2)]
    rows += [("calm", start + datetime.timedelta(hours=h)) for h in range(100)] + [("a", None)]
    found = traffic_bursts(spark.createDataFrame(rows, "host string, click_time timestamp_ntz")).collect()
    assert [(r["host"], r["burst_start"], r["burst_end"], r["clicks"]) for r in found] == [
        ("a", start + datetime.timedelta(hours=40), start + datetime.timedelta(hours=43), 62)
    ]


def test_repeated_deliveries_make_no_bursts(spark, sf001):
    lines = stored.lines(spark, sf001)
    once = sorted(stored.bursts_of_lines(lines).collect())
    assert once and once == sorted(stored.bursts_of_lines(lines.union(lines)).collect())

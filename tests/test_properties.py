"""Properties of the click aggregates on random inputs, checked against brute force."""

from __future__ import annotations

from collections import Counter

from result_rows import rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termclick.operators import clicks as C

# Made-up hosts and queries, including the empty query and characters whose
# UTF-8 and UTF-16 orders differ.
HOSTS = st.sampled_from(["a", "b", "B", "c.test:80", ""])
QUERIES = st.sampled_from(["", "apple", "Apple", "zebra", "Ａ", "\U0001f600", "a b"])
CLICKS = st.lists(st.tuples(HOSTS, QUERIES), min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def utf8(s: str) -> bytes:
    return s.encode("utf-8")


def brute_best(clicks, min_clicks):
    counts = Counter(clicks)
    out = []
    for host in {h for h, _ in clicks}:
        mine = [(q, n) for (h, q), n in counts.items() if h == host]
        q, n = min(mine, key=lambda qn: (-qn[1], utf8(qn[0])))
        if n >= min_clicks:
            out.append((host, q, n))
    return sorted(out)


def brute_compat(clicks, min_clicks):
    """The scoring rules: n - 1 per query, n for the empty query, 0 for the host's last query."""
    counts = Counter(clicks)
    out = []
    for host in {h for h, _ in clicks}:
        mine = sorted(((q, n) for (h, q), n in counts.items() if h == host), key=lambda qn: utf8(qn[0]))
        scored = []
        for i, (q, n) in enumerate(mine):
            score = 0 if i == len(mine) - 1 else (n if q == "" else n - 1)
            scored.append((q, score))
        best_q, best = "", 0
        for q, score in scored:
            if score > best:
                best_q, best = q, score
        if best >= min_clicks:
            out.append((host, best_q, best))
    return sorted(out)


def frame(spark, clicks):
    return spark.createDataFrame(clicks, "host string, query string")


@SETTINGS
@given(clicks=CLICKS, min_clicks=st.integers(min_value=0, max_value=4))
def test_best_query_matches_brute_force(spark, clicks, min_clicks):
    counts = C.host_query_clicks(frame(spark, clicks))
    assert rows(C.best_query_per_host(counts, min_clicks)) == brute_best(clicks, min_clicks)


@SETTINGS
@given(clicks=CLICKS, min_clicks=st.integers(min_value=0, max_value=4))
def test_compat_best_query_matches_the_scoring_rules(spark, clicks, min_clicks):
    counts = C.host_query_clicks(frame(spark, clicks))
    assert rows(C.best_query_per_host_compat(counts, min_clicks)) == brute_compat(clicks, min_clicks)


@SETTINGS
@given(clicks=CLICKS)
def test_counts_sum_to_input_rows_and_ignore_order(spark, clicks):
    counts = C.host_query_clicks(frame(spark, clicks))
    assert sum(n for _, _, n in rows(counts)) == len(clicks)
    reversed_counts = C.host_query_clicks(frame(spark, list(reversed(clicks))))
    assert rows(reversed_counts) == rows(counts)

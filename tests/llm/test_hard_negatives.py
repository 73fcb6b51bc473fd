"""Hard negatives against a plain search through all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from termclick.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<double>, label int, angles string, parts string, rank int"


def vectors(seed=1, n=600, scale=1.0):
    """Made-up vectors around a few centres, with copies, zeros, unusable rows and one vector of another length."""
    r = random.Random(seed)
    centres = [[r.gauss(0, scale) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(n):
        label = r.randrange(5)
        v = [c + r.gauss(0, scale / 2) for c in centres[label]]
        rows.append([i, list(rows[-1][1]) if i % 9 == 1 else v, label])
    rows[7][1], rows[8][1] = [0.0] * 8, [1.0] * 7
    rows += [[n, None, 1], [n + 1, [1.0] * 8, None], [None, [1.0] * 8, 1], [n + 2, [math.nan] * 8, 1], [n + 3, [None] * 8, 1]]
    rows += [[n + 4, [math.inf] * 8, 2], [n + 5, [], 2], rows[3], rows[3]]
    return [(*r, "x", "y", 1) for r in rows]


def plain(rows, is_anchor, low=50, high=95):
    kept = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = (label, [math.floor(256 * x) for x in v])
    result = []
    for i, (label, v) in kept.items():
        if not is_anchor(i):
            continue
        scores = [(-sum(a * b for a, b in zip(v, w)), j, other) for j, (other, w) in kept.items() if len(w) == len(v)]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != i][:5]:
            allowed = [s for s in scores if s[2] != label and -low * p <= -100 * s[0] <= -high * p][:3]
            result += [(i, positive, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(allowed)]
    return sorted(result)


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(H, "WINDOW", 4)
    monkeypatch.setattr(H, "ANCHORS_PER_TASK", 50)
    for seed, scale in ((1, 1.0), (2, 0.01), (3, 1e6)):
        rows = vectors(seed, scale=scale)
        found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
        assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 5 == 0)


def test_bounds_hold_and_leave_out_most_windows():
    r = np.random.default_rng(1)
    parts = np.floor(256 * (np.repeat(r.normal(size=(10, 16)), 200, 0) + r.normal(size=(2000, 16)) * 0.1))
    angles = H.angles_to(parts, H.reference_directions(parts[::7])).astype(np.float32)
    v = H.Vectors(np.arange(2000), np.zeros(2000, int), parts, angles)
    starts = v.windows()
    lower, upper = v.score_bounds(v, starts)
    scores = v.parts @ v.parts.T
    assert (np.minimum.reduceat(scores, starts[:-1], axis=1) >= lower).all()
    assert (np.maximum.reduceat(scores, starts[:-1], axis=1) <= upper).all()
    assert (upper < np.sort(scores, axis=1)[:, -6, None]).mean() > 0.5


def test_one_label_or_no_rows(spark):
    one = [(i, [1.0, float(i)], 1, "x", "y", 1) for i in range(20)]
    assert H.hard_negatives(spark.createDataFrame(one, SCHEMA), F.col("vec_id") < 5).collect() == []
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") < 5).collect() == []


def test_stored_vectors(spark, odd):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    rows = [(i, v, label if label is None or i % 7 else (label + 1) % 10) for i, v, label in rows]
    assert sorted(map(tuple, H.embeddings_hard_negatives(spark, odd).collect())) == plain(rows, lambda i: i % 50 == 0)

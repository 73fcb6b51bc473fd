"""Hard negatives for contrastive training: vectors of other labels that score just below an anchor's positives."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termclick.operators.components import saved

SCALE = 256  # a component x counts as floor(SCALE * x)
SAMPLE = 1000  # vectors from which the reference directions are chosen
DIRECTIONS = 16
WINDOW = 128  # neighbouring vectors that are scored together or not at all
ANCHORS_PER_TASK, VECTORS_PER_TASK = 4096, 50_000
SLACK = 1e-5  # radians that stored angles may be off, generously


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Up to ``DIRECTIONS`` unit vectors of a sample, each as far as possible from those before."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < DIRECTIONS and nearest.min() < 1 - 1e-6:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between each vector and each direction; right angles for vectors of length zero."""
    norms = np.linalg.norm(vectors, axis=1)[:, None]
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1), -1, 1))


class Vectors:
    """Vectors of one length, ordered so that runs of ``WINDOW`` have one label and lie in a narrow range of angles."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, parts: np.ndarray, angles: np.ndarray):
        near = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(ids)), near], near, labels))
        self.ids, self.labels, self.parts, self.angles = ids[order], labels[order], parts[order], angles[order]
        self.norms = np.linalg.norm(self.parts, axis=1)
        # Places that order rows of equal scores: the smaller the id, the larger the number.
        self.tie = np.empty(len(ids), np.int64)
        self.tie[np.argsort(self.ids)] = np.arange(len(ids))[::-1]

    def windows(self) -> np.ndarray:
        """First rows of the windows, with the end behind them."""
        new = np.flatnonzero(np.diff(self.labels)) + 1
        runs = np.concatenate([[0], new, [len(self.ids)]])
        return np.concatenate([*(np.arange(s, e, WINDOW) for s, e in zip(runs[:-1], runs[1:])), runs[-1:]])

    def score_bounds(self, anchors: Vectors, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and window, numbers that no score between them is below or above.

        An angle is at least the difference and at most the sum of two sides' angles to any
        reference direction.
        """
        low, high = (f.reduceat(self.angles, starts[:-1]) for f in (np.minimum, np.maximum))
        least, most = (f.reduceat(self.norms, starts[:-1]) for f in (np.minimum, np.maximum))
        near = np.zeros((len(anchors.ids), len(low)))
        far = np.full_like(near, np.pi)
        for d in range(low.shape[1]):
            a = anchors.angles[:, d, None]
            np.maximum(near, np.maximum(a - high[:, d], low[:, d] - a), out=near)
            np.minimum(far, np.minimum(a + high[:, d], 2 * np.pi - a - low[:, d]), out=far)
        upper, lower = np.cos(np.maximum(near - SLACK, 0)), np.cos(np.minimum(far + SLACK, np.pi))
        upper *= np.where(upper > 0, most, least)
        lower *= np.where(lower > 0, least, most)
        spare = 1e-9 * most + 1e-9
        return (lower - spare) * anchors.norms[:, None], (upper + spare) * anchors.norms[:, None]

    def scored(self, anchors: Vectors, wanted: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor with the rows of its ``wanted`` windows and their integer scores."""
        largest = anchors.norms.max(initial=0) * self.norms.max(initial=0)
        kind = np.float64 if largest < 2**52 else object  # beyond that, floats would round
        left, right = anchors.parts.astype(kind), self.parts.astype(kind)
        widths = np.diff(starts)
        for i in range(len(anchors.ids)):
            at = np.flatnonzero(wanted[i])
            rows = np.repeat(starts[at] - np.cumsum(widths[at]) + widths[at], widths[at]) + np.arange(widths[at].sum())
            yield i, rows, (right[rows] @ left[i]).astype(np.int64)

    def first(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places in ``rows`` of the ``k`` highest scores, ties by smaller id."""
        if len(rows) > k:
            least = np.partition(scores, len(rows) - k)[len(rows) - k]
            kept = np.flatnonzero(scores >= least)
        else:
            kept = np.arange(len(rows))
        return kept[np.lexsort((-self.tie[rows[kept]], -scores[kept]))[:k]]


def best_positives(anchors: Vectors, vectors: Vectors, k: int) -> Iterator[tuple[int, int, int]]:
    """``anchor, vector, score`` of each anchor's ``k`` best others with its label."""
    starts = vectors.windows()
    lower, upper = vectors.score_bounds(anchors, starts)
    same = vectors.labels[starts[:-1]] == anchors.labels[:, None]
    # Windows whose rows all score at least as much as k others and the anchor itself are enough.
    lower[~same] = -np.inf
    order = np.argsort(-lower, axis=1)
    counts = np.cumsum(np.where(np.take_along_axis(same, order, 1), np.diff(starts)[order], 0), axis=1)
    enough = np.argmax(counts > k, axis=1)
    need = np.where(counts[:, -1] > k, np.take_along_axis(lower, order, 1)[np.arange(len(order)), enough], -np.inf)
    for i, rows, scores in vectors.scored(anchors, same & (upper >= need[:, None]), starts):
        other = vectors.ids[rows] != anchors.ids[i]
        rows, scores = rows[other], scores[other]
        for at in vectors.first(rows, scores, k):
            yield int(anchors.ids[i]), int(vectors.ids[rows[at]]), int(scores[at])


def best_negatives(
    anchors: Vectors, vectors: Vectors, positives: dict[int, list[tuple[int, int]]], k: int, low: int, high: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """``anchor, positive, vector, positive's score, score`` of the ``k`` best allowed vectors of other labels."""
    starts = vectors.windows()
    lower, upper = vectors.score_bounds(anchors, starts)
    wanted = vectors.labels[starts[:-1]] != anchors.labels[:, None]
    for i, anchor in enumerate(anchors.ids.tolist()):
        scores = [p for _, p in positives[anchor] if p >= 0]  # below zero no score is allowed
        least, most = (min(scores) * low / 100, max(scores) * high / 100) if scores else (1, 0)
        wanted[i] &= (upper[i] >= least) & (lower[i] <= most) & (least <= most)
    for i, rows, scores in vectors.scored(anchors, wanted, starts):
        anchor = int(anchors.ids[i])
        for positive, p in positives[anchor]:
            allowed = np.flatnonzero((scores >= -(-low * p // 100)) & (scores <= high * p // 100))
            for at in allowed[vectors.first(rows[allowed], scores[allowed], k)]:
                yield anchor, positive, int(vectors.ids[rows[at]]), p, int(scores[at])


def _by_length(table: pa.Table) -> dict[int, Vectors]:
    """The vectors of a table by their number of components; only those of equal length can be compared."""
    lengths = table["parts"].combine_chunks().value_lengths().to_numpy()
    found = {}
    for n in np.unique(lengths).tolist():
        rows = table.filter(pa.array(lengths == n)).combine_chunks()
        shaped = [rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("parts", "angles")]
        ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
        found[n] = Vectors(ids, labels, *(x.reshape(len(ids), -1) for x in shaped))
    return found


def with_angles(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, parts, angles``: integer components and the angles to the reference directions.

    Leaves out rows without an id, a label or a vector and vectors with null or non-finite components.  Of several
    rows with one id the smallest label and vector count.  The directions are chosen from ``SAMPLE`` vectors, which
    only affects speed.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    parts = F.transform(x, lambda c: F.floor(SCALE * c))
    rows = vectors.where(finite).select("vec_id", F.col("label").cast("bigint").alias("label"), parts.alias("parts"))
    rows = rows.where("vec_id is not null and label is not null and size(parts) > 0")
    one = saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("r")).select("vec_id", "r.*"), "vectors")
    sample: dict[int, list] = {}
    for row in one.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("parts").collect():
        sample.setdefault(len(row["parts"]), []).append(row["parts"])
    directions = {n: reference_directions(np.array(v, np.float64)) for n, v in sample.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array(p.values, np.float64) for p in batch.column(2)]
            angles = [angles_to(v[None], directions.get(len(v), np.eye(1, len(v))))[0] for v in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(angles, pa.list_(pa.float32()))], names=names)

    names = ["vec_id", "label", "parts", "angles"]
    return saved(one.mapInArrow(run, T.StructType([*one.schema.fields, *T.StructType.fromDDL("angles array<float>")])), "angles")


def _first(rows: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    """The ``k`` rows of each key with the highest scores, with their ``rank``."""
    rank = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc(score), vec_id))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` of other labels that score a little less.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on ``vec_id`` or ``label``.  Scores are inner products of
    integer components and have to fit 64 bits; ties go to the smaller id.  A negative's score is at least
    ``low`` and at most ``high`` hundredths of the positive's.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    All vectors are compared with all anchors, in blocks: a task gets some thousand anchors and some ten thousand vectors
    and scores only vectors whose angles allow a score that counts.  Rows that take no part are named at :func:`with_angles`.
    """
    rows = with_angles(vectors)
    size = rows.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors")).first()
    groups = max(1, math.ceil(size["anchors"] / ANCHORS_PER_TASK))
    slices = max(2 * rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size["n"] / VECTORS_PER_TASK))

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    against = rows.select("*", own(slices).alias("slice"), all_of(groups).alias("group")).groupBy("group", "slice")

    def compared(anchors: DataFrame, run, schema: str) -> DataFrame:
        dealt = anchors.select("*", own(groups).alias("group"), all_of(slices).alias("slice")).groupBy("group", "slice")

        def table(left: pa.Table, right: pa.Table) -> pa.Table:
            found, others = [], _by_length(right)
            for n, some in _by_length(left).items():
                if n in others:
                    found += run(left, some, others[n])
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names)
            return pa.table(columns, names=names)

        names = T.StructType.fromDDL(schema).names
        return dealt.cogroup(against).applyInArrow(table, schema)

    anchors = rows.where(is_anchor)
    found = compared(
        anchors, lambda _, a, v: best_positives(a, v, positives), "anchor_id bigint, positive_id bigint, positive_score bigint"
    )
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = saved(anchors.join(listed, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    def negatives_of(table: pa.Table, some: Vectors, others: Vectors) -> Iterator[tuple]:
        known = {
            i: [(p["positive_id"], p["positive_score"]) for p in ps]
            for i, ps in zip(table["vec_id"].to_pylist(), table["positives"].to_pylist())
        }
        return best_negatives(some, others, known, negatives, low, high)

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    result = _first(compared(with_positives, negatives_of, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embeddings_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives in the stored ``embeddings`` for every vector whose id is divisible by 50.

    Every seventh label is changed first, as wrong labels are part of what miners have to cope with.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)

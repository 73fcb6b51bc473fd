"""Approximate nearest neighbours: a navigable small-world graph per shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termclick.operators.components import saved


class LayeredGraph:
    """Hierarchical navigable small-world graph; neighbours are flat arrays, one row per vector and layer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int, links: int = 16, width: int = 80):
        self.vectors, self.layers, self.entry, self.links, self.width = vectors, layers, entry, links, width

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 16, width: int = 80, seed: int = 1) -> LayeredGraph:
        n = len(vectors)
        tops = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int)
        layers = [np.full((n, links * (2 if k == 0 else 1)), -1, np.int32) for k in range(tops.max() + 1)]
        graph = cls(vectors, layers, 0, links, width)
        for node in range(1, n):
            graph._insert(node, int(tops[node]), int(tops[graph.entry]))
            if tops[node] > tops[graph.entry]:
                graph.entry = node
        return graph

    def _distances(self, query: np.ndarray, nodes) -> np.ndarray:
        difference = self.vectors[nodes] - query
        return np.einsum("ij,ij->i", difference, difference)

    def _search(self, query: np.ndarray, entries: list[tuple[float, int]], width: int, layer: int):
        """The ``width`` nearest nodes of a layer that a best-first walk finds, nearest first."""
        neighbours = self.layers[layer]
        seen = np.zeros(len(self.vectors), bool)
        seen[[n for _, n in entries]] = True
        open_, best = list(entries), [(-d, n) for d, n in entries]
        heapq.heapify(open_)
        heapq.heapify(best)
        while open_:
            distance, node = heapq.heappop(open_)
            if distance > -best[0][0] and len(best) >= width:
                break
            around = neighbours[node]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            for d, n in zip(self._distances(query, around).tolist(), around.tolist()):
                if len(best) < width or d < -best[0][0]:
                    heapq.heappush(open_, (d, n))
                    heapq.heappush(best, (-d, n))
                    if len(best) > width:
                        heapq.heappop(best)
        return sorted((-d, n) for d, n in best)

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` neighbours, each nearer to the vector than to one chosen before; then the nearest others."""
        nodes = [n for _, n in near]
        points = self.vectors[nodes]
        squares = np.einsum("ij,ij->i", points, points)
        between = squares[:, None] + squares[None, :] - 2 * points @ points.T
        chosen: list[int] = []
        free = np.ones(len(nodes), bool)
        distances = np.array([d for d, _ in near])
        for i in range(len(nodes)):
            if free[i]:
                chosen.append(i)
                free &= between[i] > distances
                if len(chosen) == most:
                    break
        taken = set(chosen)
        chosen += [i for i in range(len(nodes)) if i not in taken][: most - len(chosen)]
        return [nodes[i] for i in chosen]

    def _insert(self, node: int, top: int, highest: int) -> None:
        query = self.vectors[node]
        near = [(float(self._distances(query, [self.entry])[0]), self.entry)]
        for layer in range(highest, top, -1):
            near = self._search(query, near, 1, layer)
        for layer in range(min(top, highest), -1, -1):
            near = self._search(query, near, self.width, layer)
            rows = self.layers[layer]
            chosen = self._spread(near, self.links)
            rows[node, : len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(rows[other] < 0)
                if len(free):
                    rows[other, free[0]] = node
                else:
                    around = np.append(rows[other], node)
                    distances = self._distances(self.vectors[other], around)
                    order = np.argsort(distances, kind="stable")
                    rows[other] = self._spread([(distances[i], int(around[i])) for i in order], rows.shape[1])

    def search(self, query: np.ndarray, k: int) -> list[int]:
        """About the ``k`` nearest nodes."""
        near = [(float(self._distances(query, [self.entry])[0]), self.entry)]
        for layer in range(len(self.layers) - 1, 0, -1):
            near = self._search(query, near, 1, layer)
        return [n for _, n in self._search(query, near, max(2 * self.width, k), 0)[:k]]


INDEX = "vectors binary, width int, ids array<array<bigint>>, layers array<binary>, entry int"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` for vectors that can be compared: no null, not all zero, all parts finite."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(finite & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull())


def build_index(vectors: DataFrame, k: int = 10, shard: int = 4096) -> DataFrame:
    """One row per shard of up to ``shard`` distinct vectors: the vectors, their ids and the graph.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids: no answer
    of ``k`` neighbours, the query itself left out, can hold a larger one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def built(rows: list[dict]) -> pa.RecordBatch:
            points = np.array([r["v"] for r in rows], np.float64)
            graph = LayeredGraph.build(points)
            return pa.RecordBatch.from_pylist(
                [
                    {
                        "vectors": points.tobytes(),
                        "width": points.shape[1],
                        "ids": [r["ids"] for r in rows],
                        "layers": [x.tobytes() for x in graph.layers],
                        "entry": graph.entry,
                    }
                ],
                schema=kinds,
            )

        held: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rows = held.setdefault(len(row["v"]), [])  # vectors of another length are no neighbours
                rows.append(row)
                if len(rows) == shard:
                    yield built(held.pop(len(row["v"])))
        for rows in held.values():
            yield built(rows)

    kinds = pa.schema(
        [
            ("vectors", pa.binary()),
            ("width", pa.int32()),
            ("ids", pa.list_(pa.list_(pa.int64()))),
            ("layers", pa.list_(pa.binary())),
            ("entry", pa.int32()),
        ]
    )
    # The rank is limited in each task before the shuffle, so copies of one vector do not pile up.
    ranked = usable(vectors).withColumn("n", F.dense_rank().over(W.partitionBy("v").orderBy("vec_id")))
    distinct = ranked.where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    return saved(distinct.mapInArrow(run, INDEX), "vector-index")


def _search_shards(block: list[tuple[int, list[float]]], k: int):
    """A pass over index shards that answers one block of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["width"])
                layers = [np.frombuffer(x, np.int32).reshape(len(points), -1) for x in row["layers"]]
                graph = LayeredGraph(points, layers, row["entry"])
                found = []
                for query_id, vector in block:
                    if len(vector) != row["width"]:
                        continue
                    nodes = graph.search(np.array(vector), k + 1)
                    scores = np.sqrt(((points[nodes] - np.array(vector)) ** 2).sum(axis=1)).tolist()
                    pairs = [(s, i) for s, n in zip(scores, nodes) for i in row["ids"][n] if i != query_id]
                    found += [(query_id, i, s) for s, i in sorted(pairs)[:k]]
                columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``.  Every vector is indexed; the search within a shard is
    approximate, distances are exact.  Ties go to the smaller id, and a query's own id is left
    out.  Vectors that are null, all zero or have null or infinite parts take no part, neither do null ids.
    Repeated rows of one id count once.  Queries are answered in blocks of ``block``, each by all shards.
    """
    index, found, waiting = build_index(vectors, k), None, []

    def answered() -> DataFrame:
        rows = index.mapInArrow(_search_shards(waiting, k), "query_id bigint, vec_id bigint, score double")
        return rows if found is None else found.union(rows)

    for row in usable(queries).dropDuplicates(["vec_id"]).toLocalIterator():
        waiting.append((row["vec_id"], list(row["v"])))
        if len(waiting) == block:
            found, waiting = answered(), []
    found = answered()
    nearest_first = W.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embeddings_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours in the stored ``embeddings`` of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))

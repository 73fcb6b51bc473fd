"""Document quality scores from supervised subword embeddings."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CACHED_WORDS = 300_000  # distinct words whose features a task remembers


def word_counts(text: str | None) -> Counter[str]:
    """How often each word occurs in a whole text, words being what stands between white space."""
    counts: Counter[str] = Counter()
    for line in (text or "").split("\n"):
        counts.update(line.split())
    return counts


def word_features(word: str, buckets: int, sizes: tuple[int, ...] = (3, 4)) -> list[int]:
    """Hash buckets of a word and of its character n-grams, the word's ends marked."""
    marked = f"<{word}>".encode("utf-8", "surrogatepass")
    hashes = [zlib.crc32(marked)]
    for n in sizes:
        hashes += [zlib.crc32(marked[i : i + n], n) for i in range(len(marked) - n + 1)]
    return [h % buckets for h in hashes]


def document_features(text: str | None, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a whole text and how often each occurs."""
    counts = np.zeros(buckets, np.int64)
    for word, n in word_counts(text).items():
        np.add.at(counts, word_features(word, buckets), n)
    ids = np.flatnonzero(counts)
    return ids.astype(np.int32), counts[ids].astype(np.int32)


@dataclass
class SubwordClassifier:
    """A vector per hashed feature, averaged per document, and a softmax layer over two classes."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, rows, buckets: int, width: int = 16, epochs: int = 10, rate: float = 1.0, seed: int = 7):
        """Stochastic gradient descent over ``(ids, counts, label)`` rows, labels 0 or 1."""
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
        layer, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
        steps, done = epochs * max(1, len(rows)), 0
        for _ in range(epochs):
            for i in random.permutation(len(rows)):
                ids, counts, label = rows[i]
                step = rate * (1 - done / steps)
                done += 1
                share = (counts / max(1, counts.sum())).astype(np.float32)
                hidden = share @ vectors[ids]
                out = np.exp((z := hidden @ layer + bias) - z.max())
                error = out / out.sum()
                error[label] -= 1
                vectors[ids] -= step * np.outer(share, layer @ error)
                layer -= step * np.outer(hidden, error)
                bias -= step * error
        return cls(vectors, layer, bias)

    def weights(self) -> tuple[np.ndarray, float]:
        """What each feature adds to the log odds of class 1, and the constant part.

        The average and the layer are both linear, so they can be applied to
        each feature once instead of to each document.
        """
        weights = self.vectors @ (self.layer[:, 1] - self.layer[:, 0])
        return weights.astype(np.float64), float(self.bias[1] - self.bias[0])


def fit(labelled: DataFrame, max_rows: int = 2000, buckets: int = 1 << 16) -> SubwordClassifier:
    """Train on ``doc_id, text, label`` rows, at most ``max_rows`` of them.

    ``max_rows`` bounds what reaches the driver: each row as at most
    ``buckets`` feature counts.  Callers that hold more labels choose which rows come.
    Rows with a label other than 0 or 1 are ignored.  Without rows every score is one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_features(t.as_py(), buckets) for t in batch.column(1)]
            ids = pa.array([i.tobytes() for i, _ in found], pa.binary())
            counts = pa.array([c.tobytes() for _, c in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, counts, batch.column(2)], names=names)

    names = ["hash", "ids", "counts", "label"]
    rows = (
        labelled.where("label in (0, 1)")
        .select(F.xxhash64("doc_id", "text").alias("hash"), "text", F.col("label").cast("int"))
        .mapInArrow(run, "hash long, ids binary, counts binary, label int")
        .limit(max_rows)
        .collect()
    )
    rows.sort(key=lambda r: (r["hash"], r["label"]))
    examples = [(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["counts"], np.int32), r["label"]) for r in rows]
    return SubwordClassifier.train(examples, buckets)


def scores(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``docs`` with ``score``, the probability of class 1 for each whole text.

    A null or blank text gets the score of the constant part alone.  Every row
    is kept; an input column named ``score`` is replaced.
    """
    weights, constant = model.weights()
    kept = docs.drop("score")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[float, int]] = {}
        weight = weights.tolist().__getitem__

        def score(text: str) -> float:
            total, n = 0.0, 0
            for word, times in word_counts(text).items():
                if (found := known.get(word)) is None:
                    if len(known) > CACHED_WORDS:
                        known.clear()
                    features = word_features(word, len(weights))
                    found = known[word] = (sum(map(weight, features)), len(features))
                total += found[0] * times
                n += found[1] * times
            odds = constant + total / max(n, 1)
            return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        for batch in batches:
            values = pa.array([score(t.as_py() or "") for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "score"])

    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 2000) -> DataFrame:
    """Up to ``max_rows`` labelled documents that are not held out, chosen by a hash of the id."""
    chosen = (
        labels.where(~held_out() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows ids and labels: small enough to send to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 2000) -> DataFrame:
    """``docs`` with ``score``: how likely each whole text is of good quality, learnt from ``labels``."""
    return scores(docs, fit(training_rows(docs, labels, max_rows=max_rows), max_rows))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the stored ``documents`` table, with the rows held out from training marked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

"""Benchmark passages in documents, found with a full-text index per shard of the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words: runs of digits, letters a-z and everything outside ASCII, after lower-casing A-Z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
PIECE = 1 << 20  # bytes split into words at a time
SHARD_BYTES = 16 << 20  # text indexed together
SAMPLED = 8  # every eighth text position is stored in the index


class TextIndex:
    """FM-index of an integer sequence: Burrows-Wheeler transform, wavelet matrix, sampled positions."""

    def __init__(self, text: np.ndarray, largest: int):
        """``text`` and the phrases to come hold numbers from 1 to ``largest``; a 0 is added as the text's end."""
        text = np.append(text, 0).astype(np.int64)
        order = self._suffixes(text)
        self.bwt = text[order - 1]
        self.bits = max(1, largest.bit_length())
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=2**self.bits))))
        self.sampled = order % SAMPLED == 0
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.ones, self.zeros, level = [], [], self.bwt
        for b in reversed(range(self.bits)):
            bit = (level >> b) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))).astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            level = np.concatenate((level[bit == 0], level[bit == 1]))

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling."""
        n, step, rank = len(text), 1, text
        while True:
            order = np.argsort(rank, kind="stable")
            ranked = rank[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
            if rank[order[-1]] == n - 1:
                return order
            following = np.zeros(n, np.int64)
            following[:-step] = rank[step:] + 1
            rank, step = rank * (n + 1) + following, step * 2

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        start, end = np.zeros_like(ends), ends
        for b, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (symbols >> b) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the index rows that start with each phrase (one phrase per row), read backwards."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.bwt), np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[:, column]
            low = self.before[symbols] + self.rank(symbols, low)
            high = self.before[symbols] + self.rank(symbols, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step back to the nearest stored position."""
        found, waiting, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(waiting):
            stored = self.sampled[rows]
            found[waiting[stored]] = self.samples[self.sample_at[rows[stored]]] + steps
            rows, waiting, steps = rows[~stored], waiting[~stored], steps + 1
            symbols = self.bwt[rows]
            rows = self.before[symbols] + self.rank(symbols, rows)
        return found


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a whole text, some at a time."""
    data, start = (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS), 0
    while start < len(data):
        end = len(data) if len(data) - start <= PIECE else data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class Phrases:
    """The windows of a block of benchmark items, as rows of word numbers by length."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        windows: dict[tuple[int, ...], list[int]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 2) for part in split_words(text) for w in part]
            for at in range(max(1, len(words) - width + 1) if words else 0):
                windows.setdefault(tuple(words[at : at + width]), []).append(item)
        self.lengths = sorted({len(w) for w in windows})
        by_length = [[w for w in windows if len(w) == n] for n in self.lengths]
        self.rows = [np.array(rows, np.int64) for rows in by_length]
        self.items = [[sorted(set(windows[w])) for w in rows] for rows in by_length]

    def encode(self, text: str | None) -> np.ndarray:
        """A text's words as numbers; 1 is any word that no item has."""
        number = self.numbers.get
        parts = [np.array([number(w, 1) for w in part], np.int32) for part in split_words(text)]
        return np.concatenate(parts) if parts else np.empty(0, np.int32)

    def search(self, texts: list[np.ndarray]) -> tuple[np.ndarray, list[set[int]]]:
        """Over several encoded texts in a row: a mark for each hit word, and each text's items."""
        words = np.concatenate([np.append(t, 1) for t in texts])
        bounds = np.cumsum([len(t) + 1 for t in texts])
        marks, items = np.zeros(len(words) + 1, np.int64), [set() for _ in texts]
        if not self.lengths:
            return marks[:-1] > 0, items
        # A phrase lies within a run of known words. Only runs long enough for one are indexed, each with the break after it.
        known = words > 1
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known.astype(np.int8), [0]))))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.lengths[0]
        starts, sizes = starts[long], ends[long] - starts[long] + 1
        if not len(starts):
            return marks[:-1] > 0, items
        origin = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        index = TextIndex(words[origin], len(self.numbers) + 1)
        for length, rows, names in zip(self.lengths, self.rows, self.items):
            low, high = index.search(rows)
            n = high - low
            hit = np.flatnonzero(n > 0)
            which = np.repeat(hit, n[hit])
            if not len(which):
                continue
            offset = np.arange(len(which)) - np.repeat(np.cumsum(n[hit]) - n[hit], n[hit])
            at = origin[index.locate(low[which] + offset)]
            np.add.at(marks, at, 1)
            np.add.at(marks, at + length, -1)
            text = np.searchsorted(bounds, at, side="right")
            for t, w in np.unique(np.stack((text, which), axis=1), axis=0).tolist():
                items[t].update(names[w])
        return np.cumsum(marks)[:-1] > 0, items


def _spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans (word numbers, end exclusive) and what stands between them."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def item_blocks(benchmark: DataFrame, block_bytes: int = 32 << 20) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items ``(item_id, text)`` in blocks of about ``block_bytes`` of text."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item[0], item[1]))
        size += 4 * len(item[1] or "") + 64
        if size > block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, cut: bool = False) -> DataFrame:
    """``docs`` with the benchmark windows that each whole text contains.

    A window is ``width`` consecutive words of an item, or all words of a
    shorter one.  Adds ``n_words``, ``hits`` (merged spans of word numbers, end
    exclusive) and ``items`` (ids of the items with a window in the text).
    With ``cut`` the spans are also taken out of ``text``.

    Every row is kept.  Null texts and texts without words have no hits, and
    such items no windows.  Items with a null id mark words but are not named;
    repeated item ids count once.  Input columns with the names of added ones
    are replaced.  Items are compared in blocks, so each task holds one shard's index and
    one block of items for each pass.
    """
    added = "n_words bigint, hits array<struct<start:bigint,end:bigint>>, items array<string>"
    names = T.StructType.fromDDL(added).names
    plain = docs.drop(*names)
    source, schema = plain, T.StructType([*plain.schema.fields, *T.StructType.fromDDL(added).fields])
    at = plain.columns.index("text")
    for block in item_blocks(benchmark):
        plain = plain.mapInArrow(_search_block(block, width, at, len(source.columns)), schema)
    if plain is source:  # no items at all
        plain = plain.mapInArrow(_search_block([], width, at, len(source.columns)), schema)
    return plain.mapInArrow(_cut_texts(at, names), schema) if cut else plain


def _search_block(block, width: int, at: int, n_columns: int):
    """A pass over Arrow batches that looks for one block of items, adding to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(block, width)
        for whole in batches:
            for batch in _shards(whole, at):
                texts = [phrases.encode(t.as_py()) for t in batch.column(at)]
                hit, items = phrases.search(texts)
                ends = np.cumsum([len(t) + 1 for t in texts])
                marks = [hit[e - len(t) - 1 : e - 1] for t, e in zip(texts, ends)]
                named = [{phrases.names[i] for i in found} - {None} for found in items]
                if batch.num_columns > n_columns:
                    for mark, spans in zip(marks, batch.column(n_columns + 1).to_pylist()):
                        for span in spans:
                            mark[span["start"] : span["end"]] = True
                    named = [a | set(b) for a, b in zip(named, batch.column(n_columns + 2).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:n_columns],
                        pa.array(map(len, texts), pa.int64()),
                        pa.array([[{"start": s, "end": e} for s, e in _spans(m)] for m in marks], SPANS),
                        pa.array([sorted(n) for n in named], pa.list_(pa.string())),
                    ],
                    names=[*batch.schema.names[:n_columns], "n_words", "hits", "items"],
                )

    return run


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _shards(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about :data:`SHARD_BYTES` of text."""
    start, size = 0, 0
    for row, text in enumerate(batch.column(at)):
        size += len(text.as_buffer() or b"") if text.is_valid else 0
        if size >= SHARD_BYTES:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _cut_texts(at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, hits = list(batch.columns), batch.column(batch.schema.names.index(names[1]))
            columns[at] = pa.array(
                [
                    _cut(t.as_py(), [(s["start"], s["end"]) for s in h.as_py()]) if len(h) else t.as_py()
                    for t, h in zip(batch.column(at), hits)
                ],
                pa.string(),
            )
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return run


def documents_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored ``documents`` contain passages of the ``benchmark`` table, and how much of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )

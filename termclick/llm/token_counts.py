"""Exact subword token counts of whole texts and of their prefixes."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CACHED_SEGMENTS = 300_000  # distinct segments whose counts a task remembers


class PrefixCounter:
    """Token counts of text prefixes for a byte-pair model with word marks (``▁``) and byte fallback.

    No piece of such a model crosses the start of a word or holds a line
    break, so the count at a segment's end is the count at its start plus the
    segment's own.  Inside a segment a second table extends shorter prefixes
    by one piece: a piece may follow another only if merging the two texts
    gives exactly these two pieces.
    """

    SEGMENT = re.compile(r" +[^ \n]*|\n[^ \n]*")

    def __init__(self, model: bytes):
        self.sp = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in ids}
        if any("\n" in p or "▁" in p.lstrip("▁") for p in self.scores):
            raise ValueError("the model has pieces that cross words or lines")
        self.longest = max(map(len, self.scores))
        self.counts: dict[str, int] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def segments(self, text: str) -> list[str]:
        """The text with the leading space that the model adds, cut before words and line breaks."""
        return self.SEGMENT.findall(" " + text.replace("▁", " ")) if text else []

    def table(self, segments: list[str]) -> list[int]:
        """The token count of each segment."""
        counts = self.counts
        found = list(map(counts.get, segments))
        if None in found:
            if len(counts) > CACHED_SEGMENTS:
                counts.clear()
            new = [s for s in dict.fromkeys(segments) if s not in counts]
            # The model puts one space before what it is given.
            for s, ids in zip(new, self.sp.encode([s[s[0] == " " :] for s in new], num_threads=1)):
                counts[s] = len(ids) - (s[0] == "\n") if s != " " else 1
            found = list(map(counts.__getitem__, segments))
        return found

    def count(self, text: str) -> int:
        return sum(self.table(self.segments(text)))

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            joined = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            i = -max(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if key not in self.pairs:
            if len(self.pairs) > CACHED_SEGMENTS:
                self.pairs.clear()
            self.pairs[key] = self._merged(before + piece) == [p for p in key if p]
        return self.pairs[key]

    def inside(self, segment: str) -> list[int]:
        """Token counts of the segment's prefixes of 0, 1, 2… characters."""
        s = segment.replace(" ", "▁")
        counts, last = [0], [""]
        for end in range(1, len(s) + 1):
            if s[end - 1] not in self.scores:  # its bytes, which join nothing
                counts.append(counts[-1] + len(s[end - 1].encode()))
                last.append("")
                continue
            for start in range(max(0, end - self.longest), end):
                piece = s[start:end]
                if piece in self.scores and self._may_follow(last[start], piece):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
        return counts

    def longest_prefix(self, text: str, budget: int) -> int:
        """Length of the longest prefix of ``text`` that has at most ``budget`` tokens."""
        segments = self.segments(text)
        sums = [0, *accumulate(self.table(segments))]
        best, at = 0, -1  # the leading space is not part of the text
        for segment, before in zip(segments, sums):
            if before > budget:
                break
            fits = [i for i, n in enumerate(self.inside(segment)) if before + n <= budget] if before + len(
                segment.encode()
            ) > budget else [len(segment)]
            best = max(best, at + fits[-1])
            at += len(segment)
        return best


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` defaults to the 32k piece model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _mapped(docs: DataFrame, model: bytes, names: dict[str, T.DataType], values) -> DataFrame:
    """One row per document: its id and what ``values(counter, text)`` gives for the columns ``names``."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name, kind in names.items():
        schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model)
        for batch in batches:
            found = [values(counter, t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    arrow = {"bigint": pa.int64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}
    kinds = [arrow[k.simpleString()] for k in names.values()]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every whole text.

    Counts equal those of the model's own encoder without added tokens.  A
    null or empty text has none; repeated rows and null ids each give a row.
    """
    counted = _mapped(
        docs, model, {"n_bytes": T.LongType(), "n_tokens": T.LongType()}, lambda c, t: (len(t.encode()), c.count(t))
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def prefix_tables(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ends, tokens``: the token count of each text up to every word and line start.

    ``tokens[i]`` is the count of the first ``ends[i]`` characters, so a budget
    is answered by a search in the table instead of another encoding.
    """

    def table(c: PrefixCounter, text: str):
        segments = c.segments(text)
        ends = [n - 1 for n in accumulate(map(len, segments))]
        return ends, list(accumulate(c.table(segments)))

    kind = T.ArrayType(T.LongType())
    return _mapped(docs, model, {"ends": kind, "tokens": kind}, table)


def truncated(docs: DataFrame, model: bytes, budget: int) -> DataFrame:
    """``doc_id, text``: each text's longest prefix of at most ``budget`` tokens."""
    return _mapped(docs, model, {"text": T.StringType()}, lambda c, t: (t[: c.longest_prefix(t, budget)],))


def documents_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the stored ``documents`` table under the 32k piece model."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), read_model())

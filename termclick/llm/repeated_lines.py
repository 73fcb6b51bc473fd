"""Removal of line runs that repeat earlier text, found by hashes of runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termclick.operators.components import saved

SPACES = np.array([chr(i).isspace() for i in range(0x3002)])  # no white space from U+3001 on
TEXT_AT_ONCE, LINES_AT_ONCE = 1 << 20, 2 << 20  # bytes of text and of line hashes that a task works on together
BASE = 0x9E3779B97F4A7C17
POWERS, INVERSES = (np.cumprod(np.full(1 << 16, x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))
CHOSEN = np.uint32(1 << 30)  # a quarter of all 32-bit numbers lie below


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def line_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines of a text, given as code points, start and end, without white space around them, and their numbers of words.

    A line ends with the word before a line break, at the end of a sentence, and after about every
    fourth word, chosen by its last three letters.  So copies of a passage are cut alike from their first
    few words on, wherever in a sentence they start.
    """
    space = SPACES[np.minimum(codes, len(SPACES) - 1)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, starts
    last = codes[ends - 1]
    mixed = last * np.uint32(0x9E3779B1)
    mixed += codes[np.maximum(ends - 2, starts)] * np.uint32(0x85EBCA77)
    mixed += codes[np.maximum(ends - 3, starts)] * np.uint32(0xC2B2AE3D)
    final = (mixed < CHOSEN) | (last == ord(".")) | (last == ord("!")) | (last == ord("?"))
    before = np.searchsorted(starts, np.flatnonzero(codes == ord("\n"))) - 1
    final[before[before >= 0]] = True
    final[-1] = True
    at = np.flatnonzero(final)
    first = np.append(0, at[:-1] + 1)
    return starts[first], ends[at], at - first + 1


def line_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line: its code points weighted by powers of an odd number, summed and mixed.

    Lines too long for the stored powers are hashed by themselves.
    """
    hashes, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        offset = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, offset + len(POWERS), "right")))
        part = codes[offset : ends[upto - 1]]
        if len(part) > len(POWERS):
            hashes[at] = xxhash.xxh64_intdigest(part.tobytes())
        else:
            sums = np.append(np.uint64(0), np.cumsum(part * POWERS[: len(part)], dtype=np.uint64))
            first, last = starts[at:upto] - offset, ends[at:upto] - offset
            hashes[at:upto] = (sums[last] - sums[first]) * INVERSES[first]
        at = upto
    hashes += (ends - starts).astype(np.uint64)
    for shift in (32, 29):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(BASE)
    return hashes ^ (hashes >> np.uint64(32))


def split_lines(text: str) -> list[str]:
    """The lines of a text with the white space after them; joined, they are the text again."""
    cuts = [0, *line_places(_codes(text))[0][1:].tolist(), len(text)]
    return [text[s:e] for s, e in zip(cuts, cuts[1:])]


def _document(docs: DataFrame) -> Column:
    """What tells documents apart: the id, if every row has one of its own, else the id and a hash of the text."""
    ids = docs.groupBy("doc_id").count()
    unique = ids.where("count > 1 or doc_id is null").isEmpty()
    return (F.col("doc_id") if unique else F.struct("doc_id", F.xxhash64("text").alias("version"))).alias("doc")


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Parts of batches with about ``size`` bytes in their second column."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
        part = np.cumsum(lengths) // size
        first = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(first, [*first[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _least(values: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The smallest of the ``width`` values from each place on; the value itself for widths below 2."""
    found, level, size = values.copy(), values, 1
    while size <= width.max(initial=0):
        at = np.flatnonzero((width >= size) & (width < 2 * size))
        found[at] = np.minimum(level[at], level[at + width[at] - size])
        level = np.minimum(level[:-size], level[size:])
        size *= 2
    return found


def _run_ends(words: np.ndarray, limit: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For every line the first and last end of runs from it that have ``min_words`` words, but not without their first or not without their last line.

    Together these runs cover every longer one.  Where no run ends within ``limit``, the first end is beyond it.
    """
    upto = np.cumsum(words, dtype=np.int64)
    first = np.searchsorted(upto, upto - words + min_words) + 1
    last = np.minimum(np.append(first[1:] - 1, len(words)), limit)
    return first, np.maximum(first, last)


def _marks(line: np.ndarray, words: np.ndarray, ends: np.ndarray, min_words: int) -> pa.ListArray:
    """For every document ``mark, start, end``: line spans and a number that any copy of a run in them has too.

    ``ends`` are the places of the documents in ``line`` and ``words``.  Each shortest run of
    ``min_words`` words gets the smallest hash among the shorter stretches in it, so equal
    runs get equal marks.  Neighbouring runs mostly share theirs and are put together.
    """
    upto = np.cumsum(words, dtype=np.int64)
    doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    run_end, last_end = _run_ends(words, ends[1:][doc], min_words)
    part_end = np.searchsorted(upto, upto - words + max(1, min_words // 3)) + 1
    # The sum of a stretch's line hashes; the order of lines matters only later.
    sums = np.append(np.uint64(0), np.cumsum(line, dtype=np.uint64))
    parts = sums[np.minimum(part_end, len(line))] - sums[:-1]
    whole = run_end <= ends[1:][doc]
    width = np.where(whole, np.searchsorted(part_end, run_end, "right") - np.arange(len(line)), 0)
    runs = np.flatnonzero(whole)
    mark, doc = _least(parts, width)[runs], doc[runs]
    new = np.ones(len(runs), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (np.diff(runs) != 1) | (np.diff(doc) != 0)
    # A mark that stays although its stretch is behind comes from a copy in the same document.
    new[1:] |= parts[runs[:-1]] == mark[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(runs))[: len(first)] - 1
    offset = ends[doc[first]]
    spans = [mark[first].view(np.int64), (runs[first] - offset).astype(np.int32), (last_end[runs[last]] - offset).astype(np.int32)]
    values = pa.StructArray.from_arrays([pa.array(x) for x in spans], ["mark", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[first], np.arange(len(ends))), pa.int32()), values)


def _marked_lines(docs: DataFrame, key: Column, min_words: int) -> DataFrame:
    """``doc, lines, words, marks``: per document the packed hashes and word numbers of its lines, and :func:`_marks`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, TEXT_AT_ONCE):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            codes = _codes("\n".join(texts))  # a line break ends a line, so no line spans two texts
            starts, ends, words = line_places(codes)
            lines = line_hashes(codes, starts, ends)
            places = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
            marks = _marks(lines, words, places, min_words)
            cuts = list(zip(places.tolist(), places[1:].tolist()))
            packed = [pa.array([x[s:e].tobytes() for s, e in cuts], pa.binary()) for x in (lines, words.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed, marks], names=["doc", "lines", "words", "marks"])

    texts = docs.select(key, "text")
    added = "lines binary, words binary, marks array<struct<mark:bigint,start:int,end:int>>"
    return saved(texts.mapInArrow(run, T.StructType([texts.schema["doc"], *T.StructType.fromDDL(added)])), "lines")


def _runs(line: np.ndarray, words: np.ndarray, limit: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of all runs in :func:`_run_ends`. The hash depends on the run's lines and their order only."""
    first, last = _run_ends(words, limit, min_words)
    some = np.flatnonzero(first <= limit)
    times = last[some] - first[some] + 1
    start = np.repeat(some, times)
    end = np.repeat(first[some] - np.cumsum(times) + times, times) + np.arange(len(start))
    # Sums of hashes weighted by powers of an odd number; its inverse moves each sum to the same power.
    power, inverse = (np.cumprod(np.full(len(line), x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(line * power, dtype=np.uint64))
    return start, end, ((sums[end] - sums[start]) * inverse[start]).view(np.int64)


def _spans(rows: DataFrame) -> DataFrame:
    """``doc, spans``: the union of each document's spans, as disjoint ones in order, stored.

    They grow with the corpus, so they are joined by sorting at every size and never sent to all tasks.
    """

    def added(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))
        return F.when(last["end"] >= span["start"], joined).otherwise(F.concat(spans, F.array(span)))

    found = F.sort_array(F.collect_set(F.struct("start", "end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    merged = rows.groupBy("doc").agg(found.alias("found")).select("doc", F.aggregate("found", none, added).alias("spans"))
    return saved(merged, "spans").hint("merge")


def document_runs(docs: DataFrame, key: Column, min_words: int) -> DataFrame:
    """``doc, start, end, run, again``: line spans of at least ``min_words`` words that may have a copy, with a hash.

    ``again`` marks copies of an earlier run in the same document.  Spans are left out where no run can have a
    copy, because its mark has none.
    """
    stored = _marked_lines(docs, key, min_words)
    marks = stored.select("doc", F.inline("marks"))
    shared = saved(marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "marks")
    open_ = stored.drop("marks").join(_spans(marks.join(shared, "mark")), "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, LINES_AT_ONCE):
            line = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            words = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int32)
            ends = np.cumsum([0, *(len(x.as_buffer()) // 8 for x in batch.column(1))])
            # The end of the open stretch that a line is in; the line's own place outside of any.
            covered = np.zeros(len(line) + 1, np.int64)
            found = batch.column(3).flatten()
            of = np.repeat(ends[:-1], batch.column(3).value_lengths().to_numpy())
            np.add.at(covered, found.field("start").to_numpy() + of, 1)
            np.add.at(covered, found.field("end").to_numpy() + of, -1)
            closed = np.cumsum(covered) <= 0
            closed_at = np.flatnonzero(closed)
            places, doc = np.arange(len(line)), np.repeat(np.arange(batch.num_rows), np.diff(ends))
            limit = np.minimum(closed_at[np.searchsorted(closed_at, places)], ends[1:][doc])
            start, end, hashes = _runs(line, words, limit, min_words)
            # Runs come in document order, so a stable sort leaves a document's equal runs together, the first one first.
            order = np.argsort(hashes, kind="stable")
            again = np.zeros(len(order), bool)
            again[order[1:]] = (np.diff(hashes[order]) == 0) & (np.diff(doc[start[order]]) == 0)
            columns = [pa.array((x - ends[doc[start]]).astype(np.int32)) for x in (start, end)]
            columns = [batch.column(0).take(pa.array(doc[start])), *columns, pa.array(hashes), pa.array(again)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "end", "run", "again"])

    schema = T.StructType([stored.schema["doc"], *T.StructType.fromDDL("start int, end int, run bigint, again boolean")])
    return saved(open_.mapInArrow(run, schema), "runs")


def repeated_runs(docs: DataFrame, key: Column, min_words: int = 30) -> DataFrame:
    """``doc, start, end``: line spans that repeat at least ``min_words`` words of earlier text.

    Runs are equal if their hashes are.  Of equal runs the first one in document order
    stays, the others are returned.  Spans overlap: together they are the maximal repeated runs.
    """
    runs = document_runs(docs, key, min_words)
    within, once = runs.where("again"), runs.where("not again").drop("again")
    first = once.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    # Stored, so that the join can split a run with very many copies.
    later = once.join(saved(first.drop("last"), "first-runs"), "run").where("doc > first")
    return later.select("doc", "start", "end").union(within.select("doc", "start", "end"))


def without_repeated_runs(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """``docs`` with later copies of repeated line runs taken out of ``text``.

    Adds ``n_removed``, the number of lines taken out.  The copy in the document with the smallest id
    stays; shorter repeated runs are left alone.  Every row is kept, also if
    nothing is left of its text.  Null texts stay null.  Rows that repeat both
    id and text are one document and are edited alike.  Documents with a null
    id come first in the order.  An input column named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    names, at, width = docs.columns, docs.columns.index("text"), len(docs.columns)
    key = _document(docs)
    runs = _spans(repeated_runs(docs, key, min_words))
    edits = docs.select(F.struct(*names).alias("row"), key).join(runs, "doc", "left").select("row.*", "spans")

    def edited(text: str, spans: list[dict]) -> tuple[str, int]:
        lines, kept, end = split_lines(text), [], 0
        removed = 0
        for span in spans:
            kept += lines[end : span["start"]]
            removed += max(0, span["end"] - max(end, span["start"]))
            end = max(end, span["end"])
        return "".join(kept + lines[end:]), removed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, removed = list(batch.columns[:width]), np.zeros(batch.num_rows, np.int64)
            changed = np.flatnonzero(batch.column(width).is_valid().to_numpy(zero_copy_only=False))
            if len(changed):
                texts = columns[at].to_pylist()
                for i in changed.tolist():
                    texts[i], removed[i] = edited(texts[i], batch.column(width)[i].as_py())
                columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], names=[*names, "n_removed"])

    return edits.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_removed", T.LongType())]))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``documents`` without line runs that repeat earlier documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_runs(docs).select("doc_id", "n_removed", "text")

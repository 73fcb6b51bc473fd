"""Writing archives: many small archives packed into few large ones of the same format.

Compressed records are copied as they are.  Where each record goes follows from
sizes alone, so a task writes its files from byte ranges of the old ones and no
archive bytes pass through a shuffle.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termclick.functions.text import crawl_of
from termclick.sources.archive import INDEX_SUFFIX, _open_range_reader, _read_range

RECORDS_PER_PIECE = 10_000  # records whose sizes one task sums up in order
COPIED_AT_ONCE = 8 * 1024 * 1024
PACKED_SCHEMA = "source_path string, source_record_no bigint, crawl string, file string, record_no bigint"


def packing_plan(records: DataFrame, target_bytes: int) -> DataFrame:
    """``records`` with ``crawl`` and ``file``, the name of the new data file that each record goes to.

    Records of up to half of ``target_bytes`` are laid end to end, by path and record number, and a
    file takes those that start within one half of ``target_bytes``.  So it never exceeds ``target_bytes``, and a crawl of B bytes
    has at most 1 + 2B / ``target_bytes`` files.  Each larger record gets a file of its own.
    """
    half = F.lit(target_bytes) / 2
    small = F.col("length") <= half
    size = F.when(small, F.col("length")).otherwise(0)
    placed = records.select("*", crawl_of("path").alias("crawl"), F.floor(F.col("record_no") / RECORDS_PER_PIECE).alias("piece"))
    # Sums over whole pieces first: of a crawl, one task sees a row per piece only.
    pieces = placed.groupBy("crawl", "path", "piece").agg(F.sum(size).alias("bytes"))
    before = F.sum("bytes").over(W.partitionBy("crawl").orderBy("path", "piece")) - F.col("bytes")
    pieces = pieces.select(F.col("path").alias("of_path"), F.col("piece").alias("of_piece"), before.alias("before"))
    joined = placed.join(pieces, (F.col("path") == F.col("of_path")) & (F.col("piece") == F.col("of_piece")))
    start = F.col("before") + F.sum(size).over(W.partitionBy("path", "piece").orderBy("record_no")) - size
    slot = F.format_string("packed-%08d", F.floor(start / half))
    own = F.concat(F.lit("large-"), F.md5(F.concat_ws(" ", F.col("record_no").cast("string"), "path").cast("binary")))
    return joined.select(*records.columns, "crawl", F.concat(F.when(small, slot).otherwise(own), F.lit(".z")).alias("file"))


class _Target:
    """A file that appears under its name only when it is complete, so that a task can be run again."""

    def __init__(self, path: str):
        self.path, self.part = path, f"{path}.{uuid.uuid4().hex}.part"
        self.files = None
        if "://" in path:
            from pyarrow import fs

            self.files, inner = fs.FileSystem.from_uri(path)
            self.path, self.part = inner, inner + self.part[len(path) :]
            self.files.create_dir(os.path.dirname(inner), recursive=True)
            self.out = self.files.open_output_stream(self.part)
        else:
            os.makedirs(os.path.dirname(path), exist_ok=True)
            self.out = open(self.part, "wb")

    def done(self) -> None:
        self.out.close()
        if self.files:
            self.files.move(self.part, self.path)
        else:
            os.replace(self.part, self.path)


class _NewArchive:
    """A data file and its index, filled with records of other archives."""

    def __init__(self, root: str, crawl: str, name: str):
        self.crawl, self.name, self.records = crawl, name, 0
        path = "/".join(filter(None, (root, f"crawl={crawl}" if crawl else "", name)))
        self.data, self.index = _Target(path), _Target(path + INDEX_SUFFIX)

    def add(self, rows: list[tuple[str, int, int, int]]) -> pa.RecordBatch:
        """Copy records (path, number, offset, length); neighbours in the old file are read in one go."""
        source, handle, first = None, None, 0
        while first < len(rows):
            old, _, start, size = rows[first]
            end = first + 1
            while end < len(rows) and rows[end][0] == old and rows[end][2] == start + size and size < COPIED_AT_ONCE:
                size += rows[end][3]
                end += 1
            if size:
                if old != source:
                    if handle:
                        handle.close()
                    source, handle = old, _open_range_reader(old)
                self.data.out.write(_read_range(handle, start, size))
            first = end
        if handle:
            handle.close()
        paths, numbers, _, lengths = zip(*rows)
        self.index.out.write(struct.pack(f"<{len(rows)}I", *lengths))
        columns = [
            pa.array(paths, pa.string()),
            pa.array(numbers, pa.int64()),
            *(pa.repeat(pa.scalar(x, pa.string()), len(rows)) for x in (self.crawl, self.name)),
            pa.array(range(self.records, self.records + len(rows)), pa.int64()),
        ]
        self.records += len(rows)
        return pa.RecordBatch.from_arrays(columns, names=["source_path", "source_record_no", "crawl", "file", "record_no"])

    def done(self) -> None:
        self.data.done()
        self.index.done()


def _copier(root: str):
    """Writes the files of a partition that is sorted by file; gives the new place of every record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            for (crawl, name), some in groupby(rows, key=lambda r: r[:2]):
                if archive is None or (archive.crawl, archive.name) != (crawl, name):
                    if archive:
                        archive.done()
                    archive = _NewArchive(root, crawl, name)
                yield archive.add([r[2:] for r in some])
        if archive:
            archive.done()

    return run


def write_packed(plan: DataFrame, root: str) -> DataFrame:
    """Write the records of a :func:`packing_plan` as archives under ``root``; lazily gives each record's new place.

    Columns: ``source_path, source_record_no, crawl, file, record_no``.  Files lie in ``crawl=...`` folders
    like their sources.  Running it again writes the same files.
    """
    local = root[len("file:") :] if root.startswith("file:") else root
    local = "/" + local.lstrip("/") if root.startswith("file:") else local
    rows = plan.select("crawl", "file", "path", "record_no", "offset", "length")
    dealt = rows.repartition("crawl", "file").sortWithinPartitions("crawl", "file", "path", "record_no")
    return dealt.mapInArrow(_copier(local.rstrip("/")), PACKED_SCHEMA)

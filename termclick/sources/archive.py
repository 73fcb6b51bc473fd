"""Indexed archives of zlib-compressed documents.

An archive is a pair of files::

    <name>        zlib(doc 0) zlib(doc 1) ... zlib(doc n-1)   no header or separators
    <name>.idx    len 0       len 1       ... len n-1         4-byte little-endian each

Each index entry is the compressed length of one record; a record's offset is
the sum of the lengths before it.  One to three stray bytes at the end of an
index belong to no entry and are ignored.

Archives arrive either as files in a folder (:func:`load_archive_files` lists
them with Spark's ``binaryFile`` source) or as tables with the same shape
(``path``, ``length``, ``content``, and optionally ``modified_at``).  Either way the
work is split the same way:

1. Index files are decoded on the executors, vectorized with numpy inside
   ``mapInArrow`` (no shuffle; the index is about 0.1% of the data).
2. The same pass cuts every archive into chunks of about ``bytes_per_task``
   compressed bytes, or ``MAX_BYTES_AT_ONCE`` if that is less, on record boundaries,
   so one huge archive is read by many tasks, like the original input format's splits.
3. Chunks are matched to their data by path.  With file input each task reads
   only its byte range from storage; with table input the chunk is cut out of
   the content column by a JVM ``substring``.
4. Chunks are spread over tasks by ``(path, chunk_no)`` and inflated in Arrow
   batches, one Python call per batch.

The result never depends on ``bytes_per_task``: every record belongs to exactly
one chunk, and each record is decoded on its own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SUFFIX = ".idx"
DEFAULT_BYTES_PER_TASK = 104_857_600

# A chunk also ends after this many records, so an index with very many
# (for example zero-length) entries still gives bounded tasks.
MAX_RECORDS_PER_CHUNK = 50_000
# Decoded index rows and inflated text are emitted in Arrow batches of at most
# this many rows / text bytes.
MAX_ROWS_PER_BATCH = 65_536
MAX_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024
# A task may get all its compressed bytes in one Arrow batch, and a chunk always
# comes whole.  So no chunk is larger than this (but for a single larger record), and
# more tasks share the archives where one would get more.
MAX_BYTES_AT_ONCE = 8 * 1024 * 1024

STATUS_OK = "ok"
STATUS_CORRUPT = "corrupt"
STATUS_TRUNCATED = "truncated"

INDEX_SCHEMA = "path string, record_no bigint, offset bigint, length bigint"
CHUNK_SCHEMA = (
    "path string, chunk_no bigint, first_record_no bigint, start bigint, end bigint, lengths binary"
)
RECORD_SCHEMA = (
    "path string, record_no bigint, offset bigint, length bigint, text string, status string, "
    "inflated_bytes bigint"
)
RECORD_COLUMNS = ["path", "record_no", "text", "status"]


class MissingIndexError(RuntimeError):
    """A data file has no index file beside it."""


# ---------------------------------------------------------------------------
# Listing files


def load_archive_files(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """List the archive data files and index files under ``path`` (a folder or glob, or a list of paths).

    Returns ``(data_files, index_files)``, both with columns ``path``,
    ``modified_at``, ``length`` and ``content``.  ``content`` is read lazily:
    a query that selects only ``path`` and ``length`` reads no file bytes.
    Index files are never treated as data.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .withColumnRenamed("modificationTime", "modified_at")
        .withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))
    )
    is_index = F.col("path").endswith(INDEX_SUFFIX)
    return files.where(~is_index), files.where(is_index)


def _data_path_of_index(index_path):
    return F.expr(f"substring({index_path}, 1, length({index_path}) - {len(INDEX_SUFFIX)})")


def missing_index_summary(data_files: DataFrame, index_files: DataFrame) -> tuple[int, str | None, int]:
    """Return ``(missing, example_path, total_data_bytes)`` for a set of archives.

    One small aggregate job over file paths and sizes only; no content is read.
    """
    indexed = index_files.select(_data_path_of_index("path").alias("path")).distinct()
    indexed = indexed.withColumn("_indexed", F.lit(True))
    row = (
        data_files.select("path", "length")
        .join(indexed, "path", "left")
        .agg(
            F.count_if(F.col("_indexed").isNull()).alias("missing"),
            F.min(F.when(F.col("_indexed").isNull(), F.col("path"))).alias("example"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        )
        .first()
    )
    return int(row["missing"]), row["example"], int(row["bytes"])


def check_indexes(data_files: DataFrame, index_files: DataFrame) -> int:
    """Fail naming a data file that has no index; return the total data bytes."""
    missing, example, total = missing_index_summary(data_files, index_files)
    if missing:
        more = f" and {missing - 1} more" if missing > 1 else ""
        raise MissingIndexError(f"archive data file has no index: {example}{more}")
    return total


# ---------------------------------------------------------------------------
# Index decoding (runs on executors)


def _index_entries(content: bytes) -> np.ndarray:
    n = len(content) // 4
    return np.frombuffer(content, dtype="<u4", count=n).astype(np.int64)


def _strip_index_suffix(path: str) -> str:
    return path[: -len(INDEX_SUFFIX)] if path.endswith(INDEX_SUFFIX) else path


def _decode_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, index_path in enumerate(paths):
            lengths = _index_entries(contents[i].as_py() or b"")
            offsets = np.cumsum(lengths) - lengths
            path = _strip_index_suffix(index_path)
            for s in range(0, len(lengths), MAX_ROWS_PER_BATCH):
                e = min(s + MAX_ROWS_PER_BATCH, len(lengths))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(pa.scalar(path, pa.string()), e - s),
                        pa.array(np.arange(s, e, dtype=np.int64)),
                        pa.array(offsets[s:e]),
                        pa.array(lengths[s:e]),
                    ],
                    names=["path", "record_no", "offset", "length"],
                )


def _chunk_bounds(offsets: np.ndarray, bytes_per_task: int) -> list[tuple[int, int]]:
    """Cut records into runs of about ``bytes_per_task`` compressed bytes.

    A record joins the chunk its offset falls in; a chunk also ends after
    MAX_RECORDS_PER_CHUNK records.  Returns (first, last_exclusive) pairs.
    """
    n = len(offsets)
    if n == 0:
        return []
    byte_chunk = offsets // bytes_per_task
    starts = np.concatenate(([0], np.flatnonzero(np.diff(byte_chunk)) + 1, [n]))
    bounds = []
    for a, b in zip(starts[:-1], starts[1:]):
        for s in range(int(a), int(b), MAX_RECORDS_PER_CHUNK):
            bounds.append((s, min(s + MAX_RECORDS_PER_CHUNK, int(b))))
    return bounds


def _plan_chunk_batches(bytes_per_task: int):
    def plan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, index_path in enumerate(paths):
                content = contents[i].as_py() or b""
                lengths = _index_entries(content)
                offsets = np.cumsum(lengths) - lengths
                path = _strip_index_suffix(index_path)
                cols: dict[str, list] = {k: [] for k in ("chunk_no", "first", "start", "end", "lengths")}
                for chunk_no, (s, e) in enumerate(_chunk_bounds(offsets, bytes_per_task)):
                    cols["chunk_no"].append(chunk_no)
                    cols["first"].append(s)
                    cols["start"].append(int(offsets[s]))
                    cols["end"].append(int(offsets[e - 1] + lengths[e - 1]))
                    cols["lengths"].append(content[4 * s : 4 * e])
                if not cols["chunk_no"]:
                    # An empty index still marks its data file as indexed.
                    for key, value in (("chunk_no", 0), ("first", 0), ("start", 0), ("end", 0), ("lengths", b"")):
                        cols[key].append(value)
                if cols["chunk_no"]:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.repeat(pa.scalar(path, pa.string()), len(cols["chunk_no"])),
                            pa.array(cols["chunk_no"], pa.int64()),
                            pa.array(cols["first"], pa.int64()),
                            pa.array(cols["start"], pa.int64()),
                            pa.array(cols["end"], pa.int64()),
                            pa.array(cols["lengths"], pa.binary()),
                        ],
                        names=["path", "chunk_no", "first_record_no", "start", "end", "lengths"],
                    )

    return plan_chunks


INDEX_SUMMARY_SCHEMA = (
    "path string, records bigint, zero_length bigint, stray_index_bytes bigint, indexed_bytes bigint"
)


def _summarize_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        cols: dict[str, list] = {k: [] for k in ("path", "records", "zero", "stray", "bytes")}
        for i, index_path in enumerate(paths):
            content = contents[i].as_py() or b""
            lengths = _index_entries(content)
            cols["path"].append(_strip_index_suffix(index_path))
            cols["records"].append(len(lengths))
            cols["zero"].append(int(np.count_nonzero(lengths == 0)))
            cols["stray"].append(len(content) % 4)
            cols["bytes"].append(int(lengths.sum()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["path"], pa.string())]
            + [pa.array(cols[k], pa.int64()) for k in ("records", "zero", "stray", "bytes")],
            names=["path", "records", "zero_length", "stray_index_bytes", "indexed_bytes"],
        )


def index_summary(index_files: DataFrame) -> DataFrame:
    """Per index file: ``path`` (of its data file), ``records``, ``zero_length``,
    ``stray_index_bytes`` and ``indexed_bytes`` (sum of entries); one pass, no shuffle."""
    return index_files.select("path", "content").mapInArrow(_summarize_index_batches, INDEX_SUMMARY_SCHEMA)


def read_archive_index(index_files: DataFrame) -> DataFrame:
    """One row per index entry: ``path`` (of the data file), ``record_no``, ``offset``, ``length``.

    ``index_files`` has ``path`` and ``content`` columns, one row per index
    file.  Trailing bytes that do not complete an entry are ignored; an empty
    index gives no rows.  Nothing is checked against the data file here.
    """
    return index_files.select("path", "content").mapInArrow(_decode_index_batches, INDEX_SCHEMA)


def plan_archive_chunks(index_files: DataFrame, bytes_per_task: int = DEFAULT_BYTES_PER_TASK) -> DataFrame:
    """One row per chunk of about ``bytes_per_task`` compressed bytes, on record boundaries.

    ``lengths`` holds the chunk's own index entries, so a chunk can be decoded
    without the rest of its index.  An empty index gives one empty chunk, so
    every index file has at least one row.
    """
    if bytes_per_task <= 0:
        raise ValueError("bytes_per_task must be positive")
    return index_files.select("path", "content").mapInArrow(
        _plan_chunk_batches(int(bytes_per_task)), CHUNK_SCHEMA
    )


# ---------------------------------------------------------------------------
# Record decoding (runs on executors)


def inflate_record(raw: bytes) -> tuple[str, str | None, int | None]:
    """Decode one record: ``(status, text, inflated_bytes)``.

    A record is 'ok' only when its bytes are exactly one complete zlib stream
    (RFC 1950): a bad header, a cut-off stream, a failed checksum or bytes
    after the stream make it 'corrupt'.  An empty record is an empty document.
    Invalid UTF-8 becomes U+FFFD, one per maximal ill-formed subsequence.
    """
    if not raw:
        return STATUS_OK, "", 0
    inflater = zlib.decompressobj()
    try:
        out = inflater.decompress(raw)
        out += inflater.flush()
    except zlib.error:
        return STATUS_CORRUPT, None, None
    if not inflater.eof or inflater.unused_data:
        return STATUS_CORRUPT, None, None
    return STATUS_OK, out.decode("utf-8", errors="replace"), len(out)


class _RecordBatchBuilder:
    def __init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        keys = ("path", "record_no", "offset", "length", "text", "status", "inflated")
        self.cols: dict[str, list] = {k: [] for k in keys}
        self.text_bytes = 0

    def add(self, path, record_no, offset, length, status, text, inflated) -> None:
        self.cols["path"].append(path)
        self.cols["record_no"].append(record_no)
        self.cols["offset"].append(offset)
        self.cols["length"].append(length)
        # Held as UTF-8: a string with a single emoji takes four bytes a letter.
        self.cols["text"].append(None if text is None else text.encode("utf-8"))
        self.cols["status"].append(status)
        self.cols["inflated"].append(inflated)
        self.text_bytes += inflated or 0

    def full(self) -> bool:
        return len(self.cols["path"]) >= MAX_ROWS_PER_BATCH or self.text_bytes >= MAX_TEXT_BYTES_PER_BATCH

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.cols["path"]:
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array(self.cols["path"], pa.string()),
                    pa.array(self.cols["record_no"], pa.int64()),
                    pa.array(self.cols["offset"], pa.int64()),
                    pa.array(self.cols["length"], pa.int64()),
                    pa.array(self.cols["text"], pa.string()),
                    pa.array(self.cols["status"], pa.string()),
                    pa.array(self.cols["inflated"], pa.int64()),
                ],
                names=["path", "record_no", "offset", "length", "text", "status", "inflated_bytes"],
            )
            self._reset()
            yield batch


def _decode_chunk(out: _RecordBatchBuilder, path, first, start, lengths_bin, data: bytes, file_length):
    lengths = _index_entries(lengths_bin)
    offsets = start + np.cumsum(lengths) - lengths
    for k in range(len(lengths)):
        off, n = int(offsets[k]), int(lengths[k])
        if off + n > file_length:
            status, text, inflated = STATUS_TRUNCATED, None, None
        else:
            status, text, inflated = inflate_record(data[off - start : off - start + n])
        out.add(path, first + k, off, n, status, text, inflated)
        if out.full():
            yield from out.flush()


def _inflate_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks that carry their bytes: columns of CHUNK_SCHEMA plus ``data`` and ``file_length``."""
    out = _RecordBatchBuilder()
    names = ("path", "first_record_no", "start", "lengths", "data", "file_length")
    for batch in batches:
        columns = [batch.column(name) for name in names]
        for i in range(batch.num_rows):
            # One chunk at a time, so that only its bytes are copied.
            path, first, start, lengths, data, file_length = (column[i].as_py() for column in columns)
            yield from _decode_chunk(out, path, first, start, lengths, data or b"", file_length)
    yield from out.flush()


def _open_range_reader(path: str):
    """Open ``path`` for ranged reads: local paths directly, others through pyarrow.fs."""
    if path.startswith("file:"):
        local = path[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    from pyarrow import fs

    # Hadoop's names for the S3 scheme are unknown to pyarrow.
    scheme, _, rest = path.partition("://")
    filesystem, inner = fs.FileSystem.from_uri(f"s3://{rest}" if scheme in ("s3a", "s3n") else path)
    return filesystem.open_input_file(inner)


def _read_range(handle, start: int, size: int) -> bytes:
    handle.seek(start)
    return handle.read(size)


def _read_chunk_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks that name their file: read each chunk's byte range, then decode it."""
    out = _RecordBatchBuilder()
    handle, handle_path = None, None
    try:
        for batch in batches:
            b = batch.to_pydict()
            for i in range(batch.num_rows):
                path, start, end, file_length = b["path"][i], b["start"][i], b["end"][i], b["file_length"][i]
                size = max(0, min(end, file_length) - start)
                data = b""
                if size:
                    if path != handle_path:
                        if handle is not None:
                            handle.close()
                        handle, handle_path = _open_range_reader(path), path
                    data = _read_range(handle, start, size)
                yield from _decode_chunk(
                    out, path, b["first_record_no"][i], start, b["lengths"][i], data, file_length
                )
        yield from out.flush()
    finally:
        if handle is not None:
            handle.close()


# ---------------------------------------------------------------------------
# Readers


def _task_count(spark: SparkSession, total_bytes: int, bytes_per_task: int) -> int:
    by_bytes = math.ceil(total_bytes / bytes_per_task) if total_bytes else 1
    return max(1, by_bytes, spark.sparkContext.defaultParallelism)


def _read_archive_with_bytes(
    data_files: DataFrame, index_files: DataFrame, bytes_per_task: int, require_index: bool = True
) -> DataFrame:
    spark = data_files.sparkSession
    sizes = data_files.agg(
        F.coalesce(F.sum("length"), F.lit(0)).alias("total"), F.coalesce(F.max("length"), F.lit(0)).alias("largest")
    ).first()
    total, largest = int(sizes["total"]), int(sizes["largest"])
    chunk_bytes = min(bytes_per_task, MAX_BYTES_AT_ONCE)
    chunks = plan_archive_chunks(index_files, chunk_bytes)
    data = data_files.select("path", F.col("length").alias("file_length"), "content")
    # The chunk table is index-sized; Spark broadcasts it when it is small
    # enough (checked at run time by adaptive execution) and otherwise
    # joins by path.  Every indexed data file matches at least one chunk, so
    # a data file left without a match has no index: that fails the read,
    # naming the file, within the same job.
    if require_index:
        joined = data.join(chunks, "path", "left")
        missing = F.raise_error(F.concat(F.lit("archive data file has no index: "), F.col("path")))
        chunk_no = F.coalesce(F.col("chunk_no"), missing.cast("bigint")).alias("chunk_no")
    else:
        joined = data.join(chunks, "path")
        chunk_no = F.col("chunk_no")
    sliced = joined.select(
        "path",
        chunk_no,
        "first_record_no",
        "start",
        "end",
        "lengths",
        "file_length",
        # A damaged index may name places far beyond the file's end; those have no bytes.
        F.when(
            F.col("start") < F.col("file_length"),
            F.substring(
                "content",
                (F.col("start") + 1).cast("int"),
                (F.least("end", "file_length") - F.col("start")).cast("int"),
            ),
        )
        .otherwise(F.lit(b"").cast("binary"))
        .alias("data"),
    )
    # An index whose data file is absent still gives its rows: nothing of
    # the file exists, so its records read as truncated.  Finding them needs
    # only the data paths, not their content.
    orphans = chunks.join(data_files.select("path"), "path", "left_anti").select(
        "path",
        "chunk_no",
        "first_record_no",
        "start",
        "end",
        "lengths",
        F.lit(0).cast("bigint").alias("file_length"),
        F.lit(b"").cast("binary").alias("data"),
    )
    located = sliced.unionByName(orphans)
    # Chunks are spread over tasks when some file holds more than one task's
    # bytes, when the files sit in fewer partitions than the cluster has
    # cores, or when together they hold more than a task may get at once.  The
    # number of partitions does not tell how the bytes lie in them: a stored
    # table may keep all its rows in one group, which one task reads whole.
    cores = spark.sparkContext.defaultParallelism
    partitions = data_files.rdd.getNumPartitions()
    if largest > chunk_bytes or partitions < cores or total > MAX_BYTES_AT_ONCE:
        located = located.repartition(_task_count(spark, total, chunk_bytes), "path", "chunk_no")
    return located.mapInArrow(_inflate_chunk_rows, RECORD_SCHEMA)


def read_archive_records(
    data_files: DataFrame,
    index_files: DataFrame,
    bytes_per_task: int = DEFAULT_BYTES_PER_TASK,
    require_index: bool = True,
) -> DataFrame:
    """:func:`read_archive` plus each record's ``offset`` and ``length`` and,
    for 'ok' records, ``inflated_bytes``.

    With ``require_index=False`` data files without an index are skipped
    instead of failing the read (for reports about such files).
    """
    return _read_archive_with_bytes(data_files, index_files, bytes_per_task, require_index)


def read_archive(
    data_files: DataFrame, index_files: DataFrame, bytes_per_task: int = DEFAULT_BYTES_PER_TASK
) -> DataFrame:
    """One row per indexed record: ``path``, ``record_no``, ``text``, ``status``.

    ``data_files`` and ``index_files`` are tables of whole files (``path``,
    ``length``, ``content``); an index belongs to the data file whose path it
    extends by ``.idx``.  ``status`` is 'truncated' when the data file ends
    before the record does, 'corrupt' unless the record is exactly one
    complete zlib stream, and 'ok' otherwise; ``text`` is null unless 'ok'.

    A data file without an index makes the read fail with an error naming
    it (call :func:`check_indexes` first to fail before any work starts).
    ``bytes_per_task`` sets how many compressed bytes one task decodes; it
    never changes the result.
    """
    return read_archive_records(data_files, index_files, bytes_per_task).select(*RECORD_COLUMNS)


def _confirm_missing_with_filesystem(spark: SparkSession, data_path: str) -> bool:
    """``binaryFile`` skips zero-byte files; ask the file system whether the index exists."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(data_path + INDEX_SUFFIX)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(hpath)


def read_archive_files(
    spark: SparkSession, path: str | list[str], bytes_per_task: int = DEFAULT_BYTES_PER_TASK
) -> DataFrame:
    """Read every archive under ``path`` with ranged reads: one row per indexed record.

    Same result as :func:`read_archive`, but each task reads only its chunk's
    byte range from storage, so no archive bytes are shuffled.  Raises
    :class:`MissingIndexError` naming a data file that has no index.
    """
    return read_archive_file_records(spark, path, bytes_per_task).select(*RECORD_COLUMNS)


def read_archive_file_records(
    spark: SparkSession, path: str | list[str], bytes_per_task: int = DEFAULT_BYTES_PER_TASK
) -> DataFrame:
    """:func:`read_archive_files` plus each record's place in its file, as in :func:`read_archive_records`."""
    if bytes_per_task <= 0:
        raise ValueError("bytes_per_task must be positive")
    data_files, index_files = load_archive_files(spark, path)
    missing, example, total = missing_index_summary(data_files, index_files)
    if missing:
        # An empty index file is invisible to the listing; only a truly
        # absent index is an error.
        indexed = index_files.select(_data_path_of_index("path").alias("path"))
        absent = (
            data_files.select("path")
            .join(indexed, "path", "left_anti")
            .orderBy("path")
        )
        for row in absent.toLocalIterator():
            if _confirm_missing_with_filesystem(spark, row["path"]):
                raise MissingIndexError(f"archive data file has no index: {row['path']}")
    chunks = plan_archive_chunks(index_files, min(bytes_per_task, MAX_BYTES_AT_ONCE))
    sizes = data_files.select("path", F.col("length").alias("file_length"))
    # Records of an index whose data file is absent or empty read as truncated.
    located = chunks.join(sizes, "path", "left").na.fill(0, ["file_length"])
    spread = located.repartition(_task_count(spark, total, bytes_per_task), "path", "chunk_no")
    return spread.mapInArrow(_read_chunk_files, RECORD_SCHEMA)

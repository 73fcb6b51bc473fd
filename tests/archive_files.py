"""Helpers that build small archives for tests."""

from __future__ import annotations

import os
import struct
import zlib


def encode_archive(texts: list[str | bytes]) -> tuple[bytes, bytes]:
    """Compress each text as its own zlib stream; return (data, index) bytes."""
    records = [zlib.compress(t.encode("utf-8") if isinstance(t, str) else t) for t in texts]
    data = b"".join(records)
    index = b"".join(struct.pack("<I", len(r)) for r in records)
    return data, index


def archive_tables(spark, archives: dict[str, tuple[bytes, bytes | None]]):
    """Data and index tables, shaped like Spark's binaryFile rows, from {path: (data, index)}."""
    data_rows = [(p, len(d), bytearray(d)) for p, (d, _) in archives.items()]
    index_rows = [(p + ".idx", len(i), bytearray(i)) for p, (_, i) in archives.items() if i is not None]
    schema = "path string, length bigint, content binary"
    return spark.createDataFrame(data_rows, schema), spark.createDataFrame(index_rows, schema)


def write_archive_files(folder: str, archives: dict[str, tuple[bytes, bytes | None]]) -> None:
    """Write {relative path: (data, index)} as files under ``folder``."""
    for rel, (data, index) in archives.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        if index is not None:
            with open(path + ".idx", "wb") as f:
                f.write(index)


def brute_force_records(archives: dict[str, tuple[bytes, bytes | None]]) -> list[tuple]:
    """Decode archives record by record in plain Python: (path, record_no, text, status)."""
    out = []
    for path, (data, index) in archives.items():
        if index is None:
            continue
        offset = 0
        for no in range(len(index) // 4):
            (length,) = struct.unpack_from("<I", index, 4 * no)
            if offset + length > len(data):
                out.append((path, no, None, "truncated"))
            elif length == 0:
                out.append((path, no, "", "ok"))
            else:
                d = zlib.decompressobj()
                try:
                    raw = d.decompress(data[offset : offset + length]) + d.flush()
                    ok = d.eof and not d.unused_data
                except zlib.error:
                    ok = False
                if ok:
                    out.append((path, no, raw.decode("utf-8", "replace"), "ok"))
                else:
                    out.append((path, no, None, "corrupt"))
            offset += length
    return sorted(out, key=lambda r: (r[0], r[1]))

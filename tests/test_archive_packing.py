"""Packing many small archives into few large ones."""

from __future__ import annotations

import glob
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from termclick.operators.terms import document_frequency
from termclick.plans import jobs
from termclick.sources.archive import MissingIndexError, read_archive_files


def write(root, crawl, name, records, index=True):
    """An archive from compressed records; ``None`` stands for a damaged one."""
    folder = os.path.join(root, f"crawl={crawl}")
    os.makedirs(folder, exist_ok=True)
    raw = [b"not zlib" if r is None else r for r in records]
    with open(os.path.join(folder, name), "wb") as f:
        f.write(b"".join(raw))
    if index:
        with open(os.path.join(folder, name + ".idx"), "wb") as f:
            f.write(struct.pack(f"<{len(raw)}I", *map(len, raw)))


@pytest.fixture
def small_archives(tmp_path):
    """Made-up archives of two crawls with damaged, empty, repeated and large records and bytes that are no UTF-8."""
    r = random.Random(4)
    root = str(tmp_path / "in" / "corpus")
    for crawl, archives in (("2026-01-01", 7), ("2026-01-02", 3)):
        for a in range(archives):
            texts = [" ".join(r.choice("abcdefgh") * r.randrange(1, 9) for _ in range(r.randrange(60))) for _ in range(r.randrange(1, 40))]
            records = [zlib.compress(t.encode()) for t in texts] + [None, b"", zlib.compress(b"\xff\xfe odd"), zlib.compress(b"same")]
            records.append(zlib.compress(r.randbytes(3000 if a == 2 else 700)))
            write(root, crawl, f"arc-{a}.z", r.sample(records, len(records)))
    write(root, "2026-01-02", "arc-empty.z", [])
    return root


def bytes_of(record_files):
    """Multiset of (crawl, inflated bytes) over all readable records, and the sizes of the data files, by crawl."""
    found, sizes = Counter(), defaultdict(list)
    for path in record_files:
        crawl = path.split("crawl=")[1].split("/")[0]
        data, index = open(path, "rb").read(), open(path + ".idx", "rb").read()
        lengths = struct.unpack(f"<{len(index) // 4}I", index)
        sizes[crawl].append((len(data), len(lengths)))
        at = 0
        for n in lengths:
            if data[at : at + n] != b"not zlib":
                found[crawl, zlib.decompress(data[at : at + n]) if n else b""] += 1
            at += n
    return found, sizes


@pytest.mark.parametrize("target", [700, 4000, 10**9])
def test_packed_archives_hold_the_same_records(spark, tmp_path, small_archives, monkeypatch, target):
    monkeypatch.setattr("termclick.sources.archive_writer.RECORDS_PER_PIECE", 8)
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    rows = jobs.archive_repack_job(spark, small_archives, out, bad, target).collect()
    new = [p for p in glob.glob(f"{out}/**/*", recursive=True) if p.endswith(".z")]
    before, _ = bytes_of(p for p in glob.glob(f"{small_archives}/*/*.z"))
    after, sizes = bytes_of(new)
    assert after == before
    for files in sizes.values():
        assert len(files) <= 1 + 2 * sum(n for n, _ in files) / target
        assert all(n <= target or records == 1 for n, records in files)

    old = {(r["path"], r["record_no"]): r for r in read_archive_files(spark, small_archives).collect()}
    assert {(r["source_path"], r["source_record_no"]): r["text"] for r in rows} == {k: r["text"] for k, r in old.items() if r["status"] == "ok"}
    assert len({(r["archive"], r["record_no"]) for r in rows}) == len(rows)
    assert all(f"crawl={r['crawl']}/" in r["source_path"] and f"crawl={r['crawl']}/" in r["archive"] for r in rows)
    assert {(r["path"], r["record_no"]) for r in spark.read.parquet(bad).collect()} == {k for k, r in old.items() if r["status"] != "ok"}
    counts = [sorted(document_frequency(read_archive_files(spark, p)).collect()) for p in (small_archives, out)]
    assert counts[0] == counts[1]


def test_a_missing_index_fails_before_anything_is_written(spark, tmp_path, small_archives):
    write(small_archives, "2026-01-02", "arc-lost.z", [zlib.compress(b"x")], index=False)
    with pytest.raises(MissingIndexError, match="arc-lost.z"):
        jobs.archive_repack_job(spark, small_archives, str(tmp_path / "out"), str(tmp_path / "bad"))
    assert not (tmp_path / "out").exists() and not (tmp_path / "bad").exists()


def test_an_existing_output_is_left_alone(spark, tmp_path, small_archives):
    (tmp_path / "out").mkdir()
    with pytest.raises(jobs.OutputExistsError):
        jobs.archive_repack_job(spark, small_archives, str(tmp_path / "out"), str(tmp_path / "bad"))

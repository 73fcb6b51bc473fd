"""Archive index decoding and record reading."""

from __future__ import annotations

import os
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from archive_files import archive_tables, brute_force_records, encode_archive, write_archive_files
from result_rows import rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termclick.operators.terms import document_frequency
from termclick.sources.archive import (
    MissingIndexError,
    _inflate_chunk_rows,
    check_indexes,
    index_summary,
    inflate_record,
    read_archive,
    read_archive_files,
    read_archive_index,
    read_archive_records,
)

# The three-record archive: 'a b', 'B c' and an empty document.
DATA = bytes.fromhex("789c4b5448020001c800e4" "789c7352480600016c00c6" "789c030000000001")
INDEX = bytes.fromhex("0b000000" "0b000000" "08000000")


def frequencies(spark, archives, bytes_per_task=104_857_600):
    data, index = archive_tables(spark, archives)
    return rows(document_frequency(read_archive(data, index, bytes_per_task)))


def test_index_rows_have_offsets_and_lengths(spark):
    _, index = archive_tables(spark, {"x.z": (DATA, INDEX + b"\x01\x02")})
    assert rows(read_archive_index(index)) == [("x.z", 0, 0, 11), ("x.z", 1, 11, 11), ("x.z", 2, 22, 8)]


def test_index_summary_counts_entries_and_stray_bytes(spark):
    _, index = archive_tables(spark, {"x.z": (DATA, INDEX + b"\x00\x00\x00\x00\x07")})
    assert rows(index_summary(index)) == [("x.z", 4, 1, 1, 30)]


def test_three_record_archive(spark):
    data, index = archive_tables(spark, {"x.z": (DATA, INDEX)})
    assert rows(read_archive(data, index)) == [
        ("x.z", 0, "a b", "ok"),
        ("x.z", 1, "B c", "ok"),
        ("x.z", 2, "", "ok"),
    ]
    assert frequencies(spark, {"x.z": (DATA, INDEX)}) == [("a", 1), ("b", 2), ("c", 1)]


@pytest.mark.parametrize("budget", [1, 10, 11, 12, 30, 104_857_600])
def test_any_budget_reads_each_record_once(spark, budget):
    assert frequencies(spark, {"x.z": (DATA, INDEX)}, budget) == [("a", 1), ("b", 2), ("c", 1)]


def test_stray_index_bytes_are_ignored(spark):
    assert frequencies(spark, {"x.z": (DATA, INDEX + b"\x05\x06")}) == [("a", 1), ("b", 2), ("c", 1)]


def test_corrupt_record_is_marked(spark):
    broken = DATA[:11] + b"\x00" + DATA[12:]
    data, index = archive_tables(spark, {"x.z": (broken, INDEX)})
    got = rows(read_archive(data, index), "record_no", "status")
    assert got == [(0, "ok"), (1, "corrupt"), (2, "ok")]
    assert frequencies(spark, {"x.z": (broken, INDEX)}) == [("a", 1), ("b", 1)]


def test_half_stream_is_corrupt():
    import zlib

    stream = zlib.compress(b"hello world " * 50)
    assert inflate_record(stream[: len(stream) // 2])[0] == "corrupt"
    assert inflate_record(stream + b"x")[0] == "corrupt"
    assert inflate_record(stream[:-1] + bytes([stream[-1] ^ 1]))[0] == "corrupt"
    assert inflate_record(stream) == ("ok", "hello world " * 50, 600)


def test_truncated_file_marks_missing_records(spark):
    data, index = archive_tables(spark, {"x.z": (DATA[:15], INDEX)})
    got = rows(read_archive(data, index), "record_no", "text", "status")
    assert got == [(0, "a b", "ok"), (1, None, "truncated"), (2, None, "truncated")]


def test_empty_archive_gives_no_rows(spark):
    data, index = archive_tables(spark, {"e.z": (b"", b"")})
    assert read_archive(data, index).count() == 0


def test_missing_index_is_an_error_naming_the_file(spark):
    data, index = archive_tables(spark, {"x.z": (DATA, INDEX), "lonely.z": (DATA, None), "e.z": (b"", b"")})
    with pytest.raises(MissingIndexError, match="lonely.z"):
        check_indexes(data, index)
    with pytest.raises(Exception, match="no index: lonely.z"):
        read_archive(data, index).collect()


def test_empty_index_is_not_missing(spark):
    data, index = archive_tables(spark, {"x.z": (DATA, INDEX), "e.z": (b"", b"")})
    assert read_archive(data, index).count() == 3


def test_index_without_data_file_reads_as_truncated(spark):
    data, _ = archive_tables(spark, {"x.z": (DATA, INDEX)})
    _, index = archive_tables(spark, {"x.z": (DATA, INDEX), "gone.z": (DATA, INDEX + bytes(4))})
    got = [r for r in rows(read_archive(data, index)) if r[0] == "gone.z"]
    # Entries 11, 11, 8 and 0 bytes: even the empty record at offset 30 lies past the end of nothing.
    assert got == [("gone.z", n, None, "truncated") for n in range(4)]


def test_large_inflation_is_read_whole(spark):
    text = "a " * 50000 + "tail"
    d, i = encode_archive([text])
    assert frequencies(spark, {"x.z": (d, i)}) == [("a", 1), ("tail", 1)]


def test_invalid_utf8_becomes_replacement_characters(spark):
    d, i = encode_archive([b"ok \xff\xfe done \xed\xa0\x80"])
    data, index = archive_tables(spark, {"x.z": (d, i)})
    [(text,)] = rows(read_archive(data, index), "text")
    assert text == "ok �� done ���"


def test_zero_length_records_are_empty_documents(spark):
    d, i = encode_archive(["one"])
    index = i + struct.pack("<I", 0)
    data, idx = archive_tables(spark, {"x.z": (d, index)})
    assert rows(read_archive(data, idx), "record_no", "text", "status") == [(0, "one", "ok"), (1, "", "ok")]


def test_record_offsets_and_inflated_sizes(spark):
    data, index = archive_tables(spark, {"x.z": (DATA, INDEX)})
    got = rows(read_archive_records(data, index), "record_no", "offset", "length", "inflated_bytes")
    assert got == [(0, 0, 11, 3), (1, 11, 11, 3), (2, 22, 8, 0)]


# Made-up documents for the property test: random text, including
# characters outside the letter class.
texts = st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=0, max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=texts, budget=st.integers(min_value=1, max_value=400))
def test_result_does_not_depend_on_budget(spark, docs, budget):
    d, i = encode_archive(docs)
    archives = {"p/a.z": (d, i), "p/b.z": (d, i)}
    data, index = archive_tables(spark, archives)
    expected = brute_force_records(archives)
    assert rows(read_archive(data, index, budget)) == sorted(expected)


def _stored_archives(folder):
    data = pq.read_table(os.path.join(folder, "archive_data.parquet")).to_pylist()
    index = {r["path"]: r["content"] for r in pq.read_table(os.path.join(folder, "archive_index.parquet")).to_pylist()}
    return {r["path"]: (r["content"], index.get(r["path"] + ".idx")) for r in data}


@pytest.mark.parametrize("budget", [4096, 104_857_600])
def test_stored_archives_match_brute_force(spark, sf001, budget):
    archives = _stored_archives(sf001)
    data = spark.read.parquet(os.path.join(sf001, "archive_data.parquet"))
    index = spark.read.parquet(os.path.join(sf001, "archive_index.parquet"))
    assert rows(read_archive(data, index, budget)) == brute_force_records(archives)


def test_file_reader_matches_table_reader(spark, sf001, tmp_path):
    archives = _stored_archives(sf001)
    write_archive_files(str(tmp_path), archives)
    got = read_archive_files(spark, str(tmp_path), 2048)
    prefix = "file:" + str(tmp_path) + "/"
    decoded = sorted((p.replace(prefix, ""), n, t, s) for p, n, t, s in rows(got))
    assert decoded == brute_force_records(archives)


def test_file_reader_rejects_missing_index(spark, tmp_path):
    write_archive_files(str(tmp_path), {"a/x.z": (DATA, INDEX), "a/y.z": (DATA, None)})
    with pytest.raises(MissingIndexError, match="y.z"):
        read_archive_files(spark, str(tmp_path))


def test_file_reader_accepts_empty_archive(spark, tmp_path):
    write_archive_files(str(tmp_path), {"a/x.z": (DATA, INDEX), "a/empty.z": (b"", b"")})
    assert read_archive_files(spark, str(tmp_path)).count() == 3


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_index_decoding_matches_reference_sql(spark, data_root, name):
    import duckdb

    from termclick.plans import stored
    from termclick.sources.archive_sql import READ_ARCHIVE_INDEX

    folder = os.path.join(data_root, name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW archive_index AS SELECT * FROM read_parquet('{folder}/archive_index.parquet')")
    assert rows(stored.read_archive_index(spark, folder)) == sorted(con.execute(READ_ARCHIVE_INDEX).fetchall())


def test_index_entries_far_beyond_the_file_read_as_truncated(spark, tmp_path):
    data, _ = encode_archive(["one"])
    index = struct.pack("<3I", len(data), 4_294_967_295, len(data))
    archives = {"corpus/crawl=2026-11-01/a.z": (data, index), "corpus/crawl=2026-11-01/gone.z": (b"", index)}
    table = read_archive(*archive_tables(spark, archives))
    write_archive_files(str(tmp_path), archives)
    files = read_archive_files(spark, str(tmp_path))
    for df in (table, files):
        assert sorted((r.record_no, r.status) for r in df.collect() if r.path.endswith("a.z")) == [
            (0, "ok"),
            (1, "truncated"),
            (2, "truncated"),
        ]
        assert [r.status for r in df.collect() if r.path.endswith("gone.z")] == ["truncated"] * 3


def test_missing_index_is_found_behind_many_empty_ones(spark, tmp_path):
    data, _ = encode_archive(["one"])
    archives = {f"crawl=2026-11-01/{i:04d}.z": (data, b"") for i in range(1001)}
    write_archive_files(str(tmp_path), archives | {"crawl=2026-11-01/zz.z": (data, None)})
    with pytest.raises(MissingIndexError, match="zz.z"):
        read_archive_files(spark, str(tmp_path))


def test_more_bytes_are_shared_by_more_tasks(spark, monkeypatch):
    archives = {f"{i}.z": encode_archive([f"word{i} " * 50]) for i in range(40)}
    data, index = archive_tables(spark, archives)
    total = sum(len(d) for d, _ in archives.values())
    monkeypatch.setattr("termclick.sources.archive.MAX_BYTES_AT_ONCE", total // 20)
    records = read_archive(data, index)
    assert records.rdd.getNumPartitions() >= 20
    assert sorted(r["text"][:6] for r in records.collect()) == sorted(f"word{i} "[:6] for i in range(40))


def test_rows_kept_in_one_group_are_shared_by_tasks(spark, tmp_path, monkeypatch):
    archives = {f"{i}.z": encode_archive([f"word{i} " * 50]) for i in range(40)}
    data, index = archive_tables(spark, archives)
    data.coalesce(1).write.parquet(str(tmp_path / "data"))
    total = sum(len(d) for d, _ in archives.values())
    monkeypatch.setattr("termclick.sources.archive.MAX_BYTES_AT_ONCE", total // 5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")  # as many partitions as cores, but one holds all rows
    try:
        stored = spark.read.parquet(str(tmp_path / "data"))
        assert stored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        rows = read_archive(stored, index).select(F.spark_partition_id().alias("task"), "text").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 40 and len({r["task"] for r in rows}) > 1


def test_one_large_archive_is_handed_over_in_pieces(spark, monkeypatch):
    data, index = archive_tables(spark, {"a.z": encode_archive([f"word{i} " * 50 for i in range(40)])})
    monkeypatch.setattr("termclick.sources.archive.MAX_BYTES_AT_ONCE", 100)
    rows = read_archive(data, index).select(F.spark_partition_id().alias("task"), "record_no", "text").collect()
    assert sorted((r["record_no"], r["text"]) for r in rows) == [(i, f"word{i} " * 50) for i in range(40)]
    assert len({r["task"] for r in rows}) > 1


def test_inflated_texts_leave_in_small_batches():
    data, index = encode_archive(["a" * 1_000_000] * 12)
    chunk = {"path": "a.z", "first_record_no": 0, "start": 0, "lengths": index, "data": data, "file_length": len(data)}
    batches = list(_inflate_chunk_rows(iter([pa.RecordBatch.from_pylist([chunk])])))
    assert sum(b.num_rows for b in batches) == 12
    assert max(b.nbytes for b in batches) < 6_000_000

"""Archive health reports and document clusters on hand-built archives."""

from __future__ import annotations

import struct

from archive_files import archive_tables, encode_archive
from result_rows import rows

from termclick.operators import quality
from termclick.operators.clustering import document_clusters
from termclick.sources.archive import read_archive

# Three records: 'a b', 'B c' and an empty document.
DATA = bytes.fromhex("789c4b5448020001c800e4" "789c7352480600016c00c6" "789c030000000001")
INDEX = bytes.fromhex("0b000000" "0b000000" "08000000")


def test_integrity_report_covers_every_data_file(spark):
    # Deliberately damaged archives, made up for the test.
    broken = DATA[:11] + b"\x00" + DATA[12:]
    archives = {
        "good.z": (DATA, INDEX),
        "stray.z": (DATA, INDEX + struct.pack("<I", 0) + b"\x07\x08"),
        "corrupt.z": (broken, INDEX),
        "short.z": (DATA[:15], INDEX),
        "lonely.z": (DATA, None),
    }
    data, index = archive_tables(spark, archives)
    got = {r[0]: r[1:] for r in rows(quality.archive_integrity_report(data, index))}
    # indexed, records, ok, corrupt, truncated, zero_length, stray, data, indexed bytes, inflated
    assert got["good.z"] == (True, 3, 3, 0, 0, 0, 0, 30, 30, 6)
    assert got["stray.z"] == (True, 4, 4, 0, 0, 1, 2, 30, 30, 6)
    assert got["corrupt.z"] == (True, 3, 2, 1, 0, 0, 0, 30, 30, 3)
    assert got["short.z"] == (True, 3, 1, 0, 2, 0, 0, 15, 30, 3)
    assert got["lonely.z"] == (False, 0, 0, 0, 0, 0, 0, 30, 0, 0)


def test_damaged_records_list_locations(spark):
    broken = DATA[:11] + b"\x00" + DATA[12:]
    data, index = archive_tables(spark, {"c.z": (broken, INDEX), "s.z": (DATA[:15], INDEX)})
    assert rows(quality.damaged_records(data, index)) == [
        ("c.z", 1, 11, 11, "corrupt"),
        ("s.z", 1, 11, 11, "truncated"),
        ("s.z", 2, 22, 8, "truncated"),
    ]


def test_similar_documents_share_a_cluster(spark):
    # Two made-up topics with distinct vocabularies, plus an exact copy.
    fruit = ["apple pear plum apple", "pear plum cherry apple", "plum apple pear pear"]
    metal = ["iron copper zinc iron", "zinc copper tin iron", "tin zinc copper copper"]
    d, i = encode_archive(fruit + metal + [fruit[0]])
    data, index = archive_tables(spark, {"topics.z": (d, i)})
    got = dict((n, c) for _, n, c in rows(document_clusters(read_archive(data, index), k=2, seed=3)))
    assert len(got) == 7
    assert got[0] == got[1] == got[2] == got[6]
    assert got[3] == got[4] == got[5]
    assert got[0] != got[3]

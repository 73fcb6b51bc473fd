"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termclick.operators.components import connected_components, saved, sorted_side

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
VOTES_AT_ONCE = 65536  # shingle hashes expanded to bits at a time


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[at : at + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every whole text, as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fp", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two numbers differing in up to ``radius`` bits agree under one of them.

    Bit positions carry nonzero vectors of ``radius + 1`` bits; a mask keeps
    the positions whose vector has an odd product with the mask's own.  Up to
    ``radius`` vectors never span the space, so some mask keeps none of them.
    """
    n = 2 ** (radius + 1) - 1
    masks = [sum(1 << i for i in range(64) if ((1 + i % n) & v).bit_count() % 2) for v in range(1, n + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(a: str, b: str, radius: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius


def fingerprint_components(fps: DataFrame, radius: int = 4) -> DataFrame:
    """``(fp, group)`` for distinct numbers ``fp``: linked when up to ``radius`` bits differ.

    ``group`` is one number for everything reachable over such links; numbers without a
    link are left out.  Every table of masked values is searched.  A bucket first links its
    members to its smallest one; pairs are then compared only between different
    groups of a bucket, and each pair of groups is linked once.
    """
    masks = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])
    keys = fps.select("fp", F.posexplode(masks).alias("tab", "key"))
    shared = keys.groupBy("tab", "key").agg(F.min("fp").alias("pivot"), F.max("fp").alias("top")).where("pivot < top")
    members = saved(keys.join(sorted_side(shared.drop("top")), ["tab", "key"]), "buckets")
    stars = members.where("fp <> pivot").where(_near("fp", "pivot", radius)).select("fp", "pivot").distinct()
    first = saved(connected_components(stars), "groups")

    grouped = members.join(sorted_side(first.withColumnRenamed("node", "fp")), "fp", "left").select(
        "tab", "key", "fp", F.coalesce("component", "fp").alias("g")
    )
    mixed = grouped.groupBy("tab", "key").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).where("lo < hi")
    open_ = saved(grouped.join(sorted_side(mixed.select("tab", "key")), ["tab", "key"]), "open-buckets")
    other = open_.select("tab", "key", F.col("fp").alias("fp2"), F.col("g").alias("g2"))
    links = open_.join(sorted_side(other), ["tab", "key"]).where("g < g2").where(_near("fp", "fp2", radius))
    second = connected_components(links.select("g", "g2").distinct())

    known = first.select(F.col("node").alias("fp"), F.col("component").alias("g"))
    alone = second.select(F.col("node").alias("fp"), F.col("node").alias("g")).join(sorted_side(known), "fp", "left_anti")
    return (
        known.union(alone)
        .join(sorted_side(second.withColumnRenamed("node", "g")), "g", "left")
        .select("fp", F.coalesce("component", "g").alias("group"))
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked over differences of up to ``radius`` bits.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group, for each row of ``docs``.  A null or
    blank text has fingerprint zero and is linked like any other.  Repeated
    rows are each returned.  Null ids are returned and never name a group
    that has another id.  Other columns are ignored.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    firsts = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = saved(fingerprint_components(firsts.select("fp"), radius), "groups")
    labelled = firsts.join(sorted_side(groups), "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    least = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    names = labelled.join(sorted_side(least), "group").select("fp", "component_id")
    return rows.join(sorted_side(names), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

"""Prepares the stored documents for training: five stages, each over all that the one before kept.

``python corpus_pipeline.py FOLDER OUTPUT`` runs them over ``FOLDER/documents.parquet`` and
writes the mix to ``OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termclick.llm.decontamination import benchmark_hits
from termclick.llm.mixing import mixed
from termclick.llm.near_duplicates import near_duplicates
from termclick.llm.quality import quality_scores
from termclick.llm.repeated_lines import without_repeated_runs
from termclick.operators.components import saved, sorted_side

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _documents(quality_scores(docs, labels).where("score >= 0.5"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without line runs that an earlier document has. Some texts may end up empty."""
    return _documents(without_repeated_runs(docs))


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Different texts without an id or under one id are documents of their own.  A document without an id stays
    only if its whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("version"))
    keyed = docs.withColumn("key", key)
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first"))
    kept = keyed.join(sorted_side(first), F.col("key").eqNullSafe(F.col("first")), "left_semi")
    return _documents(kept.dropDuplicates(["key"]))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with benchmark passages cut out."""
    return _documents(benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), cut=True))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, the number of times each is taken.

    Rows that are equal in every column become one, with the copies of all.
    """
    keyed = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("version"), "lang", "source"))
    mix = mixed(keyed.select(F.col("key").alias("doc_id"), "text", "source"))
    taken = mix.groupBy(F.col("doc_id").alias("taken")).agg(F.sum("copies").alias("copies")).where("copies > 0")
    rows = keyed.dropDuplicates(["key"])
    return rows.join(sorted_side(taken), F.col("key").eqNullSafe(F.col("taken"))).select(*COLUMNS, "copies")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", unlike_documents),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from termclick.session import builder

    run(builder("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])

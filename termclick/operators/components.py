"""Connected components of large graphs given as pairs of linked nodes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termclick.session import checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str = "table", path: str | None = None) -> DataFrame:
    """Write ``df`` once to ``path``, else to the shared checkpoint folder, and return the stored table.

    Cuts the lineage, so later steps neither recompute ``df`` nor depend on
    the executors that produced it.  The shuffle files behind ``df`` are of no
    more use then, and Spark removes them at once.
    """
    spark = df.sparkSession
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def sorted_side(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is to sort and merge, never to send ``df`` whole to every task.

    For tables that grow with the input.  Spark guesses their size from the files they come from, which is far
    too low once rows were exploded, and would gather them in the driver.
    """
    return df.hint("merge")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component is its smallest node.

    The first two columns of ``edges`` are the linked nodes, of one orderable
    type.  Rows with a null end are ignored, loops count as isolated nodes,
    repeated rows change nothing and an empty input gives an empty result.

    Alternates two star steps until nothing changes: every node hangs its
    larger neighbours under its smallest one, then itself and its smaller ones.
    The number of steps grows with the logarithm of the longest path, and no
    step gathers a node's neighbours: only minima are combined.
    """
    a, b = edges.columns[:2]
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    first = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    links, state = first.where("u <> v"), None
    while True:
        links = saved(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = first.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(sorted_side(links.select(F.col("u").alias("node"), "v")), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(sorted_side(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    # Every row has u > v here, so a node's smaller neighbours are its v.
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(sorted_side(least), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).union(moved).distinct()

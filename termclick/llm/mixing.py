"""Mixing document sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termclick.operators.components import saved

MOST_COPIES = 2
SALTS = 64  # tasks that may share the documents of one source
UNIT = 1 << 20  # rates are rounded to this fraction, so that their sums are exact


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at twice its source's size; what it cannot take
    is shared among the others by weight.
    """
    # One row per source from here on.
    order = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", MOST_COPIES * F.col("source_size").cast("double"))
    # Sources reach their cap in the order of cap to weight. The level is what one unit of weight gets once
    # all sources before have been capped: the first level that its own source can take holds.
    by_ratio = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_ratio.rowsBetween(W.unboundedPreceding, -1), by_ratio.rowsBetween(0, W.unboundedFollowing)
    total = share * F.sum("source_size").over(W.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    return (
        capped.withColumn("level", level)
        .withColumn("held", F.min(fits).over(W.partitionBy())["level"])
        .select(
            "source",
            "source_size",
            F.least("cap", F.coalesce(F.col("held") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def _rate(tilt: str = "tilt", size: str = "size") -> Column:
    """Copies per document, between 0 and 2, tilted exponentially by the document's size."""
    return MOST_COPIES / (1 + F.exp(-F.col(tilt) * F.col(size) / F.col("largest")))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``source, source_size, target, largest, tilt``: the dual solution for each source's word constraint.

    Among rates between 0 and 2 with the target as their sum of words, the ones
    nearest to one copy each in entropy have the form of :func:`_rate`.  Newton's method finds the tilts;
    from zero it approaches each solution from one side and needs no damping.
    Every step is one aggregate over ``sizes`` (``source, size, n``).
    """
    words = F.greatest("source_size", F.lit(1))
    # Tilts count per length of the source's largest document, so that no rate is too steep for a step.
    largest = sizes.groupBy("source").agg(F.greatest(F.max("size"), F.lit(1)).alias("largest"))
    # At the cap all rates are 2, which no finite tilt gives; the same holds for a target of nothing.
    full = F.when(F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - tolerance), 1e15)
    state = saved(
        _with_source(targets, largest).withColumn("tilt", F.coalesce(full, F.when(F.col("target") <= 0, F.lit(-1e15)), F.lit(0.0))),
        "tilts",
    )
    while True:
        rate = _rate()
        part = _with_source(sizes, state)
        sums = part.groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
            F.sum(F.col("n") * F.col("size") * F.col("size") / F.col("largest") * rate * (1 - rate / MOST_COPIES)).alias(
                "slope"
            ),
        )
        gap = F.col("target") - F.col("taken")
        move = F.when((F.abs(gap) > tolerance * words) & (F.abs("tilt") < 1e14), gap / F.col("slope")).otherwise(0.0)
        moved = saved(_with_source(state, sums).withColumn("move", F.coalesce(move, F.lit(0.0))), "tilts")
        # Rounded, so that the order in which a sum was taken doesn't show in the mix.
        tilt = F.round(F.col("tilt") + F.col("move"), 9)
        state = moved.withColumn("tilt", tilt).drop("taken", "slope", "move")
        if not moved.where((F.col("move") != 0) & (tilt != F.col("tilt"))).take(1):
            return state


def _with_source(left: DataFrame, right: DataFrame, salts: int = 1) -> DataFrame:
    """Inner join on ``source``, null being a source too.

    ``right`` has few rows per source.  With ``salts`` above 1 a source's rows of ``left`` go to so many places.
    """
    left = left.withColumn("salt", F.monotonically_increasing_id() % salts)
    right = right.withColumnRenamed("source", "source2").withColumn("salt2", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = F.col("source").eqNullSafe(F.col("source2")) & (F.col("salt") == F.col("salt2"))
    return left.join(right, same).drop("source2", "salt", "salt2")


def _rounded(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, source, size, target, rate``) with ``row`` and whole ``copies``.

    Within a source, ordered by size, the running sum of the rates is rounded:
    each document takes as many copies as whole numbers are passed.  The sum runs over
    sorted partitions of even size, each starting from the sums of those before.
    """
    order = ["source", "size", F.xxhash64("doc_id"), "doc_id"]
    dealt = saved(
        docs.withColumn("units", F.round(F.col("rate") * UNIT).cast("long"))
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id()),
        "rates",
    )
    sums = dealt.groupBy("source", "part").agg(F.sum("units").alias("units"))
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = sums.select("part", "source", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("start"))
    within = W.partitionBy("part", "source").orderBy(*order[1:], "row")
    starts = starts.toDF("part2", "source2", "start")
    same = (F.col("part") == F.col("part2")) & F.col("source").eqNullSafe(F.col("source2"))
    # A few rows per partition: one for each source that it holds.
    summed = dealt.withColumn("upto", F.sum("units").over(within)).join(starts, same)
    passed = F.col("start") + F.col("upto") + UNIT // 2
    copies = F.floor(passed / UNIT) - F.floor((passed - F.col("units")) / UNIT)
    return summed.select("row", "doc_id", "source", "size", "target", copies.alias("copies"))


def _closer(docs: DataFrame) -> DataFrame:
    """``docs`` with one copy more or less for a few documents per source, to close the gap to the target.

    Sizes are gone through from long to short; of each as many documents change as fit into the rest of the gap.
    """
    docs = saved(docs, "copies")
    gaps = docs.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    room = F.when(F.col("gap") > 0, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
    open_ = _with_source(docs.where("size > 0"), gaps, SALTS).where(room & (F.col("size") <= F.abs("gap")))
    # One entry per distinct size.
    sizes = F.struct("size", "n", F.abs("gap").alias("gap"))
    counts = open_.groupBy("source", "size", "gap").agg(F.count("*").alias("n")).groupBy("source").agg(
        F.reverse(F.array_sort(F.collect_list(sizes))).alias("sizes"), F.signum(F.first("gap")).cast("long").alias("more")
    )

    def step(state: Column, x: Column) -> Column:
        n = F.least(x["n"], F.floor(state["left"] / x["size"]))
        chosen = F.concat(state["chosen"], F.array(F.struct(x["size"].alias("size"), n.alias("n"))))
        return F.struct(
            (state["left"] - n * x["size"]).alias("left"), F.when(n > 0, chosen).otherwise(state["chosen"]).alias("chosen")
        )

    start = F.struct(F.col("sizes")[0]["gap"].alias("left"), F.array().cast("array<struct<size:bigint,n:bigint>>").alias("chosen"))
    chosen = F.aggregate("sizes", start, step, lambda state: state["chosen"])
    changes = saved(counts.select("source", F.inline(chosen).alias("wanted", "n"), "more"), "changes")
    most = changes.agg(F.max("n")).first()[0] or 0
    # With the largest number as a fixed limit, each task passes on only so many documents of a size.
    place = F.row_number().over(W.partitionBy("source", "size").orderBy(F.xxhash64("doc_id"), "doc_id", "row"))
    first = open_.select("row", "doc_id", "source", "size").withColumn("place", place).where(F.col("place") <= most)
    rows = _with_source(first, changes, SALTS).where("size = wanted and place <= n").select("row", "more")
    return docs.join(rows, "row", "left").withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0)))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """How often a mix takes each document so that sources reach their target weights.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for
    each row of ``docs``; ``size`` is the number of words, ``taken`` that times
    0 to 2 copies.  Null and blank texts have size 0; a null source is a source of its own.  Repeated
    rows count and are taken separately.  An empty table gives an empty mix.  Reruns
    give the same mix.  Other columns are ignored.
    """
    rows = saved(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    sizes = saved(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    targets = source_targets(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share)
    tilts = balanced_tilts(sizes, targets)
    rated = _with_source(rows, tilts, SALTS).select("doc_id", "source", "size", "target", _rate().alias("rate"))
    taken = _closer(_rounded(rated))
    return _with_source(taken, tilts.select("source", "source_size"), SALTS).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the stored ``documents`` over their sources."""
    mix = mixed(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")

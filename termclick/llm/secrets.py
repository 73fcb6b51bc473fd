"""Credentials in documents, told from copied examples by how many owners have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termclick.operators.components import saved

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds, in report order: pattern, and the shortest secret it counts as (group 1 of an assignment).
KINDS = {
    "assign": (ASSIGNED, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
}
# Tokens that are no secrets by form alone: long, with upper and lower case letters and digits.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"


def _matches(text: Column, order: int, pattern: str, least: int) -> Column:
    """A pattern's matches in text order: the lengths of each and of the gap before it, in code points, and a hash of its secret."""
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if least else 0)).alias("secret"),
    )
    found = F.transform(
        F.filter(zipped, lambda x: x["match"].isNotNull()),  # the last gap has no match after it
        lambda x: F.struct(
            F.lit(order).alias("order"),
            F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["match"]).alias("length"),
            (F.char_length(x["secret"]) >= least).alias("good"),
            F.sha2(x["secret"], 256).alias("secret"),
        ),
    )
    none = F.array().cast("array<struct<order:int,gap:int,length:int,good:boolean,secret:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def matched(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source, matches``: everything in each whole text that looks like a secret, by kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = [*KINDS.values(), (MIXED, 0)]
    matches = F.concat(*[_matches(text, i, p, n) for i, (p, n) in enumerate(patterns)])
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", matches.alias("matches")), "secrets")


def candidates(rows: DataFrame) -> DataFrame:
    """``row, doc_id, source, order, start, end, secret``: the places of the matches in ``rows``.

    A match's place is the sum of the lengths before it.  Tokens without a telling form count only where no other match
    overlaps them, which the furthest end before and the nearest start after them show.  So the work grows
    with the number of matches, also where one text holds very many.
    """
    m = rows.select("row", "doc_id", "source", F.posexplode("matches").alias("place", "m")).select("row", "doc_id", "source", "place", "m.*")
    before = W.partitionBy("row", "order").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    spans = m.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before).cast("int")).where("good")
    spans = spans.withColumn("start", F.col("end") - F.col("length"))
    formed = F.col("order") < len(KINDS)
    furthest = F.max(F.when(formed, F.col("end"))).over(W.partitionBy("row").orderBy("start"))
    nearest = F.min(F.when(formed, F.col("start"))).over(W.partitionBy("row").orderBy(F.desc("start")))
    apart = spans.withColumn("furthest", furthest).withColumn("nearest", nearest).where(
        formed | (F.coalesce(F.col("furthest") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("nearest") >= F.col("end"), F.lit(True)))
    )
    return apart.select("row", "doc_id", "source", "order", "start", "end", "secret")


def secrets(docs: DataFrame, max_owners: int = 1, max_documents: int = 10) -> DataFrame:
    """Secrets in every whole text, with how widely each is copied.

    Returns ``doc_id`` and ``spans``, an array of ``kind, start, end, documents,
    owners, live`` in text order, for each row of ``docs``.  The corpus-wide counts
    of distinct documents and owners (sources) separate examples that many
    copy from secrets of at most ``max_owners`` owners and ``max_documents`` documents, which are marked ``live``.
    Tokens without a telling form (kind ``mixed``) are reported only when live.

    A null text has no spans.  Null sources are one owner.  Repeated rows are each
    returned, and count as one document.  Other columns are ignored.
    """
    rows = matched(docs)
    found = saved(candidates(rows), "secret-places")
    # By owner first, so that a widely copied example is counted in parts.
    by_owner = found.groupBy("secret", "source").agg(F.count_distinct("doc_id").alias("n"))
    spread = by_owner.groupBy("secret").agg(F.sum("n").alias("documents"), F.count("*").alias("owners"))
    live = (F.col("owners") <= max_owners) & (F.col("documents") <= max_documents)
    rated = found.join(spread, "secret").where(live | (F.col("order") < len(KINDS)))
    kind = F.element_at(F.array(*map(F.lit, [*KINDS, "mixed"])), F.col("order") + 1)
    span = F.struct("start", "order", "end", kind.alias("kind"), "documents", "owners", live.alias("live"))
    texts = rated.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,documents:bigint,owners:bigint,live:boolean>>")
    return rows.select("row", "doc_id").join(texts, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the stored ``documents``: counts by kind and their places."""
    found = secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"] != "mixed")
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )

"""Personal data in documents: known forms, and identifiers found by the contexts they share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termclick.operators.components import saved

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A word with digits that may identify someone; the lexical pattern is the two words before it.
NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # An address is the longest local part that ends at an @ with a domain after it.
    free = 0
    for domain in DOMAIN.finditer(text):
        start = at = domain.start()
        while start > free:  # in steps, so that a long local part is read once
            step = max(free, start - 64)
            run = LOCAL.search(text, step, start).start()
            start, more = run, run == step
            if not more:
                break
        if start < at:
            yield start, domain.end()
            free = domain.end()


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of e-mail addresses, IP addresses, card and phone numbers, by kind and start."""
    found = [("email", s, e) for s, e in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _pattern(text: str, start: int) -> str | None:
    """The two words before ``start``, lower-cased; null where fewer stand there or a word runs up to it."""
    if not text[max(0, start - 1) : start].isspace():
        return None
    width = 80
    while True:  # mostly once; wide spacing and long words take a longer look back
        low = max(0, start - width)
        words = text[low:start].rsplit(None, 2)
        if len(words) == 3 or low == 0:
            return " ".join(words[-2:]).lower() if len(words) > 1 else None
        width *= 4


def extracted(docs: DataFrame) -> DataFrame:
    """``doc_id, row, spans, places``: known spans, and each identifier with the pattern it stands in.

    ``places`` holds the seeds (with their kind) and all other words with digits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, places = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_spans(text)
                seeds = [(k, s, e, _pattern(text, s), text[s:e]) for k, s, e in known]
                taken = sorted((s, e) for _, s, e in known)
                others, i = [], 0
                for m in NUMBERED.finditer(text):
                    while i < len(taken) and taken[i][1] <= m.start():
                        i += 1
                    if i == len(taken) or taken[i][0] >= m.end():
                        others.append((None, *m.span(), _pattern(text, m.start()), m[0]))
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in known])
                places.append([dict(zip(names, x)) for x in seeds + others if x[3]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, span), pa.array(places, place)], names=["doc_id", "spans", "places"]
            )

    names = ("kind", "start", "end", "pattern", "value")
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    place = pa.list_(pa.struct([(n, pa.int64() if n in ("start", "end") else pa.string()) for n in names]))
    added = T.StructType.fromDDL(
        "spans array<struct<kind:string,start:bigint,end:bigint>>,"
        "places array<struct<kind:string,start:bigint,end:bigint,pattern:string,value:string>>"
    )
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *added.fields])
    found = docs.select("doc_id", "text").mapInArrow(run, schema)
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "identifiers")


def learnt_identifiers(places: DataFrame, rounds: int = 3, confident: float = 0.5, least: int = 3) -> DataFrame:
    """``pattern, value`` of identifiers that the contexts of the seeds lead to.

    Patterns and the values seen in them form a graph.  Seeds score 1.  In each
    round a pattern scores the mean of its values (against one doubtful value
    more), and another value its best pattern.  Patterns with at least
    ``least`` distinct values and a score of ``confident`` are believed.
    """
    seed = F.max(F.col("kind").isNotNull().cast("int")).alias("seed")
    edges = saved(places.groupBy("pattern", "value").agg(seed), "pattern-values")
    values = edges.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(rounds):
        scored = edges.join(values, "value").groupBy("pattern")
        patterns = saved(
            scored.agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("n")), "patterns"
        )
        best = F.max(F.when(F.col("n") >= least, F.col("trust")).otherwise(0.0))
        values = edges.join(patterns, "pattern").groupBy("value").agg(
            F.greatest(F.max("seed").cast("double"), best).alias("score")
        )
    good = patterns.where((F.col("n") >= least) & (F.col("trust") >= confident))
    return edges.where("seed = 0").join(good.select("pattern"), "pattern").select("pattern", "value")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind, start, end``) of personal data in every whole text.

    Known forms come first, by kind and start; identifiers that only their context
    gives away follow with the kind ``context``.  Places count code points, ends exclusive.

    A null or empty text has no spans.  Repeated rows and null ids are each returned.  Other columns are ignored.
    """
    rows = extracted(docs)
    places = rows.select("row", F.explode("places").alias("p")).select("row", "p.*")
    learnt = places.where("kind is null").join(learnt_identifiers(places), ["pattern", "value"])
    span = F.struct(F.lit("context").alias("kind"), "start", "end")
    more = learnt.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("more"))
    joined = rows.select("row", "doc_id", "spans").join(more, "row", "left")
    return joined.select("doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the stored ``documents``: counts by kind and places."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"] != "context")
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )

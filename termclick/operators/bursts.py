"""Periods in which a host gets clicks at far more than its usual rate."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termclick.operators.clicks import host_hourly_clicks
from termclick.operators.components import saved

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def burst_runs(hours: list[int], clicks: list[int], all_hours: int) -> list[tuple[int, int, int, float]]:
    """``first hour, last hour, clicks, weight`` of a host's bursts, given its hours with clicks in order.

    In a burst clicks come at twice the usual rate r.  An hour with c clicks then weighs c ln 2 - r, and
    each burst costs ln ``all_hours``; the runs of hours with the highest sum are the bursts.  One that starts or ends
    with an empty hour never is, so only hours with clicks are gone through.
    """
    rate, cost = sum(clicks) / all_hours, math.log(all_hours)
    best, best_at = [0.0], [-1]  # highest sum up to an hour, and the last burst's end in it
    inside, started = -math.inf, []
    for i, (hour, c) in enumerate(zip(hours, clicks)):
        longer = inside - rate * (hour - hours[i - 1] - 1) if i else -math.inf
        fresh = best[-1] - cost
        started.append(started[-1] if longer > fresh else i)
        inside = max(longer, fresh) + c * math.log(2) - rate
        best.append(max(best[-1], inside))
        best_at.append(i if inside > best[-2] else best_at[-1])
    runs, at = [], best_at[-1]
    while at >= 0:
        first, n = started[at], sum(clicks[started[at] : at + 1])
        runs.append((hours[first], hours[at], n, n * math.log(2) - rate * (hours[at] - hours[first] + 1)))
        at = best_at[first]
    return runs[::-1]


def traffic_bursts(clicks: DataFrame) -> DataFrame:
    """``host, burst_start, burst_end, clicks, weight``: unbroken runs of hours with far more clicks than usual.

    ``clicks`` has ``host, click_time``; rows without a time are left out.  The usual rate is a host's clicks divided by all hours
    between the earliest and the latest click of any host.  A host's hours are gathered in one row: one small entry for each hour with clicks.
    """
    hour = F.expr(f"timestampdiff(HOUR, {EPOCH}, hour)").alias("hour")
    hourly = saved(host_hourly_clicks(clicks).select("host", hour, "clicks"), "hourly-clicks")
    span = hourly.agg((F.max("hour") - F.min("hour") + 1).alias("hours")).first()["hours"] or 1
    listed = hourly.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("hour", "clicks"))).alias("series"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, series in zip(batch.column(0).to_pylist(), batch.column(1)):
                hours, counts = (series.values.field(c).to_pylist() for c in ("hour", "clicks"))
                found += [(host, *r) for r in burst_runs(hours, counts, span)]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "first", "last", "clicks", "weight"])

    runs = listed.mapInArrow(run, "host string, first bigint, last bigint, clicks bigint, weight double")
    start, end = (F.expr(f"timestampadd(HOUR, {c}, {EPOCH})") for c in ("first", "last"))
    return runs.select("host", start.alias("burst_start"), end.alias("burst_end"), "clicks", "weight")

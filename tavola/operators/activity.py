"""Request-log activity: late arrivals and callers' sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.operators.ids import default_buckets, value_buckets

LATE_AFTER_SECONDS = 600
SESSION_GAP = "30 minutes"


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with a lower ``order`` (null for the first).

    A prefix maximum over a global order without gathering the rows into one
    task: rows fall into buckets by ranges of ``order``; within each bucket
    a window gives the running maximum, and the maxima of all earlier
    buckets (one row per bucket, a bounded broadcast) are folded in.
    """
    n = num_buckets or default_buckets(df)
    tagged = df.withColumn("_bucket", value_buckets(df, order, n))
    within = F.max(value).over(Window.partitionBy("_bucket").orderBy(order)
                               .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = tagged.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    before = per_bucket.select(
        "_bucket", F.max("_bucket_max").over(Window.orderBy("_bucket")
                                             .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (tagged.withColumn("_within", within)
            .join(F.broadcast(before), "_bucket", "left")
            .withColumn(out, F.greatest("_within", "_before"))
            .drop("_bucket", "_within", "_before"))


def late_request_report(requests: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Requests whose time is well behind what earlier arrivals had already shown.

    ``seen`` is the greatest ``ts`` among requests with a lower ``seq``; a
    request is late when its ``ts`` is more than ``late_after_seconds``
    before ``seen``.  ``requests`` has one row per ``seq``.
    """
    r = running_max_before(requests.select("seq", "route", "ts"), "seq", "ts", "seen")
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("seen"))
    return (r.where(F.col("seen") > F.col("ts") + F.expr(f"INTERVAL {late_after_seconds} SECONDS"))
            .select("seq", "route", "ts", delay.alias("delay_seconds")))


LATE_REQUEST_REPORT_SQL = """
WITH r AS (SELECT DISTINCT seq, route, ts FROM request_log),
s AS (SELECT seq, route, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT seq, route, ts, CAST(floor(epoch_us(seen - ts) / 1000000.0) AS BIGINT) AS delay_seconds
FROM s WHERE seen > ts + INTERVAL 10 MINUTE
"""


def actor_sessions(requests: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Each signed-in caller's requests grouped into sessions split by ``gap`` of inactivity.

    Requests are first summed up per caller and period of length ``gap``, within
    which no session can end.  So however busy a caller is, the step that joins
    neighbouring periods sees a number of rows that the time span bounds.
    """
    r = requests.where(F.col("actor").isNotNull()).select(F.col("actor.id").alias("actor_id"), "ts", "route")
    periods = (r.groupBy("actor_id", F.window("ts", gap).alias("period"))
               .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"), F.collect_set("route").alias("seen")))
    in_time = Window.partitionBy("actor_id").orderBy("first")
    starts = F.col("first") > F.lag("last").over(in_time) + F.expr(f"INTERVAL {gap}")
    return (periods.withColumn("starts", F.when(starts, 1).otherwise(0))
            .withColumn("session", F.sum("starts").over(in_time))
            .groupBy("actor_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("routes"))
            .drop("session"))


ACTOR_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, route, actor.id AS actor_id FROM request_log WHERE actor IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY actor_id ORDER BY ts, seq) AS prev FROM r),
b AS (SELECT *, CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk FROM g),
s AS (SELECT *, sum(brk) OVER (PARTITION BY actor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM b)
SELECT actor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       list_sort(list(DISTINCT route)) AS routes
FROM s GROUP BY actor_id, sid
"""

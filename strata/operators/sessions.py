"""Sessionisation of each key's events by an inactivity gap, safe for hot keys.

A window over a whole key would put every event of a hot key (a counter
account buying all day long) into one task.  Instead events are windowed per
key and time bucket (a clock hour by default), which spreads a hot key over
as many groups as it has active buckets; what crosses a bucket boundary is
carried by small per-(key, bucket) tables:

1. per (key, bucket), the last event time, and per key the previous active
   bucket's last event (a window over buckets, one row per active bucket);
2. per event, whether it opens a session: it is the first event of its key,
   or more than ``gap`` after the event before it (in its bucket, else the
   previous active bucket's last one);
3. per event, the start of its session: the latest opening event up to it in
   its bucket, else the latest opening event of an earlier bucket (again
   from a per-(key, bucket) table);
4. sessions are then ordinary groups of (key, session start).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def session_starts(events: DataFrame, key: str, time_col: str, gap: Column,
                   bucket: str = "hour") -> DataFrame:
    """``events`` with ``session_start``: the time of the first event of the
    session each event belongs to.  ``gap`` is an interval literal; events
    exactly ``gap`` apart stay in one session.  ``bucket`` is a
    ``date_trunc`` unit ('hour', 'day', ...)."""
    t = F.col(time_col)
    dated = events.withColumn("__bucket", F.date_trunc(bucket, t))
    per_bucket = dated.groupBy(key, "__bucket").agg(F.max(t).alias("__last"))
    by_buckets = Window.partitionBy(key).orderBy("__bucket")
    carried_last = per_bucket.select(key, "__bucket",
                                  F.lag("__last").over(by_buckets).alias("__prev_bucket_last"))

    in_bucket = Window.partitionBy(key, "__bucket").orderBy(t)
    flagged = dated.join(carried_last, [key, "__bucket"], "inner")
    prev = F.coalesce(F.lag(t).over(in_bucket), F.col("__prev_bucket_last"))
    flagged = flagged.withColumn("__opens", prev.isNull() | (t > prev + gap))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn(
        "__local_start", F.max(F.when(F.col("__opens"), t)).over(running))

    bucket_starts = flagged.groupBy(key, "__bucket").agg(
        F.max(F.when(F.col("__opens"), t)).alias("__bucket_start"))
    earlier = by_buckets.rowsBetween(Window.unboundedPreceding, -1)
    carried_start = bucket_starts.select(
        key, "__bucket", F.max("__bucket_start").over(earlier).alias("__carried_start"))
    started = flagged.join(carried_start, [key, "__bucket"], "inner")
    return (started.withColumn("session_start",
                               F.coalesce(F.col("__local_start"), F.col("__carried_start")))
            .drop("__bucket", "__prev_bucket_last", "__opens", "__local_start", "__carried_start"))

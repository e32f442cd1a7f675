"""Inactivity-gap sessions that stay distributed even for a very hot key.

The textbook plan (a window over each key ordered by time, ``lag`` and a
running sum) sends every event of a key to one task, which breaks when one
client (a crawler) makes a large share of all events.  Here events are first
aggregated into gap-wide time buckets per key: two events in one bucket are
always less than a gap apart, so a session can only start at the earliest
event of a bucket, and it does exactly when the previous non-empty bucket of
the key ended more than a gap earlier.  The bucket table is at most one row
per key per gap-length of wall-clock time, however many events there are, so
the per-key window runs over a calendar-bounded number of rows.  Map-side
partial aggregation collapses a hot key's events before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_events(events: DataFrame, key: str, time_col: str, gap_seconds: int, distinct_col: str | None = None):
    """Aggregate events into gap-wide buckets: (``key, _b, _min, _max, _n``) and, with
    ``distinct_col``, the distinct (``key, _b, value``) rows.

    Events are read once: they are aggregated per (key, bucket, value) and
    both outputs derive from that small table.  Bucket tables of separate
    inputs (for example micro-batches) can be unioned and passed to
    :func:`sessions_from_buckets` together.
    """
    gap = int(gap_seconds) * 1_000_000
    micros = F.unix_micros(F.col(time_col))
    extra = [distinct_col] if distinct_col else []
    timed = events.select(key, micros.alias("_t"), *extra).where(F.col("_t").isNotNull())
    timed = timed.withColumn("_b", F.floor(F.col("_t") / F.lit(gap)))
    fine = timed.groupBy(key, "_b", *extra).agg(
        F.min("_t").alias("_min"), F.max("_t").alias("_max"), F.count(F.lit(1)).alias("_n")
    )
    buckets = fine.groupBy(key, "_b").agg(
        F.min("_min").alias("_min"), F.max("_max").alias("_max"), F.sum("_n").alias("_n")
    )
    values = fine.select(key, "_b", distinct_col) if distinct_col else None
    return buckets, values


def sessions_from_buckets(buckets: DataFrame, values: DataFrame | None, key: str, gap_seconds: int,
                          distinct_col: str | None = None) -> DataFrame:
    """Sessions from (possibly repeated) bucket rows; see :func:`sessionize` for the output."""
    gap = int(gap_seconds) * 1_000_000
    merged = buckets.groupBy(key, "_b").agg(
        F.min("_min").alias("_min"), F.max("_max").alias("_max"), F.sum("_n").alias("_n")
    )
    by_key = Window.partitionBy(key).orderBy("_b")
    prev_end = F.lag("_max").over(by_key)
    starts = F.when(prev_end.isNull() | (prev_end < F.col("_min") - F.lit(gap)), 1).otherwise(0)
    numbered = merged.withColumn("_start", starts).withColumn(
        "_sid", F.sum("_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = numbered.groupBy(key, "_sid").agg(
        F.timestamp_micros(F.min("_min")).alias("session_start"),
        F.timestamp_micros(F.max("_max")).alias("session_end"),
        F.sum("_n").cast("long").alias("events"),
    )
    if distinct_col is None or values is None:
        return sessions.drop("_sid")
    per_session = (
        values.select(key, "_b", distinct_col)
        .join(numbered.select(key, "_b", "_sid"), [key, "_b"])
        .select(key, "_sid", distinct_col)
        .distinct()
        .groupBy(key, "_sid")
        .agg(F.count(distinct_col).alias("distinct"))
    )
    return sessions.join(per_session, [key, "_sid"], "left").select(
        key, "session_start", "session_end", "events", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct")
    )


def sessionize(events: DataFrame, key: str, time_col: str, gap_seconds: int, distinct_col: str | None = None) -> DataFrame:
    """One row per session: ``key, session_start, session_end, events[, distinct]``.

    A new session starts at the first event of a key and at every event more
    than ``gap_seconds`` after the previous one (exactly the gap continues
    the session); events at equal times share a session.  With
    ``distinct_col`` the number of its distinct values in the session is
    returned as ``distinct``.
    """
    buckets, values = bucket_events(events, key, time_col, gap_seconds, distinct_col)
    return sessions_from_buckets(buckets, values, key, gap_seconds, distinct_col)

"""Streaming click jobs: one read of the click topic feeds every click output.

The stream is processed with ``foreachBatch``: each micro-batch drops
redelivered messages (see :mod:`clicklens.streaming.positions`), parses its
lines once, caches the parsed batch and hands it to the outputs the job was
built with.  Every output writes the batch under its number, so when Spark
replays a batch after a failure — including a failure between two outputs — the
rewrite replaces the first attempt and nothing is counted twice.  Offsets are
committed to the checkpoint only after all outputs of a batch succeeded.

Outputs (each a small class with ``write(parsed, messages, batch_id)``):

* :class:`ClickCounters` — both counter tables (category and referrer), the
  running daily totals of the click jobs;
* :class:`CleanClicks` — the append-only typed click table and its rejects;
* :class:`MessageCopy` — the de-duplicated message table;
* :class:`LateClicks` — kept clicks per (event day, arrival day);
* :class:`SessionBuckets` — per-IP time-bucket state for sessions;
* :class:`HeavyHitterIps` — a bounded Misra-Gries summary of clicking IPs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators import clicks as C
from clicklens.operators import counters, counts
from clicklens.operators.sessions import bucket_events, sessions_from_buckets
from clicklens.sources.tables import CLICK_MESSAGES, read_written
from clicklens.streaming.positions import PositionLog

LINE_PLACE = "msg_partition INT, msg_offset BIGINT, line_no INT"
CLICK_TABLE = f"{LINE_PLACE}, ip STRING, event_time TIMESTAMP, day STRING, category_id INT, status INT, referrer STRING"
REJECTS = f"{LINE_PLACE}, line STRING, reason STRING"
SESSIONS = "ip STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT, distinct BIGINT"
BATCH_COUNTS = "batch_id BIGINT, day STRING, category_id INT, click_count BIGINT"

TRIGGER_SECONDS = 5
FILES_PER_TRIGGER = 1000


def click_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The click topic from Kafka in the landed-table layout (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "subscribe", topic
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    # Broker time as UTC wall-clock (TIMESTAMP_NTZ), whatever the session time zone.
    zone = spark.conf.get("spark.sql.session.timeZone")
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        utc_wall_clock(F.col("timestamp"), zone).alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def utc_wall_clock(instant: Column, zone: str) -> Column:
    """A timestamp as UTC wall-clock time without zone, in a session of time zone ``zone``."""
    return F.to_utc_timestamp(instant, zone).cast("timestamp_ntz")


def landed_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Landed click-topic Parquet files under ``path`` read as a stream; files may come in any order."""
    return (
        spark.readStream.schema(CLICK_MESSAGES)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(path)
    )


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    # Micro-batches run without adaptive partition coalescing; cap the number
    # of files one batch writes at the cluster's core count.
    (
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


class ClickCounters:
    """Adds each batch's counts to the category and referrer counter tables, and quarantines rejects.

    ``after_write`` is called with ``category`` or ``referrer`` and the batch
    number once that table has the batch's counts, for example to report progress.
    """

    def __init__(self, spark: SparkSession, store_dir: str, writer_id: str, after_write: Callable[[str, int], None] | None = None):
        self.category = counters.category_table(spark, store_dir)
        self.referrer = counters.referrer_table(spark, store_dir)
        self.rejects_path = os.path.join(store_dir, "click_rejects")
        self.writer_id = writer_id
        self.after_write = after_write or (lambda counter, batch_id: None)

    def write(self, parsed: DataFrame, messages: DataFrame, batch_id: int) -> None:
        self.category.write_batch(counts.category_clicks(parsed), self.writer_id, batch_id)
        self.after_write("category", batch_id)
        self.referrer.write_batch(counts.referrer_clicks(parsed), self.writer_id, batch_id)
        self.after_write("referrer", batch_id)
        _write_batch(C.click_rejects(parsed), self.rejects_path, batch_id)

    def totals(self) -> DataFrame:
        """Both tables in one layout ``counter, day, host, category_id, total``."""
        return counters.union_totals(self.category.totals(), self.referrer.totals())


class CleanClicks:
    """Appends accepted lines to the click table and rejected lines to the rejects table."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.table_path = os.path.join(out_dir, "clicks")
        self.rejects_path = os.path.join(out_dir, "click_rejects")

    def write(self, parsed: DataFrame, messages: DataFrame, batch_id: int) -> None:
        _write_batch(C.click_table(parsed), self.table_path, batch_id)
        _write_batch(C.click_rejects(parsed), self.rejects_path, batch_id)

    def table(self) -> DataFrame:
        return read_written(self.spark, self.table_path, CLICK_TABLE)

    def rejects(self) -> DataFrame:
        return read_written(self.spark, self.rejects_path, REJECTS)


class MessageCopy:
    """Appends every new message once, all columns unchanged."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.path = os.path.join(out_dir, "messages")

    def write(self, parsed: DataFrame, messages: DataFrame, batch_id: int) -> None:
        _write_batch(messages, self.path, batch_id)

    def table(self) -> DataFrame:
        return read_written(self.spark, self.path, CLICK_MESSAGES)


class LateClicks:
    """Counts kept clicks per (event day, arrival day) in a counter table."""

    def __init__(self, spark: SparkSession, out_dir: str, writer_id: str):
        self.table = counters.CounterTable(spark, os.path.join(out_dir, "late_clicks"), ["day", "arrival_day"], "clicks")
        self.writer_id = writer_id

    def write(self, parsed: DataFrame, messages: DataFrame, batch_id: int) -> None:
        kept = C.kept_clicks(parsed, "day", "msg_time").withColumn("arrival_day", F.date_format("msg_time", "yyyyMMdd"))
        per_day = kept.groupBy("day", "arrival_day").agg(F.count(F.lit(1)).alias("clicks"))
        self.table.write_batch(per_day, self.writer_id, batch_id)

    def totals(self) -> DataFrame:
        return self.table.totals()


class SessionBuckets:
    """Per-IP session state and a sessions table kept up to date batch by batch.

    State is the per-IP, gap-wide time buckets of kept clicks, stored per
    batch and per IP shard (a hash of the IP).  After each batch the sessions
    of every shard the batch touched are recomputed from that shard's state
    and replace the shard's partition of the sessions table, so the table is
    a keyed table updated in place, one shard at a time.  Late clicks simply
    add to (or create) their bucket, so a late click can join, extend or
    merge sessions without anything being discarded.
    """

    SHARDS = 16

    def __init__(self, spark: SparkSession, out_dir: str, gap_seconds: int = 1800):
        self.spark = spark
        self.gap_seconds = gap_seconds
        self.buckets_path = os.path.join(out_dir, "session_buckets")
        self.values_path = os.path.join(out_dir, "session_values")
        self.sessions_path = os.path.join(out_dir, "sessions")

    def _shard(self) -> Column:
        return F.pmod(F.hash("ip"), F.lit(self.SHARDS)).alias("shard")

    def write(self, parsed: DataFrame, messages: DataFrame, batch_id: int) -> None:
        kept = C.kept_clicks(parsed, "ip", "event_time", "category_id")
        buckets, values = bucket_events(kept, "ip", "event_time", self.gap_seconds, "category_id")
        buckets = buckets.withColumn("shard", self._shard()).persist()
        try:
            _write_batch(buckets, self.buckets_path, batch_id, ("shard",))
            _write_batch(values.withColumn("shard", self._shard()), self.values_path, batch_id, ("shard",))
            # At most SHARDS small integers.
            touched = [r[0] for r in buckets.select("shard").distinct().collect()]
        finally:
            buckets.unpersist()
        if not touched:
            return
        state = self.spark.read.parquet(self.buckets_path).where(F.col("shard").isin(touched)).drop("batch_id", "shard")
        seen = self.spark.read.parquet(self.values_path).where(F.col("shard").isin(touched)).drop("batch_id", "shard")
        sessions = sessions_from_buckets(state, seen, "ip", self.gap_seconds, "category_id")
        (
            sessions.withColumn("shard", self._shard())
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard")
            .parquet(self.sessions_path)
        )

    def sessions(self) -> DataFrame:
        return read_written(self.spark, self.sessions_path, SESSIONS).select(
            "ip", "session_start", "session_end", F.col("events").alias("clicks"), F.col("distinct").alias("categories")
        )


class HeavyHitterIps:
    """A Misra-Gries summary of kept clicks per IP with ``k`` counters, one version per batch.

    Each batch's exact per-IP counts are merged into the previous summary and
    the merged summary is pruned back to ``k`` counters by subtracting its
    (k+1)-th largest count.  Every IP's estimate then undercounts by at most
    N / (k + 1), N being all kept clicks so far; the state never exceeds
    ``k`` rows plus one total.
    """

    def __init__(self, spark: SparkSession, out_dir: str, k: int = 1000):
        self.spark = spark
        self.k = k
        self.path = os.path.join(out_dir, "heavy_hitter_ips")
        self.log = PositionLog(spark, self.path, ["ip"], "est")

    def write(self, parsed: DataFrame, messages: DataFrame, batch_id: int) -> None:
        batch = C.kept_clicks(parsed, "ip").groupBy("ip").agg(F.count(F.lit(1)).alias("est"))
        previous = self.log.marks_before(batch_id)
        batch_total = batch.agg(F.sum("est")).first()[0] or 0
        merged = batch
        prev_total = 0
        if previous is not None:
            prev_total = previous.where(F.col("ip").isNull()).agg(F.sum("_mark")).first()[0] or 0
            merged = merged.unionByName(
                previous.where(F.col("ip").isNotNull()).select("ip", F.col("_mark").alias("est"))
            ).groupBy("ip").agg(F.sum("est").alias("est"))
        top = [r[0] for r in merged.orderBy(F.col("est").desc()).select("est").limit(self.k + 1).collect()]
        cut = top[self.k] if len(top) > self.k else 0
        pruned = merged.select("ip", (F.col("est") - F.lit(cut)).alias("_mark")).where(F.col("_mark") > 0)
        total_row = self.spark.createDataFrame([(None, int(prev_total + batch_total))], "ip string, _mark long")
        pruned.unionByName(total_row).repartition(1).write.mode("overwrite").parquet(
            os.path.join(self.path, f"batch_id={batch_id}")
        )

    def heavy_hitters(self, min_fraction: float = 0.01) -> DataFrame:
        """IPs with at least ``min_fraction`` of all kept clicks; ``est_clicks`` over-estimates by < N/(k+1)."""
        state = self.log.latest()
        if state is None:
            return self.spark.createDataFrame([], "ip string, est_clicks long")
        total = state.where(F.col("ip").isNull()).agg(F.sum("_mark")).first()[0] or 0
        slack = total // (self.k + 1)
        return (
            state.where(F.col("ip").isNotNull())
            .select("ip", (F.col("_mark") + F.lit(slack)).cast("long").alias("est_clicks"))
            .where(F.col("est_clicks") >= F.lit(min_fraction * total))
        )


class BatchCounts:
    """Hands each micro-batch's own kept-click counts per (day, category_id) to a sink, tagged with the batch."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.path = os.path.join(out_dir, "batch_counts")

    def write(self, parsed: DataFrame, messages: DataFrame, batch_id: int) -> None:
        _write_batch(counts.category_clicks(parsed), self.path, batch_id)

    def table(self) -> DataFrame:
        return read_written(self.spark, self.path, BATCH_COUNTS)


def windowed_category_clicks(clean_clicks: DataFrame, out_path: str, checkpoint: str, window: str = "1 hour",
                             watermark: str = "2 hours", available_now: bool = False):
    """Event-time window counts of kept clicks per category, emitted once the watermark closes a window.

    ``clean_clicks`` is a stream of the typed click table (for example the
    table written by :class:`CleanClicks`, read as a file stream).  Clicks
    later than the watermark allows are left out of these window counts;
    the daily counters above never discard late clicks.
    """
    counted = (
        clean_clicks.where(F.col("category_id") != 0)
        .withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window), "category_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "category_id", "click_count")
    )
    writer = (
        counted.writeStream.outputMode("append").format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TRIGGER_SECONDS} seconds")
    return writer.start()


def run_click_stream(
    messages: DataFrame,
    outputs: Sequence[object],
    work_dir: str,
    checkpoint: str,
    available_now: bool = False,
    split_commas: bool = True,
    store_dir: str | None = None,
):
    """Start the click stream: de-duplicate, parse once per batch and feed every output.

    ``available_now`` processes what is there and stops (backfills, tests);
    otherwise the query triggers every five seconds until stopped.  Which
    messages were counted is kept below ``store_dir``, ``work_dir`` if not
    given: a later run with a new work folder and checkpoint, but the same
    store, adds new messages and counts none again.
    """
    spark = messages.sparkSession
    positions = PositionLog(spark, os.path.join(store_dir or work_dir, "positions"), ["msg_partition"], "msg_offset")
    first_batch = positions.first_batch(work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_id += first_batch
        fresh = positions.fresh(batch, batch_id).persist()
        try:
            parsed = C.parsed_clicks(fresh, split_commas, extra=("msg_time",)).persist()
            try:
                for output in outputs:
                    output.write(parsed, fresh, batch_id)
            finally:
                parsed.unpersist()
            positions.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TRIGGER_SECONDS} seconds")
    return writer.start()

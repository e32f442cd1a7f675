"""Streaming jobs over arriving log and text files (access lines, token lines).

New files are picked up by Spark's file stream source, which records the
files it has processed in the checkpoint and never reads them again.  Lines
of a file shipped twice are dropped by the line numbers already seen of it
(see :mod:`clicklens.streaming.positions`), so a (file_name,
line_no) counts once even when its copy arrives in a later batch.  Running
totals live in keyed counter tables whose batches are replaced, never
added, when Spark replays a batch.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import access, counters, tokens
from clicklens.sources.tables import TEXT_LINES
from clicklens.streaming.positions import PositionLog

TRIGGER_SECONDS = 5
FILES_PER_TRIGGER = 1000


def landed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Landed line tables (``file_name, line_no, value``) under ``path`` read as a stream."""
    return spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path)


class TrafficTotals:
    """Per-IP traffic totals (DOUBLE) in a keyed counter table, with rejected lines quarantined."""

    def __init__(self, spark: SparkSession, out_dir: str, writer_id: str):
        self.table = counters.CounterTable(spark, os.path.join(out_dir, "traffic_by_ip"), ["ip"], "sum", "double")
        self.rejects_path = os.path.join(out_dir, "access_rejects")
        self.writer_id = writer_id

    def write(self, lines: DataFrame, batch_id: int) -> None:
        parsed = access.parse_access_lines(lines, times=False)
        self.table.write_batch(access.traffic_by_ip(parsed), self.writer_id, batch_id)
        (
            access.rejected(parsed).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
            .parquet(self.rejects_path)
        )

    def totals(self) -> DataFrame:
        return self.table.totals()


class TokenTotals:
    """Running token frequencies in a keyed counter table."""

    def __init__(self, spark: SparkSession, out_dir: str, writer_id: str):
        self.table = counters.CounterTable(spark, os.path.join(out_dir, "token_counts"), ["token"], "token_count")
        self.writer_id = writer_id

    def write(self, lines: DataFrame, batch_id: int) -> None:
        self.table.write_batch(tokens.token_counts(tokens.tokenize(lines)), self.writer_id, batch_id)

    def totals(self) -> DataFrame:
        return self.table.totals()


def run_line_stream(lines: DataFrame, outputs: Sequence[object], work_dir: str, checkpoint: str,
                    available_now: bool = False, store_dir: str | None = None):
    """Start a line stream: drop lines already seen, then feed every output once per batch.

    The lines seen are remembered below ``store_dir``, ``work_dir`` if not given.
    """
    spark = lines.sparkSession
    positions = PositionLog(spark, os.path.join(store_dir or work_dir, "positions"), ["file_name"], "line_no")
    first_batch = positions.first_batch(work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_id += first_batch
        fresh = positions.fresh(batch.select("file_name", "line_no", "value"), batch_id).persist()
        try:
            for output in outputs:
                output.write(fresh, batch_id)
            positions.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TRIGGER_SECONDS} seconds")
    return writer.start()

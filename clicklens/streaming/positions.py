"""Exactly-once input filtering for redelivered records, with bounded state.

Each record has a position (offset, line number) within its source (topic
partition, file).  The log keeps the ranges of positions seen so far.  A record
is new exactly when no range holds its position, whatever order records arrive
in.  A source read without gaps has one range, so the state grows with the
number of sources and gaps, not of records.

The ranges are stored once per micro-batch (``batch_id=N``), and batch N always
reads those written by the latest batch before it.  A replayed batch after a
failure therefore sees exactly the state its first attempt saw and produces the
same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Batch numbers of one checkpoint start at a multiple of this.
RUN_BATCHES = 1_000_000_000
# Neighbouring positions are joined within stretches of this length first.
STRETCH = 100_000


class PositionLog:
    """Ranges of processed positions per source, versioned by micro-batch."""

    def __init__(self, spark: SparkSession, path: str, sources: list[str], position: str):
        self.spark = spark
        self.path = path
        self.sources = list(sources)
        self.position = position

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def latest(self) -> DataFrame | None:
        """The most recently committed state, or None before the first batch."""
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(os.path.join(self.path, f"batch_id={versions[-1]}"))

    def _committed(self, batch_id: int) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, f"batch_id={batch_id}", "_SUCCESS"))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def marks_before(self, batch_id: int) -> DataFrame | None:
        """State as of the end of the latest batch before ``batch_id``.

        Micro-batch ids are consecutive, so the previous batch is checked
        first with one file-system call; the folder is listed only when it
        is missing (the first batch of a stream).
        """
        if batch_id > 0 and self._committed(batch_id - 1):
            latest = batch_id - 1
        else:
            earlier = [v for v in self._versions() if v < batch_id]
            if not earlier:
                return None
            latest = earlier[-1]
        return self.spark.read.parquet(os.path.join(self.path, f"batch_id={latest}"))

    def first_batch(self, work_dir: str) -> int:
        """Number of the first batch of the run that keeps its checkpoint in ``work_dir``.

        Structured Streaming numbers batches from 0 in every new checkpoint.
        A new run continues above all batches logged before, so its outputs
        never replace those of an earlier run; a restarted run keeps its number.
        """
        jvm = self.spark.sparkContext._jvm
        Path = jvm.org.apache.hadoop.fs.Path
        fs = Path(work_dir).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.globStatus(Path(os.path.join(work_dir, "first_batch=*"))) or []:
            return int(status.getPath().getName().split("=", 1)[1])
        versions = self._versions()
        first = (versions[-1] // RUN_BATCHES + 1) * RUN_BATCHES if versions else 0
        fs.mkdirs(Path(os.path.join(work_dir, f"first_batch={first}")))
        return first

    def fresh(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Records of this batch that no earlier batch held, copies within the batch removed."""
        seen = self.marks_before(batch_id)
        out = records
        if seen is not None:
            same_source = [records[c] == seen[c] for c in self.sources]
            out = records.join(seen, [*same_source, records[self.position].between(seen["_first"], seen["_last"])], "left_anti")
        return out.distinct()

    def commit(self, records: DataFrame, batch_id: int) -> None:
        """Store the ranges after this batch; ``records`` may be the whole batch or only its fresh records."""
        stretch = F.floor(F.col(self.position) / STRETCH)
        in_order = Window.partitionBy(*self.sources, "_stretch").orderBy(self.position)
        positions = records.select(*self.sources, self.position).where(F.col(self.position).isNotNull()).distinct()
        ranges = (
            positions.withColumn("_stretch", stretch)
            .withColumn("_gap", F.col(self.position) - F.row_number().over(in_order))
            .groupBy(*self.sources, "_stretch", "_gap")
            .agg(F.min(self.position).alias("_first"), F.max(self.position).alias("_last"))
            .drop("_stretch", "_gap")
        )
        previous = self.marks_before(batch_id)
        if previous is not None:
            ranges = ranges.unionByName(previous)
        by_source = Window.partitionBy(*self.sources).orderBy("_first", "_last")
        reached = F.max("_last").over(by_source.rowsBetween(Window.unboundedPreceding, -1))
        joined = (
            ranges.withColumn("_new", F.when(F.col("_first") <= reached + 1, 0).otherwise(1))
            .withColumn("_range", F.sum("_new").over(by_source))
            .groupBy(*self.sources, "_range")
            .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
            .drop("_range")
        )
        joined.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

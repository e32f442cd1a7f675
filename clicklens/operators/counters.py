"""Keyed counter tables: retry-safe increments, totals, lookups and roll-ups.

A counter table holds running totals for typed keys (for example
``day, category_id``).  Writers never update totals in place.  They append each
batch of increments under its ``writer_id`` and ``batch_id`` and the time of the
attempt, and list the batch once it is complete.  Only the latest listed attempt of
a batch counts, so a retried or replayed batch replaces its earlier counts and a
broken one is never seen.  The total of a key is the sum of its increments.  A
periodic roll-up adds up all listed batches in a versioned base table and records
which ones it covers; totals are then the base plus all other batches.

The layout under a table folder::

    increments/day=D/part-*.parquet         keys..., amount, writer_id, batch_id, attempt
    batches/part-*.parquet                  writer_id, batch_id, attempt
    base/v=000001/totals/                   keys..., amount
    base/v=000001/covered/                  writer_id, batch_id, attempt, version
    base/v=000001/last_batches/             writer_id, batch_id
    base/v=000001/_COMMITTED                written last

Tables of one store can be rebased together: the new versions share a number, and
one marker beside the tables, ``rebased/v=000002``, makes all of them current.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.sources.tables import read_written

COUNTER_KEY = ["counter", "day", "host", "category_id"]

CATEGORY_KEYS = ["day", "category_id"]
REFERRER_KEYS = ["day", "host", "category_id"]

_KEY_TYPES = {
    "day": T.StringType(),
    "host": T.StringType(),
    "category_id": T.IntegerType(),
    "counter": T.StringType(),
    "arrival_day": T.StringType(),
    "ip": T.StringType(),
    "token": T.StringType(),
}

BATCH = ["writer_id", "batch_id"]
ATTEMPTS = T.StructType([T.StructField("writer_id", T.StringType()), T.StructField("batch_id", T.LongType()),
                         T.StructField("attempt", T.LongType())])


def effective_increments(increments: DataFrame, keys: list[str] = COUNTER_KEY) -> DataFrame:
    """One amount per (writer_id, batch_id, key): retried copies count once.

    When copies of a key within a batch disagree, the one written last
    (greatest ``written_at``) wins.  Null key parts compare equal.  The
    aggregate combines copies inside each task before the shuffle, so even a
    batch retried many times never sends its copies to one task.
    """
    latest = F.max_by("amount", F.struct(F.col("written_at"), F.col("amount")))
    return increments.groupBy(*BATCH, *keys).agg(latest.alias("amount"))


def counter_totals(increments: DataFrame) -> DataFrame:
    """Totals per counter key (``counter, day, host, category_id, total``) of landed increment rows."""
    return sum_by_key(effective_increments(increments), COUNTER_KEY, "total")


def lookup_totals(wanted: DataFrame, totals: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Answer many key lookups with one join; absent keys and null key parts give 0.

    The join is an ordinary equi-join: Spark (with adaptive execution) picks
    a broadcast only when the measured size of a side is small.
    """
    return wanted.join(totals.select(*keys, measure), keys, "left").withColumn(
        measure, F.coalesce(F.col(measure), F.lit(0).cast("long"))
    )


def sum_by_key(increments: DataFrame, keys: list[str], measure: str = "total", amount_type: str = "long") -> DataFrame:
    """Total of ``amount`` per key."""
    return increments.groupBy(*keys).agg(F.sum("amount").cast(amount_type).alias(measure))


class CounterTable:
    """A restart-safe keyed counter table stored as batches of increments plus a rolled-up base."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], measure: str, amount_type: str = "long"):
        self.spark = spark
        self.amount_type = amount_type
        self.keys = list(keys)
        self.measure = measure
        self.increments_path = os.path.join(path, "increments")
        self.batches_path = os.path.join(path, "batches")
        self.base_path = os.path.join(path, "base")
        self.shared_markers = os.path.join(os.path.dirname(path), "rebased")

    # -- files (only names of base versions are ever listed here) ------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def _touch(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.create(p, True).close()

    def _committed_versions(self) -> list[int]:
        if not self._exists(self.base_path):
            return []
        fs, p = self._fs(self.base_path)
        versions = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            own = status.getPath().suffix("/_COMMITTED")
            if name.startswith("v=") and (fs.exists(own) or self._exists(os.path.join(self.shared_markers, name))):
                versions.append(int(name[2:]))
        return sorted(versions)

    def _version_path(self, version: int) -> str:
        return os.path.join(self.base_path, f"v={version:06d}")

    def _base(self, table: str, schema: T.StructType) -> DataFrame:
        versions = self._committed_versions()
        return read_written(self.spark, os.path.join(self._version_path(versions[-1] if versions else 0), table), schema)

    def _schema(self) -> T.StructType:
        amount = T.DoubleType() if self.amount_type == "double" else T.LongType()
        return T.StructType([T.StructField(k, _KEY_TYPES.get(k, T.StringType())) for k in self.keys]
                            + [T.StructField("amount", amount)])

    # -- writes ---------------------------------------------------------------
    def write_batch(self, counts: DataFrame, writer_id: str, batch_id: int) -> None:
        """Record one batch of increments (``keys + measure`` or ``keys + amount``); a replay replaces it."""
        amount = self.measure if self.measure in counts.columns else "amount"
        # One file for each day, or one for each core (micro-batches run without
        # adaptive partition coalescing).
        cores = self.spark.sparkContext.defaultParallelism
        dealt = counts.repartition(cores, "day") if "day" in self.keys else counts.coalesce(cores)
        batch = [F.lit(writer_id).alias("writer_id"), F.lit(batch_id).cast("long").alias("batch_id")]
        self.write_batches(dealt.select(*batch, *self.keys, F.col(amount).alias("amount")), self.spark.range(1).select(*batch))

    def write_batches(self, rows: DataFrame, batches: DataFrame | None = None) -> None:
        """Record many batches at once (columns ``writer_id, batch_id, keys..., amount``).

        ``batches`` (``writer_id, batch_id``) names those that are complete, which
        may have no rows; by default those found in ``rows``.
        """
        attempt = F.lit(time.time_ns()).alias("attempt")
        by_day = ["day"] if "day" in self.keys else []
        increments = rows.select(*BATCH, attempt, *self.keys, F.col("amount").cast(self.amount_type))
        increments.write.mode("append").partitionBy(*by_day).parquet(self.increments_path)
        complete = rows.select(*BATCH).distinct() if batches is None else batches
        complete.select(*BATCH, attempt).coalesce(1).write.mode("append").parquet(self.batches_path)

    # -- reads ----------------------------------------------------------------
    def _all_increments(self) -> DataFrame:
        return read_written(self.spark, self.increments_path, T.StructType(list(self._schema().fields) + list(ATTEMPTS.fields)))

    def _latest_attempts(self) -> DataFrame:
        return read_written(self.spark, self.batches_path, ATTEMPTS).groupBy(*BATCH).agg(F.max("attempt").alias("attempt"))

    def increments(self) -> DataFrame:
        """The increments of every complete batch with their ``writer_id`` and ``batch_id``."""
        latest = self._latest_attempts()
        return self._all_increments().join(latest, latest.columns, "left_semi").select(*BATCH, *self.keys, "amount")

    def totals(self) -> DataFrame:
        """Current total per key, named after the table's measure."""
        later = self.increments().join(self._base("covered", ATTEMPTS), BATCH, "left_anti")
        parts = self._base("totals", self._schema()).unionByName(later.select(*self.keys, "amount"))
        return sum_by_key(parts, self.keys, self.measure, self.amount_type)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Join many key lookups with the totals at once; absent keys and null parts give 0."""
        return lookup_totals(wanted, self.totals(), self.keys, self.measure)

    def last_batches(self) -> DataFrame:
        """The highest ``batch_id`` of each ``writer_id`` that the current base covers."""
        return self._base("last_batches", T.StructType(ATTEMPTS.fields[:2]))

    # -- compaction -----------------------------------------------------------
    def rollup(self, replace: DataFrame | None = None, replace_on: str = "day", days: DataFrame | None = None) -> DataFrame:
        """Fold every complete batch into a new base version and return its totals.

        With ``replace`` (rows ``keys + measure``), totals of the ``replace_on``
        values present in it, or in ``days`` if given, are replaced by its rows;
        others are unchanged.  The base lists every batch that it covers, so a
        batch first written later counts whatever its number, and one written
        again doesn't.  The new version becomes visible only when its
        ``_COMMITTED`` marker is written, so readers see the old or the new
        base, never half of one.
        """
        version = self.next_version()
        self.write_base(version, replace, replace_on, days)
        self._touch(os.path.join(self._version_path(version), "_COMMITTED"))
        return self.totals()

    def next_version(self) -> int:
        """The number after the current base's."""
        return max(self._committed_versions(), default=0) + 1

    def write_base(self, version: int, replace: DataFrame | None, replace_on: str, days: DataFrame | None) -> None:
        """Write a base version as :meth:`rollup` describes, not yet visible.

        The list of covered batches is written first and read back, so that
        batches arriving meanwhile are left for the next roll-up.
        """
        vp, with_version = self._version_path(version), T.StructType(list(ATTEMPTS.fields) + [T.StructField("version", T.IntegerType())])
        before = self._base("covered", with_version)
        new = self._latest_attempts().join(before, BATCH, "left_anti").withColumn("version", F.lit(version))
        before.unionByName(new).write.mode("overwrite").parquet(os.path.join(vp, "covered"))
        covered = read_written(self.spark, os.path.join(vp, "covered"), with_version)
        covered.groupBy("writer_id").agg(F.max("batch_id").alias("batch_id")).write.mode("overwrite").parquet(os.path.join(vp, "last_batches"))
        added = self._all_increments().join(covered.where(F.col("version") == version), ATTEMPTS.names, "left_semi")
        parts = self._base("totals", self._schema()).unionByName(added.select(*self.keys, "amount"))
        totals = sum_by_key(parts, self.keys, "amount", self.amount_type)
        if replace is not None:
            fresh = replace.select(*self.keys, F.col(self.measure).cast(self.amount_type).alias("amount"))
            days = fresh.select(replace_on).distinct() if days is None else days
            totals = totals.join(days, replace_on, "left_anti").unionByName(fresh)
        totals.write.mode("overwrite").parquet(os.path.join(vp, "totals"))


def category_table(spark: SparkSession, store_dir: str) -> CounterTable:
    """Daily clicks per category: ``day, category_id -> click_count``."""
    return CounterTable(spark, os.path.join(store_dir, "category_clickcount"), CATEGORY_KEYS, "click_count")


def referrer_table(spark: SparkSession, store_dir: str) -> CounterTable:
    """Daily referred clicks per host and category: ``day, host, category_id -> search_click_count``."""
    return CounterTable(spark, os.path.join(store_dir, "category_search_clickcount"), REFERRER_KEYS, "search_click_count")


def replace_days(spark: SparkSession, store_dir: str, category: DataFrame, referrer: DataFrame) -> None:
    """Replace the totals of all days in either result, in both counter tables of a store at once."""
    days = category.select("day").union(referrer.select("day")).distinct()
    tables = [(category_table(spark, store_dir), category), (referrer_table(spark, store_dir), referrer)]
    version = max(table.next_version() for table, _ in tables)
    for table, fresh in tables:
        table.write_base(version, fresh, "day", days)
    table._touch(os.path.join(table.shared_markers, f"v={version:06d}"))


def load_increments(spark: SparkSession, store_dir: str, increments: DataFrame) -> tuple[CounterTable, CounterTable]:
    """Apply landed increment rows (both counters) to the two counter tables of a store."""
    # Rows of a day are written together; adaptive execution splits large days.
    effective = effective_increments(increments).hint("rebalance", "day").persist()
    try:
        cat = category_table(spark, store_dir)
        ref = referrer_table(spark, store_dir)
        cat.write_batches(effective.where(F.col("counter") == "category").select(*BATCH, *CATEGORY_KEYS, "amount"))
        ref.write_batches(effective.where(F.col("counter") == "referrer").select(*BATCH, *REFERRER_KEYS, "amount"))
    finally:
        effective.unpersist()
    return cat, ref


def batch_spans(category: CounterTable, referrer: CounterTable) -> DataFrame:
    """Totals of both tables with the first and last batch that counted each key, in the layout of :func:`union_totals`.

    Only batches that are still stored for themselves are seen, not what a roll-up replaced by hand.
    """
    spans = []
    for table, counter in ((category, "category"), (referrer, "referrer")):
        host = F.col("host") if "host" in table.keys else F.lit(None).cast("string")
        spans.append(table.increments().groupBy(F.lit(counter).alias("counter"), "day", host.alias("host"), "category_id").agg(
            F.sum("amount").alias("total"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
        ))
    return spans[0].unionByName(spans[1])


def union_totals(category: DataFrame, referrer: DataFrame) -> DataFrame:
    """Both counter tables in one layout ``counter, day, host, category_id, total``."""
    cat = category.select(
        F.lit("category").alias("counter"), "day", F.lit(None).cast("string").alias("host"), "category_id",
        F.col("click_count").alias("total"),
    )
    ref = referrer.select(
        F.lit("referrer").alias("counter"), "day", "host", "category_id", F.col("search_click_count").alias("total")
    )
    return cat.unionByName(ref)


def row_keys(totals: DataFrame) -> DataFrame:
    """Text row keys ``day_category`` / ``day_host_category`` (no padding; hosts as written).

    A key part that is null makes the whole key null, as string concatenation
    in SQL does, rather than silently producing a shorter key.
    """
    sep = F.lit("_")
    cat = F.col("category_id").cast("string")
    key = F.when(F.col("counter") == "category", F.concat("day", sep, cat)).otherwise(
        F.concat("day", sep, "host", sep, cat)
    )
    return totals.select("counter", key.alias("row_key"), "total")

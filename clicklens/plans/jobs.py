"""End-to-end batch jobs: traffic loads, token frequency files, access landing, click backfill.

Each job reads its landed table, quarantines rejected lines, writes its
result where the caller says, and returns the result read back from what it
wrote (so the returned DataFrame does not re-run the job).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import access, clicks, counters, counts, tokens
from clicklens.session import new_work_dir
from clicklens.sources import sinks
from clicklens.sources.tables import read_table

UPFLOW_COLUMN_TYPES = "ip VARCHAR(64), sum DOUBLE"  # in Spark's type names

# Landed access table; ``day`` is the partition column and stays text.
LANDED_ACCESS_SCHEMA = "file_name STRING, line_no BIGINT, ip STRING, status STRING, bytes DOUBLE, landing_id STRING, day STRING"
LANDED_REJECTS_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING, landing_id STRING"
LANDED_FILES_SCHEMA = "file_name STRING, landing_id STRING, landing BIGINT"


def traffic_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, jdbc_url: str | None = None,
                table: str = "upflow", properties: dict[str, str] | None = None) -> DataFrame:
    """Sum response bytes per client IP, quarantine bad lines, append totals to ``upflow(ip, sum)``.

    The relational load happens when ``jdbc_url`` is given (Spark's batched
    JDBC writer creates the table if it is missing; a rerun appends again).
    Totals are always written to ``out_dir/traffic_by_ip`` and returned from there.
    """
    out = out_dir or new_work_dir(spark, "traffic-job")
    parsed = _parse_once(access.parse_access_lines(read_table(spark, tables_dir, "access_lines"), times=False))
    try:
        access.rejected(parsed).write.mode("overwrite").parquet(os.path.join(out, "access_rejects"))
        access.traffic_by_ip(parsed).write.mode("overwrite").parquet(os.path.join(out, "traffic_by_ip"))
    finally:
        parsed.unpersist()
    totals = spark.read.schema("ip STRING, sum DOUBLE").parquet(os.path.join(out, "traffic_by_ip"))
    if jdbc_url:
        sinks.jdbc_append(totals, jdbc_url, table, properties, UPFLOW_COLUMN_TYPES)
    return totals


def traffic_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None, jdbc_url: str | None = None,
                   table: str = "upflow", properties: dict[str, str] | None = None) -> DataFrame:
    """Like :func:`traffic_job`, but merges totals into ``upflow`` keyed by ip, so a rerun replaces them."""
    out = out_dir or new_work_dir(spark, "traffic-upsert")
    totals = traffic_job(spark, tables_dir, out)
    if jdbc_url:
        create = f"CREATE TABLE {table} (ip VARCHAR(64) NOT NULL PRIMARY KEY, sum DOUBLE PRECISION)"
        sinks.jdbc_upsert(spark, totals, jdbc_url, table, "ip", properties, create_sql=create)
    return totals


def token_frequency_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Count tokens over the text corpus and write ``(token,count)`` lines, highest count first.

    The write fails if ``output_path`` exists.  The sort is a range
    partitioning, so the part files in name order hold the lines in order.
    """
    work = new_work_dir(spark, "token-frequency")
    path = output_path or os.path.join(work, "frequencies")
    lines = tokens.distinct_lines(read_table(spark, tables_dir, "token_lines"))
    counted = tokens.token_counts(tokens.tokenize(lines))
    staged = os.path.join(work, "counts")
    counted.write.mode("errorifexists").parquet(staged)
    result = spark.read.parquet(staged)
    sinks.write_text_lines(tokens.frequency_lines(result), path)
    return result


def token_index_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write an index of the text corpus: which lines of which files hold each token.

    The files of the index hold separate ranges of tokens in order, so a lookup
    (``where token = ...``) skips all others by their statistics.  A token in very
    many files spreads over several.
    """
    path = output_path or os.path.join(new_work_dir(spark, "token-index"), "index")
    lines = tokens.distinct_lines(read_table(spark, tables_dir, "token_lines"))
    index = tokens.token_index(tokens.tokenize(lines, "file_name", "line_no"))
    order = ["token", "file_name"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return spark.read.schema("token STRING, file_name STRING, line_nos ARRAY<BIGINT>").parquet(path)


def token_frequency_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The same job over plain text files (every line counts; no line numbers needed)."""
    lines = spark.read.text(input_path)
    sinks.write_text_lines(tokens.frequency_lines(tokens.token_counts(tokens.tokenize(lines))), output_path)


def traffic_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Per-IP traffic over plain access-log text files (each physical line is its own row)."""
    lines = spark.read.text(input_path).select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "value"
    )
    return access.bytes_by_ip(access.parse_access_lines(lines, times=False).where(F.col("reason").isNull()))


def access_landing_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land accepted access lines as a table partitioned by request day; quarantine the rest.

    A file landed again replaces its earlier rows and rejects.  Every run
    appends under a landing number of its own and lists its files last; readers
    take each file from the latest landing that lists it, so an interrupted run
    changes nothing.
    """
    out = out_dir or new_work_dir(spark, "access-landing")
    files_path = os.path.join(out, "landed_files")
    earlier = spark.read.schema(LANDED_FILES_SCHEMA).parquet(files_path) if _exists(spark, files_path) else None
    number = 1 + ((earlier.agg(F.max("landing")).first()[0] or 0) if earlier is not None else 0)
    lines = read_table(spark, tables_dir, "access_lines")
    parsed = _parse_once(access.parse_access_lines(lines))
    landing = F.lit(uuid.uuid4().hex).alias("landing_id")
    try:
        rows = access.accepted(parsed, "ip", "day", "status", "bytes").select("*", landing)
        rows.write.mode("append").partitionBy("day").parquet(os.path.join(out, "access"))
        access.rejected(parsed).select("*", landing).write.mode("append").parquet(os.path.join(out, "access_rejects"))
    finally:
        parsed.unpersist()
    files = lines.select("file_name").distinct().select("file_name", landing, F.lit(number).cast("long").alias("landing"))
    files.write.mode("append").parquet(files_path)
    return landed_access(spark, out).select("file_name", "line_no", "ip", "day", "status", "bytes")


def _latest_landings(spark: SparkSession, out_dir: str) -> DataFrame:
    files = spark.read.schema(LANDED_FILES_SCHEMA).parquet(os.path.join(out_dir, "landed_files"))
    return files.groupBy("file_name").agg(F.max_by("landing_id", F.struct("landing", "landing_id")).alias("landing_id"))


def landed_access(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current accepted rows of a folder that :func:`access_landing_job` keeps."""
    rows = spark.read.schema(LANDED_ACCESS_SCHEMA).parquet(os.path.join(out_dir, "access"))
    return _of_latest_landing(rows, _latest_landings(spark, out_dir))


def landed_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current rejected lines of a folder that :func:`access_landing_job` keeps."""
    rows = spark.read.schema(LANDED_REJECTS_SCHEMA).parquet(os.path.join(out_dir, "access_rejects"))
    return _of_latest_landing(rows, _latest_landings(spark, out_dir))


def _of_latest_landing(rows: DataFrame, latest: DataFrame) -> DataFrame:
    latest = latest.toDF("_file", "_landing")
    same = F.col("file_name").eqNullSafe(F.col("_file")) & (F.col("landing_id") == F.col("_landing"))
    return rows.join(latest, same, "left_semi").drop("landing_id")


def click_backfill_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Recount both click counters over the whole landed topic and replace those days in the store.

    Both tables are rebased from the same parse of the topic and become current
    together; days absent from the recount keep their stored totals.  Running it
    twice changes nothing.
    """
    store = store_dir or new_work_dir(spark, "counter-store")
    parsed = _parse_once(clicks.parsed_clicks(read_table(spark, tables_dir, "click_messages")))
    work = new_work_dir(spark, "click-backfill")
    try:
        clicks.click_rejects(parsed).write.mode("overwrite").parquet(os.path.join(work, "click_rejects"))
        counts.category_clicks(parsed).write.mode("overwrite").parquet(os.path.join(work, "category"))
        counts.referrer_clicks(parsed).write.mode("overwrite").parquet(os.path.join(work, "referrer"))
    finally:
        parsed.unpersist()
    category = spark.read.parquet(os.path.join(work, "category"))
    referrer = spark.read.parquet(os.path.join(work, "referrer"))
    counters.replace_days(spark, store, category, referrer)
    return counters.union_totals(category, referrer)


def _parse_once(parsed: DataFrame) -> DataFrame:
    """Keep a parsed table for the several outputs a job writes from it.

    The raw line text is kept only for rejected lines (the quarantine needs
    it); accepted lines keep their parsed columns.  The cache spills to disk
    when it does not fit in memory, so the input is read and parsed once.
    """
    from pyspark import StorageLevel

    narrowed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return narrowed.persist(StorageLevel.MEMORY_AND_DISK)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

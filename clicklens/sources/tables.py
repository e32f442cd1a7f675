"""Fixed schemas of the landed input tables and a reader that enforces them.

Reading with an explicit schema (never inference) keeps column types stable
and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_time", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

COUNTER_INCREMENTS = T.StructType([
    T.StructField("writer_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("counter", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

COUNTER_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("counter", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
])

CELL_WRITES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.StringType()),
])

TABLE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("families", T.ArrayType(T.StringType())),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# Columns that identify a row (copies of a row share them); used to spread a
# small input by hash, which is deterministic under task retries.
ROW_KEYS = {
    "click_messages": ["msg_partition", "msg_offset"],
    "access_lines": ["file_name", "line_no"],
    "token_lines": ["file_name", "line_no"],
    "cell_writes": ["seq"],
}

SCHEMAS = {
    "click_messages": CLICK_MESSAGES,
    "access_lines": TEXT_LINES,
    "token_lines": TEXT_LINES,
    "counter_increments": COUNTER_INCREMENTS,
    "counter_lookups": COUNTER_LOOKUPS,
    "cell_writes": CELL_WRITES,
    "table_requests": TABLE_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


# Session setting: deal every table scan into this many partitions by row key.  Unset, scans stay as Spark splits them.
SCAN_PARTITIONS = "clicklens.scan.partitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table, with its fixed schema when one is known.

    Tables that come as one unsplittable file keep one core busy; a session that
    reads such tables sets SCAN_PARTITIONS, which holds for inputs of any size.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(table_path(tables_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return table.repartition(int(partitions), *ROW_KEYS.get(name, [])) if partitions else table


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table that a job keeps, which is empty as long as nothing was written to it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if exists else spark.createDataFrame([], schema)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files one row per line: ``file_name``, ``value``.

    Plain text carries no line numbers; every physical line is its own row, so
    no de-duplication is needed downstream.
    """
    return spark.read.text(path).selectExpr("_metadata.file_path AS file_name", "value")

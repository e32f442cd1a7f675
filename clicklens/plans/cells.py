"""Result-table catalog and cell store jobs over ``table_requests`` and ``cell_writes``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cells
from clicklens.operators.cell_tables import CellTables, recreate_table
from clicklens.session import checkpoint_root, new_work_dir
from clicklens.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells.catalog(read_table(spark, tables_dir, "table_requests"))


def table_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and families that exist after applying every request in order."""
    return _catalog(spark, tables_dir)


def table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every create request: created, exists or refused."""
    out = cells.request_outcomes(read_table(spark, tables_dir, "table_requests"))
    return out.where(F.col("action") == "create").select("request_id", "table_name", "outcome")


def table_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every drop request: dropped or missing."""
    out = cells.request_outcomes(read_table(spark, tables_dir, "table_requests"))
    return out.where(F.col("action") == "drop").select("request_id", "table_name", "outcome")


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    writes = cells.distinct_writes(read_table(spark, tables_dir, "cell_writes"))
    return cells.split_writes(writes, _catalog(spark, tables_dir))


def cell_write_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes that cannot be applied: no such table, or the table lacks the family."""
    return _split(spark, tables_dir)[1]


def cell_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current cell in key order with its timestamp and value."""
    valid, _ = _split(spark, tables_dir)
    return cells.scan_order(cells.current_cells(valid).select(*cells.CELL_KEY, "ts", "value"))


def cell_store_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply requests, then writes; keep catalog, cells and rejects as tables; return current cells.

    The store holds ``catalog`` (table_name, family), ``cells`` (every valid
    write, partitioned by table) and ``rejects`` (writes not applied, with
    their reason, as of the latest run).  Current values are resolved when the
    cells are read, and only for tables and families that exist.
    """
    store = store_dir or new_work_dir(spark, "cell-store")
    _catalog(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(store, "catalog"))
    tables = spark.read.schema("table_name STRING, family STRING").parquet(os.path.join(store, "catalog"))
    writes = cells.distinct_writes(read_table(spark, tables_dir, "cell_writes"))
    valid, rejected = cells.split_writes(writes, tables)
    valid.write.mode("append").partitionBy("table_name").parquet(os.path.join(store, "cells"))

    rejected.write.mode("overwrite").parquet(os.path.join(store, "rejects"))
    stored = spark.read.schema(
        "seq BIGINT, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING, table_name STRING"
    ).parquet(os.path.join(store, "cells"))
    stored = stored.join(tables, ["table_name", "family"], "left_semi")  # cells of dropped tables stay out
    return cells.current_cells(stored).select(*cells.CELL_KEY, "ts", "seq", "value")


def cell_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each cell had, and the time span in which it was current."""
    checkpoint_root(spark)
    return cells.cell_versions(_split(spark, tables_dir)[0])


# The table that was dropped and created again, and when, in epoch milliseconds (2026-03-15 00:00 UTC).
RECREATED_TABLE = "score"
RECREATED_AT = 1_773_532_800_000


def table_recreate_job(spark: SparkSession, tables_dir: str, table: str = RECREATED_TABLE, at: int = RECREATED_AT) -> DataFrame:
    """Current cells of all result tables after ``table`` was dropped with its cells, created again and written to."""
    store = CellTables(spark, new_work_dir(spark, "result-tables"))
    for row in _catalog(spark, tables_dir).select("table_name").distinct().collect():  # one row for each existing table
        store.create(row["table_name"])
    stored = recreate_table(store, _split(spark, tables_dir)[0], table, at)
    return cells.current_cells(stored).select(*cells.CELL_KEY, "ts", "seq", "value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  It replays the requests with a recursive
# walk in request order instead of windows, as an independent statement.
# ---------------------------------------------------------------------------

_REPLAY_CTE = """
req AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY request_id) AS k FROM table_requests),
walk AS (
  SELECT table_name, k, request_id, action,
         CASE WHEN action = 'create' AND len(families) > 0 THEN list_distinct(families) END AS fams,
         false AS existed
  FROM req WHERE k = 1
  UNION ALL
  SELECT r.table_name, r.k, r.request_id, r.action,
         CASE WHEN r.action = 'drop' THEN NULL
              WHEN w.fams IS NOT NULL THEN w.fams
              WHEN len(r.families) > 0 THEN list_distinct(r.families) END,
         w.fams IS NOT NULL
  FROM walk w JOIN req r ON r.table_name = w.table_name AND r.k = w.k + 1
),
final AS (SELECT table_name, fams FROM walk QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY k DESC) = 1),
cat AS (SELECT DISTINCT table_name, f AS family FROM (SELECT table_name, unnest(fams) AS f FROM final WHERE fams IS NOT NULL) WHERE f IS NOT NULL),
writes AS (SELECT DISTINCT seq, table_name, row_key, family, qualifier, ts, value FROM cell_writes),
valid AS (SELECT w.* FROM writes w SEMI JOIN cat c ON c.table_name = w.table_name AND c.family = w.family),
cur AS (SELECT table_name, row_key, family, qualifier, arg_max(ts, (ts, seq)) AS ts, max(seq) FILTER (WHERE TRUE) AS _s,
               arg_max(seq, (ts, seq)) AS seq, arg_max(value, (ts, seq)) AS value
        FROM valid GROUP BY ALL)"""

TABLE_CATALOG_JOB_SQL = f"WITH RECURSIVE {_REPLAY_CTE} SELECT table_name, family FROM cat"

TABLE_CREATE_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT w.request_id, w.table_name,
       CASE WHEN w.existed THEN 'exists' WHEN w.fams IS NOT NULL THEN 'created' ELSE 'refused' END AS outcome
FROM walk w WHERE w.action = 'create'"""

TABLE_DROP_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT request_id, table_name, CASE WHEN existed THEN 'dropped' ELSE 'missing' END AS outcome
FROM walk WHERE action = 'drop'"""

CELL_WRITE_REJECTS_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT w.seq, w.table_name, w.row_key, w.family, w.qualifier,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cat c WHERE c.table_name = w.table_name) THEN 'no_table' ELSE 'no_family' END AS reason
FROM writes w WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.table_name = w.table_name AND c.family = w.family)"""

CELL_SCAN_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT table_name, row_key, family, qualifier, ts, value FROM cur"""

CELL_STORE_JOB_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT table_name, row_key, family, qualifier, ts, seq, value FROM cur"""


CELL_HISTORY_JOB_SQL = f"""WITH RECURSIVE {_REPLAY_CTE},
counted AS (SELECT table_name, row_key, family, qualifier, ts, arg_max(value, seq) AS value FROM valid GROUP BY ALL),
stepped AS (SELECT *, lag(value) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts) AS before FROM counted)
SELECT table_name, row_key, family, qualifier, ts AS valid_from,
       lead(ts) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts) AS valid_to, value
FROM stepped WHERE before IS NULL OR before <> value"""

TABLE_RECREATE_JOB_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT table_name, row_key, family, qualifier, max(ts) AS ts, arg_max(seq, (ts, seq)) AS seq, arg_max(value, (ts, seq)) AS value
FROM valid WHERE table_name <> '{RECREATED_TABLE}' OR ts >= {RECREATED_AT} GROUP BY ALL"""

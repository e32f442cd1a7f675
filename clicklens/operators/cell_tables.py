"""Result tables as tables of Spark's catalog, which are really created, written and dropped.

Each result table is a managed table of its own, so that dropping it removes its
cells.  Spark's catalog doesn't tell upper from lower case and restricts the
characters of names, so tables stand there under their encoded names.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.cells import CELL_KEY

CELL_COLUMNS = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, seq BIGINT, value STRING"


class CellTables:
    """The result tables of one store; their files lie below ``folder``, which must be new."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.database = f"cells_{uuid.uuid4().hex[:12]}"
        self.tables: set[str] = set()
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{os.path.join(folder, 'tables')}'")

    def _place(self, table: str) -> str:
        return f"{self.database}.t_{table.encode().hex()}"

    def create(self, table: str) -> None:
        """Create an empty table; nothing happens if it exists."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._place(table)} ({CELL_COLUMNS}) USING parquet")
        self.tables.add(table)

    def drop(self, table: str) -> None:
        """Drop a table with all its cells; a missing table is no error."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._place(table)}")
        self.tables.discard(table)

    def write(self, writes: DataFrame) -> None:
        """Append writes (``table_name``, cell, ``ts``, ``seq``, ``value``) to their tables; those of other tables are left out.

        They are split by table once, so that each table reads only its own.
        """
        split = os.path.join(self.folder, f"writes-{uuid.uuid4().hex[:12]}")
        writes.select(*CELL_KEY, "ts", "seq", "value").write.partitionBy("table_name").parquet(split)
        landed = self.spark.read.schema(f"{CELL_COLUMNS}, table_name STRING").parquet(split)
        for table in sorted(self.tables):
            landed.where(F.col("table_name") == table).drop("table_name").write.insertInto(self._place(table))

    def cells(self) -> DataFrame:
        """All stored writes of all tables."""
        stored = [self.spark.table(self._place(t)).withColumn("table_name", F.lit(t)) for t in sorted(self.tables)]
        none = self.spark.createDataFrame([], f"{CELL_COLUMNS}, table_name STRING")
        return reduce(DataFrame.unionByName, stored, none)


def recreate_table(store: CellTables, writes: DataFrame, table: str, at: int) -> DataFrame:
    """Apply writes in time order, dropping ``table`` and creating it anew at ``at``; returns all writes stored afterwards."""
    store.write(writes.where(F.col("ts") < at))
    if table in store.tables:
        store.drop(table)
        store.create(table)
    store.write(writes.where(F.col("ts") >= at))
    return store.cells()

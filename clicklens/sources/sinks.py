"""Result sinks: text files and relational tables over JDBC.

The JDBC helpers take the URL, table and connection properties as arguments;
nothing about a particular database is hard-wired.  Writes are batched by
Spark's JDBC writer (``batchsize``) with one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``value`` DataFrame as text files; fails if ``path`` exists.

    Row order is kept: an ordered DataFrame is range-partitioned, so the part
    files read in name order give the rows in order.
    """
    lines.write.mode("errorifexists").text(path)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append rows to ``table``; Spark creates the table if it is missing.  A rerun appends again."""
    writer = df.write.mode("append").option("batchsize", "10000")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def _execute_statement(spark: SparkSession, url: str, properties: dict[str, str], sql: str) -> None:
    """Run one DDL/DML statement on the database from the driver (no rows move)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


def merge_statement(url: str, table: str, staging: str, key: str, columns: list[str]) -> str:
    """The upsert statement for a database dialect: MySQL's ON DUPLICATE KEY or standard MERGE."""
    cols = ", ".join(columns)
    if url.startswith("jdbc:mysql:") or url.startswith("jdbc:mariadb:"):
        updates = ", ".join(f"{c} = VALUES({c})" for c in columns if c != key)
        return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c != key)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def jdbc_upsert(spark: SparkSession, df: DataFrame, url: str, table: str, key: str,
                properties: dict[str, str] | None = None, create_sql: str | None = None) -> None:
    """Merge rows into ``table`` keyed by ``key``: present keys are updated, new keys inserted.

    Rows go to a staging table with Spark's batched writer (in parallel, one
    connection per task); one MERGE statement then runs inside the database,
    so a rerun replaces values instead of adding rows.  ``create_sql`` creates
    the target when it is missing (it must declare ``key`` unique).
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    if create_sql:
        try:
            _execute_statement(spark, url, props, create_sql)
        except Exception as exc:  # an existing table is fine; anything else is re-raised
            if "already exists" not in str(exc).lower():
                raise
    df.write.mode("overwrite").option("truncate", "true").option("batchsize", "10000").jdbc(url, staging, properties=props)
    _execute_statement(spark, url, props, merge_statement(url, table, staging, key, df.columns))

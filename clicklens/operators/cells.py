"""Wide-column result tables: a catalog of tables and families, and string cells.

The catalog is the outcome of create and drop requests applied in request
order.  Requests for one table only depend on earlier requests for the same
table, so the replay is a window over each table's requests: a drop starts a
new "life" of the table, and within a life the first create that lists a
family makes the table exist.  Nothing is deleted physically; a dropped table
simply has no families in the catalog and its cells stop being visible.

Cells are kept in long form, one row per write (table_name, row_key, family,
qualifier, ts, seq, value).  The current value of a cell is its write with
the greatest ``ts``, ties broken by the greatest ``seq``; this is a plain
``max_by`` aggregate, which Spark combines map-side so a hot cell is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators import timeline

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Every request with ``existed`` (the table existed just before it) and its ``outcome``.

    Outcomes: ``created``, ``exists`` or ``refused`` for creates; ``dropped``
    or ``missing`` for drops.
    """
    by_table = Window.partitionBy("table_name").orderBy("request_id")
    is_drop = F.col("action") == "drop"
    makes = (F.col("action") == "create") & F.coalesce(F.size("families") > 0, F.lit(False))
    staged = requests.select(
        "request_id", "action", "table_name", "families",
        makes.alias("_makes"),
        F.coalesce(
            F.count(F.when(is_drop, 1)).over(by_table.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_life"),
    )
    by_life = Window.partitionBy("table_name", "_life").orderBy("request_id")
    existed = F.coalesce(
        F.max(F.col("_makes").cast("int")).over(by_life.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ) == 1
    outcome = (
        F.when(is_drop & existed, F.lit("dropped"))
        .when(is_drop, F.lit("missing"))
        .when(existed, F.lit("exists"))
        .when(F.col("_makes"), F.lit("created"))
        .otherwise(F.lit("refused"))
    )
    return staged.select("request_id", "action", "table_name", "families", "_makes", "_life",
                         existed.alias("existed"), outcome.alias("outcome"))


def catalog(requests: DataFrame) -> DataFrame:
    """Tables that exist after the last request, one row per (table_name, family)."""
    outcomes = request_outcomes(requests)
    last_life = outcomes.groupBy("table_name").agg(
        F.max(F.when(F.col("action") == "drop", F.col("request_id"))).alias("_last_drop")
    )
    creators = outcomes.where(F.col("outcome") == "created").join(last_life, "table_name").where(
        F.col("_last_drop").isNull() | (F.col("request_id") > F.col("_last_drop"))
    )
    return (
        creators.select("table_name", F.explode(F.array_distinct("families")).alias("family"))
        .where(F.col("family").isNotNull())
        .distinct()
    )


def distinct_writes(writes: DataFrame) -> DataFrame:
    """One row per write; retried writes repeat whole rows with the same ``seq``."""
    return writes.select("seq", *CELL_KEY, "ts", "value").distinct()


def split_writes(writes: DataFrame, tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid writes, rejected writes with ``reason`` ``no_table`` or ``no_family``).

    ``tables`` is the catalog (table_name, family).  Names compare exactly.
    The catalog has one row per declared family; adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    known_tables = tables.select("table_name").distinct().withColumn("_table", F.lit(True))
    families = tables.select("table_name", "family").withColumn("_family", F.lit(True))
    tagged = writes.join(known_tables, "table_name", "left").join(families, ["table_name", "family"], "left")
    reason = F.when(F.col("_table").isNull(), F.lit("no_table")).when(F.col("_family").isNull(), F.lit("no_family"))
    tagged = tagged.withColumn("reason", reason).drop("_table", "_family")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull()).select("seq", "table_name", "row_key", "family", "qualifier", "reason")
    return valid, rejected


def current_cells(valid: DataFrame) -> DataFrame:
    """The winning write of every cell: greatest ``ts``, then greatest ``seq``."""
    win = F.max_by(F.struct("ts", "seq", "value"), F.struct("ts", "seq"))
    return valid.groupBy(*CELL_KEY).agg(win.alias("_w")).select(*CELL_KEY, "_w.ts", "_w.seq", "_w.value")


def scan_order(cells: DataFrame) -> DataFrame:
    """Cells in key order; Spark compares strings by their UTF-8 bytes."""
    return cells.orderBy(*CELL_KEY)


def cell_versions(valid: DataFrame) -> DataFrame:
    """Every value that a cell had, with the time span ``valid_from`` to ``valid_to`` in which it was current.

    Writes take their place by ``ts``; of several with one ``ts`` the greatest
    ``seq`` counts.  Writing the same value again doesn't begin a new version.
    ``valid_to`` is null for the current one.
    """
    counted = valid.groupBy(F.struct(*CELL_KEY).alias("cell"), "ts").agg(F.max_by("value", "seq").alias("value"))
    writes = timeline.cut_by(counted, "cell", "ts")
    seen = timeline.latest(writes, "cell", ["ts"], F.struct("value"), "before", own=False)
    begun = seen.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))).drop("before")
    spans = timeline.latest(begun, "cell", ["ts"], F.col("ts"), "valid_to", own=False, backwards=True)
    return spans.select("cell.*", F.col("ts").alias("valid_from"), "valid_to", "value")

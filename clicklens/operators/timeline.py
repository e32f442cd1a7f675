"""Time lines of keys, worked on in stretches.

Work on the order of a key's events, such as filling gaps with the last known
value, usually sends all events of a key to one task.  Here all rows are sorted
across tasks and each task's share is a stretch, so that a key with a large share
of all events is cut into many.  What a stretch needs from those before it is
held by one row for each stretch, which is small enough to send everywhere.

``cut_by`` makes the stretches; the other functions take its result and the same
order of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = "_stretch"


def cut_by(rows: DataFrame, *order: str) -> DataFrame:
    """Sort rows across tasks and number each task's share as ``_stretch``.

    The result is checkpointed: bounds are drawn from a sample, so every use must
    see the same cut.
    """
    return rows.repartitionByRange(*order).withColumn(STRETCH, F.spark_partition_id()).checkpoint()


def latest(rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
           own: bool = True, backwards: bool = False) -> DataFrame:
    """Add the last ``value`` that isn't null on the key's time line up to each row.

    With ``own`` unset the row's own value doesn't count; with ``backwards`` the
    time line is read from its end, so that the next value is found.  ``rows`` are
    cut by ``key``, then ``order``; no two rows of a key may be equal in ``order``.
    """
    def by(*columns: str) -> list[Column]:
        return [F.col(c).desc() if backwards else F.col(c).asc() for c in columns]

    place, last_of = F.struct(key, *order), F.min_by if backwards else F.max_by
    valued = rows.withColumn("_value", value)
    inside = Window.partitionBy(STRETCH, key).orderBy(*by(*order))
    until = inside.rowsBetween(Window.unboundedPreceding, 0 if own else -1)

    last = F.struct(F.col(key).alias("key"), F.col("_value").alias("value"))
    edges = valued.groupBy(STRETCH).agg(
        last_of(last, place).alias("_last"), last_of(last, F.when(F.col("_value").isNotNull(), place)).alias("_known"),
    )
    edges = edges.select(STRETCH, F.col("_last.key").alias("_key"),
                         F.when(F.col("_known.key").eqNullSafe(F.col("_last.key")), F.col("_known.value")).alias("_left"))
    along = Window.partitionBy("_key").orderBy(*by(STRETCH)).rowsBetween(Window.unboundedPreceding, 0)
    edges = edges.select(F.lead(STRETCH).over(Window.orderBy(*by(STRETCH))).alias(STRETCH), "_key",
                         F.last("_left", ignorenulls=True).over(along).alias("_left"))

    found = valued.withColumn("_inside", F.last("_value", ignorenulls=True).over(until))
    found = found.join(F.broadcast(edges.where(F.col(STRETCH).isNotNull())), STRETCH, "left")
    carried = F.when(F.col("_key").eqNullSafe(F.col(key)), F.col("_left"))
    return found.withColumn(name, F.coalesce("_inside", carried)).drop("_value", "_inside", "_key", "_left")


def running_sums(rows: DataFrame, order: Sequence[str], **measures: str) -> DataFrame:
    """Add, under each given name, the sum of a column over all rows up to each row in ``order``, by which rows are cut."""
    before = Window.orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(STRETCH).agg(*(F.sum(c).alias(f"_{name}") for name, c in measures.items()))
    sums = sums.select(STRETCH, *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in measures))
    inside = Window.partitionBy(STRETCH).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(F.broadcast(sums), STRETCH)
    return joined.withColumns({name: F.col(f"_{name}") + F.sum(c).over(inside) for name, c in measures.items()}).drop(*(f"_{name}" for name in measures))

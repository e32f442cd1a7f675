"""Bounded-memory frequency sketches.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012).  A summary with ``k`` counters over ``n`` items
under-counts each item by at most ``n / (k + 1)`` and never over-counts.
Summaries merge by adding counters and subtracting the (k+1)-th largest
value, which keeps the same bound for the combined input.

Each Spark task builds one summary over its partition inside
``mapInPandas`` (pandas ``value_counts`` per Arrow batch, merged into the
running summary).  The per-task summaries are then added up with an ordinary
``groupBy().sum()``: summing summaries of disjoint inputs keeps the error
within ``sum(n_i) / (k + 1) = n / (k + 1)``, so the final merge is a normal
distributed aggregate rather than a single task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import checkpoint_root

# The per-task summary code is shipped to Python workers by value, so they do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def counters_for(error_fraction: float) -> int:
    """Counters needed so that the count error stays below ``error_fraction`` of the total."""
    return int(math.floor(1.0 / error_fraction))


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    values = counts.to_numpy()
    cut = np.partition(values, len(values) - (k + 1))[len(values) - (k + 1)]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            vc = pdf[column].value_counts(dropna=True)
            total += int(vc.sum())
            summary = _prune(summary.add(vc, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(object), "est": summary.to_numpy(dtype="int64")})
        out["is_total"] = False
        total_row = pd.DataFrame({"item": [None], "est": [total], "is_total": [True]})
        yield pd.concat([out, total_row], ignore_index=True)

    return run


def misra_gries(items: DataFrame, column: str, k: int) -> DataFrame:
    """Summed per-task summaries: ``item, est, is_total`` (one ``is_total`` row per task)."""
    schema = "item string, est long, is_total boolean"
    parts = items.select(F.col(column).cast("string").alias(column)).mapInPandas(_summaries(column, k), schema)
    return parts.groupBy("is_total", "item").agg(F.sum("est").cast("long").alias("est"))


def heavy_hitters(items: DataFrame, column: str, min_fraction: float, error_fraction: float) -> DataFrame:
    """Items making at least ``min_fraction`` of all rows, with an over-estimate of their count.

    Every item with a true count ``n >= min_fraction * N`` is returned and none
    with ``n < (min_fraction - error_fraction) * N``.  ``est`` lies between the
    true count and the true count plus ``error_fraction * N``.
    """
    k = counters_for(error_fraction)
    # The summed summaries are small (at most k rows per task) and are read
    # twice, so they are checkpointed to the shared checkpoint folder once.
    checkpoint_root(items.sparkSession)
    summed = misra_gries(items, column, k).checkpoint(eager=True)
    total = summed.where(F.col("is_total")).agg(F.sum("est")).first()[0] or 0
    slack = total // (k + 1)
    return (
        summed.where(~F.col("is_total"))
        .select(F.col("item").alias(column), (F.col("est") + F.lit(slack)).alias("est"))
        .where(F.col("est") >= F.lit(min_fraction * total))
    )

"""Joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_split(large: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on `key` so that adaptive execution can split a hot key of `large`.

    It can only split sides that were shuffled for the join.  A side that an
    aggregate has grouped by the key already would be used as it lies; a hash of
    the key as a second join column makes Spark shuffle both.
    """
    slot = F.xxhash64(key)
    return large.withColumn("_slot", slot).join(small.withColumn("_slot", slot), ["_slot", key], how).drop("_slot")

"""Keyed counts over parsed clicks, access lines and tokens.

Every count is a ``groupBy`` with a partial (map-side) aggregate, so a hot key
such as the busiest category or a crawler IP is combined inside each task
before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.clicks import kept_clicks, referred_clicks


def category_clicks(parsed: DataFrame) -> DataFrame:
    """Kept clicks per (day, category_id) as ``click_count``."""
    return (
        kept_clicks(parsed, "day", "category_id")
        .groupBy("day", "category_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def referrer_clicks(parsed: DataFrame) -> DataFrame:
    """Kept clicks with a referring host per (day, host, category_id) as ``search_click_count``."""
    return (
        referred_clicks(parsed, "day", "category_id")
        .groupBy("day", "host", "category_id")
        .agg(F.count(F.lit(1)).alias("search_click_count"))
    )


def counter_rows(category: DataFrame, referrer: DataFrame) -> DataFrame:
    """Both counter results in one keyed layout ``counter, day, host, category_id, total``."""
    cat = category.select(
        F.lit("category").alias("counter"), "day", F.lit(None).cast("string").alias("host"), "category_id",
        F.col("click_count").alias("total"),
    )
    ref = referrer.select(
        F.lit("referrer").alias("counter"), "day", "host", "category_id", F.col("search_click_count").alias("total")
    )
    return cat.unionByName(ref)

"""Daily click reports over parsed click lines.

Distinct counts (IPs, days) do not need redelivered messages removed first,
because a copy never adds a new distinct value; those reports skip the
line-level de-duplication shuffle.  Counts of clicks always de-duplicate.
Per-day rankings use a window over (day) after aggregation, which Spark
plans with a per-partition group limit, so only the top rows of each day
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.clicks import LINE_KEY, dedupe_lines, kept_clicks, referrer_host, referred_clicks
from clicklens.operators.sessions import sessionize


def _kept_rows(parsed: DataFrame) -> DataFrame:
    """Kept lines without de-duplication (for distinct-value reports)."""
    return parsed.where(F.col("reason").isNull() & (F.col("category_id") != 0))


def _rank_within(df: DataFrame, part: str, order: list, limit: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)


def hourly_category_clicks(parsed: DataFrame) -> DataFrame:
    """Kept clicks per (day, hour of the written time, category_id)."""
    return (
        kept_clicks(parsed, "day", "hour", "category_id")
        .groupBy("day", "hour", "category_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def status_clicks_daily(parsed: DataFrame) -> DataFrame:
    """Accepted lines (category 0 included) per (day, status)."""
    accepted = dedupe_lines(parsed.where(F.col("reason").isNull()).select(*LINE_KEY, "day", "status"))
    return accepted.groupBy("day", "status").agg(F.count(F.lit(1)).alias("lines"))


def category_clicks_rollup(category_counts: DataFrame) -> DataFrame:
    """Per (day, category), per day and overall totals of ``click_count`` with a ``level`` label."""
    rolled = category_counts.rollup("day", "category_id").agg(
        F.sum("click_count").cast("long").alias("click_count"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, F.lit("day_category")).when(F.col("_g") == 1, F.lit("day")).otherwise(F.lit("all"))
    return rolled.select(level.alias("level"), "day", "category_id", "click_count")


def top_categories_daily(category_counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most clicked categories of each day (ties by category_id)."""
    return _rank_within(
        category_counts, "day", [F.col("click_count").desc(), F.col("category_id").asc()], k
    ).select("day", "rank", "category_id", "click_count")


def top_referrer_hosts_daily(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` referring hosts with the most kept clicks each day (ties by host)."""
    per_host = referred_clicks(parsed, "day").groupBy("day", "host").agg(F.count(F.lit(1)).alias("clicks"))
    return _rank_within(per_host, "day", [F.col("clicks").desc(), F.col("host").asc()], k).select(
        "day", "rank", "host", "clicks"
    )


def referred_share_daily(parsed: DataFrame) -> DataFrame:
    """Kept clicks, referred kept clicks and their share per (day, category_id)."""
    kept = kept_clicks(parsed, "day", "category_id", "referrer").withColumn("host", referrer_host(F.col("referrer")))
    return (
        kept.groupBy("day", "category_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count("host").alias("referred_clicks"))
        .withColumn("share", F.col("referred_clicks").cast("double") / F.col("clicks"))
    )


def distinct_ips_daily(parsed: DataFrame) -> DataFrame:
    """Exact distinct IPs per (day, category_id)."""
    return (
        _kept_rows(parsed).select("day", "category_id", "ip").distinct()
        .groupBy("day", "category_id").agg(F.count(F.lit(1)).alias("distinct_ips"))
    )


def approx_distinct_ips_daily(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs per (day, category_id), fixed memory per group."""
    return (
        _kept_rows(parsed)
        .groupBy("day", "category_id")
        .agg(F.greatest(F.approx_count_distinct("ip", rsd), F.lit(1)).cast("long").alias("est_ips"))
    )


def new_ips_daily(parsed: DataFrame) -> DataFrame:
    """Per day, distinct IPs clicking for the first time and returning IPs."""
    ip_days = _kept_rows(parsed).select("ip", "day").distinct()
    first = Window.partitionBy("ip")
    tagged = ip_days.withColumn("_first", F.min("day").over(first))
    return tagged.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("_first"), True)).alias("new_ips"),
        F.count(F.when(F.col("day") != F.col("_first"), True)).alias("returning_ips"),
    )


def heavy_ips_daily(parsed: DataFrame, min_percent: int = 1) -> DataFrame:
    """(day, ip) pairs whose kept clicks are at least ``min_percent`` percent of the day's kept clicks.

    The threshold is compared in integers (clicks * 100 >= total * percent),
    so a share of exactly one percent is never lost to floating-point rounding.
    """
    per_ip = kept_clicks(parsed, "day", "ip").groupBy("day", "ip").agg(F.count(F.lit(1)).alias("clicks"))
    per_day = per_ip.groupBy("day").agg(F.sum("clicks").alias("_day_total"))
    return (
        per_ip.join(per_day, "day")
        .withColumn("share", F.col("clicks").cast("double") / F.col("_day_total"))
        .where(F.col("clicks") * 100 >= F.col("_day_total") * F.lit(int(min_percent)))
        .select("day", "ip", "clicks", "share")
    )


def ip_sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of kept clicks per IP with a 30-minute inactivity gap."""
    kept = kept_clicks(parsed, "ip", "event_time", "category_id")
    return sessionize(kept, "ip", "event_time", gap_seconds, "category_id").select(
        "ip", "session_start", "session_end", F.col("events").alias("clicks"), F.col("distinct").alias("categories")
    )


# Query-string parameters that carry the visitor's search words in search-engine referrers.
SEARCH_PARAMETERS = ["q", "qu", "wd", "query", "keyword"]


def search_term(referrer: Column) -> Column:
    """The first search-word parameter of a referrer URL, percent-decoded; null when absent or empty.

    ``+`` decodes to a space; text that is not valid percent-encoding is kept as written.
    """
    pattern = r"[?&](?:" + "|".join(SEARCH_PARAMETERS) + r")=([^&#]*)"
    raw = F.regexp_extract(referrer, pattern, 1)
    term = F.coalesce(F.try_url_decode(raw), raw)
    return F.when(term != "", term)


def search_terms_daily(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` search terms that brought the most kept, referred clicks each day (ties by term)."""
    referred = referred_clicks(parsed, "day", "referrer").withColumn("term", search_term(F.col("referrer")))
    per_term = (
        referred.where(F.col("term").isNotNull())
        .groupBy("day", "term")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return _rank_within(per_term, "day", [F.col("clicks").desc(), F.col("term").asc()], k).select(
        "day", "rank", "term", "clicks"
    )

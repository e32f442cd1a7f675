"""What clients do over time: who brought them, how they move between categories, whether they return.

All functions take parsed click lines.  Clicks of an IP are ordered by time, then
by their place in the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators import timeline
from clicklens.operators.access import accepted
from clicklens.operators.clicks import LINE_KEY, kept_clicks, referrer_host
from clicklens.operators.reports import ip_sessions

CLICK_ORDER = ["event_time", *LINE_KEY]
DAY_MICROS = 86_400 * 1_000_000


def referrer_attribution(parsed: DataFrame) -> DataFrame:
    """Kept clicks per day, host and category; a click without a host counts for the one that last brought its IP.

    ``own_clicks`` name the host themselves, ``carried_clicks`` don't.  The host is
    null for clicks of IPs that no host has brought yet.
    """
    hosts = parsed.withColumn("host", referrer_host(F.col("referrer")))
    kept = timeline.cut_by(kept_clicks(hosts, "ip", "event_time", "day", "category_id", "host"), "ip", *CLICK_ORDER)
    credited = timeline.latest(kept, "ip", CLICK_ORDER, F.col("host"), "credited")
    return credited.groupBy("day", F.col("credited").alias("host"), "category_id").agg(
        F.count("host").alias("own_clicks"), (F.count(F.lit(1)) - F.count("host")).alias("carried_clicks")
    )


def category_flow(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Moves from one category to the next within sessions; null stands for the outside, where sessions begin and end.

    A session ends where an IP doesn't click for more than ``gap_seconds``.
    """
    kept = timeline.cut_by(kept_clicks(parsed, "ip", "event_time", "category_id"), "ip", *CLICK_ORDER)
    click = F.struct(F.unix_micros("event_time").alias("at"), "category_id")
    seen = timeline.latest(kept, "ip", CLICK_ORDER, click, "before", own=False)
    goes_on = F.coalesce(F.unix_micros("event_time") - F.col("before.at") <= gap_seconds * 1_000_000, F.lit(False))
    pairs = seen.groupBy(F.col("before.category_id").alias("a"), F.col("category_id").alias("b"), goes_on.alias("goes_on"))
    outside = F.lit(None).cast("int")

    def move(a: Column, b: Column, counts: Column) -> Column:
        return F.struct(a.alias("from_category"), b.alias("to_category"), F.when(counts, F.col("count")).alias("moves"))

    a, b, on = F.col("a"), F.col("b"), F.col("goes_on")
    moves = pairs.count().select(F.inline(F.array(move(a, b, on), move(outside, b, ~on), move(a, outside, ~on & a.isNotNull()))))
    last = kept.groupBy("ip").agg(F.max_by("category_id", F.struct(*CLICK_ORDER)).alias("from_category"))
    ends = last.groupBy("from_category").agg(F.count(F.lit(1)).alias("moves")).withColumn("to_category", outside)
    every = moves.where(F.col("moves").isNotNull()).unionByName(ends)
    return every.groupBy("from_category", "to_category").agg(F.sum("moves").alias("moves"))


def concurrent_sessions_daily(parsed: DataFrame) -> DataFrame:
    """The highest number of sessions open at one moment of each UTC day, and the first such moment.

    Starts and ends are counted by moment and summed up along time.  A session is
    still open at its end; one that runs past midnight is open from the start of the next day.
    """
    sessions = ip_sessions(parsed).select(F.unix_micros("session_start").alias("first"), F.unix_micros("session_end").alias("last"))
    first_day, last_day = (F.floor(F.col(c) / F.lit(DAY_MICROS)) for c in ("first", "last"))
    midnights = F.when(last_day > first_day, F.sequence(first_day + 1, last_day)).otherwise(F.array().cast("array<long>"))

    def change(at: Column, started: int, ended: int) -> Column:
        return F.struct(at.alias("at"), F.lit(started).alias("started"), F.lit(ended).alias("ended"))

    ends = F.array(change(F.col("first"), 1, 0), change(F.col("last"), 0, 1))
    changes = F.concat(ends, F.transform(midnights, lambda day: change(day * DAY_MICROS, 0, 0)))
    moments = sessions.select(F.inline(changes)).groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    summed = timeline.running_sums(timeline.cut_by(moments, "at"), ["at"], begun="started", over="ended")
    # sessions that end at this moment are still open
    is_open = summed.select("at", (F.col("begun") - F.col("over") + F.col("ended")).alias("open"))
    day = F.date_format(F.date_from_unix_date(F.floor(F.col("at") / F.lit(DAY_MICROS)).cast("int")), "yyyyMMdd")
    top = F.max(F.struct("open", (-F.col("at")).alias("earlier"))).alias("top")
    return is_open.groupBy(day.alias("day")).agg(top).select(
        "day", F.col("top.open").alias("peak_sessions"), F.timestamp_micros(-F.col("top.earlier")).alias("peak_at")
    )


def client_retention(parsed: DataFrame) -> DataFrame:
    """How many of the IPs first seen on a day click again so many days later, also as a share of all of them."""
    ip_days = parsed.where(F.col("reason").isNull() & (F.col("category_id") != 0)).select("ip", "day").distinct()
    first = ip_days.groupBy("ip").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    after = F.datediff(F.to_date("day", "yyyyMMdd"), F.to_date("first_day", "yyyyMMdd"))
    clients = first.select("first_day", F.explode("days").alias("day")).groupBy("first_day", after.alias("days_after")).agg(F.count(F.lit(1)).alias("clients"))
    new = clients.where(F.col("days_after") == 0).select("first_day", F.col("clients").alias("new"))
    return clients.join(new, "first_day").select("first_day", "days_after", "clients", (F.col("clients") / F.col("new")).alias("share"))


def client_profiles(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per IP found in clicks or in ``requests`` (parsed access lines): activity, traffic and favourite category.

    Both are summed up by IP, day and category first, so that no task gets all
    rows of a busy IP.  Requests without a readable time count in ``requests`` and
    ``total_bytes`` only.
    """
    clicked = kept_clicks(parsed, "ip", "day", "category_id", "event_time").groupBy("ip", "day", "category_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.lit(0).cast("long").alias("requests"), F.lit(0.0).alias("bytes"),
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
    )
    asked = accepted(requests, "ip", "day", "bytes", "epoch").groupBy("ip", "day").agg(
        F.lit(None).cast("int").alias("category_id"), F.lit(0).cast("long").alias("clicks"), F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"), F.timestamp_seconds(F.min("epoch")).alias("first"), F.timestamp_seconds(F.max("epoch")).alias("last"),
    )
    by_category = clicked.unionByName(asked).groupBy("ip", "category_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("day").alias("days"),
    )
    favourite = F.when(F.col("clicks") > 0, F.struct("clicks", -F.col("category_id").cast("long")))
    return by_category.groupBy("ip").agg(
        F.sum("clicks").alias("clicks"), F.sum("requests").alias("requests"), F.sum("bytes").alias("total_bytes"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).cast("long").alias("active_days"),
        F.max_by("category_id", favourite).alias("top_category"),
    )

"""Access-log lines to (ip, bytes) rows, rejects and request times.

Lines follow the combined log layout split at single spaces: piece 1 is the
client IP, pieces 4-5 the bracketed time and zone, piece 7 the path, piece 9
the status and piece 10 the response size.  A doubled space shifts the pieces
and the line is read as they fall.  A line is rejected with ``fields`` when it
has under ten pieces and with ``bytes`` when piece 10 is not a finite decimal
number (``-``, ``NaN`` and ``Infinity`` are rejected).

Landed log files can be shipped twice, so rows repeating (file_name, line_no)
count once.  As for clicks, de-duplication runs on the narrow projection each
report needs, after parsing, so the shuffle never carries the raw line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import access_request_epoch, epoch_day, epoch_hour_start, finite_decimal, java_split

LINE_KEY = ["file_name", "line_no"]


def parse_access_lines(lines: DataFrame, times: bool = True) -> DataFrame:
    """Parse every line; ``reason`` is null for accepted lines.

    Output columns: ``file_name, line_no, line, ip, bytes, status, path,
    epoch, day, reason`` where ``epoch`` is the UTC request time in epoch
    seconds (null when pieces 4-5 are not a valid time) and ``day`` its
    ``yyyyMMdd``.  Reports that use neither pass ``times=False``, which leaves
    both null and saves most of the parsing.
    """
    epoch = access_request_epoch(F.get("_p", 3), F.get("_p", 4)) if times else F.lit(None).cast("long")
    step1 = lines.select(*LINE_KEY, F.col("value").alias("line"), java_split(F.col("value"), " ").alias("_p"))
    step2 = step1.select(
        *LINE_KEY, "line",
        F.size("_p").alias("_n"),
        F.get("_p", 0).alias("_ip"),
        finite_decimal(F.get("_p", 9)).alias("_bytes"),
        F.get("_p", 8).alias("_status"),
        F.get("_p", 6).alias("_path"),
        epoch.alias("_epoch"),
    )
    reason = F.when(F.col("_n") < 10, F.lit("fields")).when(F.col("_bytes").isNull(), F.lit("bytes"))
    parsed = F.struct(
        *[F.col(c) for c in LINE_KEY], F.col("line"),
        F.col("_ip").alias("ip"), F.col("_bytes").alias("bytes"), F.col("_status").alias("status"),
        F.col("_path").alias("path"), F.col("_epoch").alias("epoch"), epoch_day(F.col("_epoch")).alias("day"),
        reason.alias("reason"),
    )
    # Generator barrier: keeps the rejection filters from being pushed into the parse.
    return step2.select(F.inline(F.array(parsed)))


def accepted(parsed: DataFrame, *columns: str) -> DataFrame:
    """Accepted lines narrowed to ``columns``, one row per (file_name, line_no)."""
    cols = list(dict.fromkeys([*LINE_KEY, *columns]))
    return parsed.where(F.col("reason").isNull()).select(*cols).distinct()


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their exact text and reason, one row per (file_name, line_no)."""
    return parsed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason").distinct()


def traffic_by_ip(parsed: DataFrame) -> DataFrame:
    """Total accepted bytes per client IP as ``sum`` (DOUBLE)."""
    return bytes_by_ip(accepted(parsed, "ip", "bytes"))


def bytes_by_ip(rows: DataFrame) -> DataFrame:
    """Total bytes per client IP of accepted lines without copies."""
    return rows.groupBy("ip").agg(F.sum("bytes").alias("sum"))


def billable_bandwidth(parsed: DataFrame, unbilled_percent: int = 5) -> DataFrame:
    """Traffic of each server (the folder of its log files) per UTC month, as networks bill it.

    Bytes are summed up by intervals of five minutes.  The busiest
    ``unbilled_percent`` of all intervals of the month are left out, and
    ``billed_bytes`` is the highest of the others.  Intervals without requests
    count as zero; they are only counted, never made into rows.
    """
    timed = accepted(parsed, "file_name", "bytes", "epoch", "day").where(F.col("epoch").isNotNull())
    server = F.regexp_extract("file_name", "(?s)^(.*)/", 1).alias("server")
    slots = timed.groupBy(server, F.substring("day", 1, 6).alias("month"), F.floor(F.col("epoch") / F.lit(300)).alias("slot"))
    months = slots.agg(F.sum("bytes").alias("bytes")).groupBy("server", "month").agg(
        F.sum("bytes").alias("total_bytes"), F.sort_array(F.collect_list("bytes"), asc=False).alias("busy"),
        F.count_if(F.col("bytes") > 0).cast("int").alias("above_zero"),
    )
    days = F.dayofmonth(F.last_day(F.to_date("month", "yyyyMM")))
    idle = days * 288 - F.size("busy")

    def ranked(place: Column) -> Column:
        """The traffic at a place of all intervals, the busiest first."""
        above = F.col("above_zero")
        return F.when((place >= above) & (place < above + idle), 0.0).otherwise(F.get("busy", F.when(place < above, place).otherwise(place - idle)))

    unbilled = F.floor(days * 288 * unbilled_percent / 100).cast("int")
    return months.select("server", "month", "total_bytes", ranked(F.lit(0)).alias("peak_bytes"), ranked(unbilled).alias("billed_bytes"))


def traffic_by_ip_day(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, UTC day); lines without a readable time are left out."""
    return (
        accepted(parsed, "ip", "bytes", "day")
        .where(F.col("day").isNotNull())
        .groupBy("ip", "day")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    )


def traffic_by(parsed: DataFrame, column: str) -> DataFrame:
    """Requests and bytes per value of one parsed column (``status`` or ``path``)."""
    return (
        accepted(parsed, column, "bytes")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
    )


def hourly_requests(parsed: DataFrame) -> DataFrame:
    """Requests, bytes and 5xx errors per UTC hour."""
    status = F.when(F.col("status").rlike(r"\A[+-]?[0-9]+\z"), F.col("status").try_cast("int"))
    return (
        accepted(parsed, "bytes", "epoch", "status")
        .where(F.col("epoch").isNotNull())
        .groupBy(epoch_hour_start(F.col("epoch")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").alias("total_bytes"),
            F.count(F.when(status.between(500, 599), True)).alias("errors"),
        )
    )


def top_ips(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` IPs with the largest ``sum``, ties by IP, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps only
    its best ``k`` rows, so no task ever holds more than ``k`` per partition.
    """
    order = [F.col("sum").desc(), F.col("ip").asc()]
    top = totals.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", "ip", "sum")


def bytes_quantiles(parsed: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Exact line count and approximate p50, p95, p99 of bytes per status.

    ``percentile_approx`` keeps a bounded quantile summary per group (its
    size depends on ``accuracy``, not on the group's size); an accuracy of
    20000 bounds the rank error well inside 1% of the group.
    """
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return (
        accepted(parsed, "status", "bytes")
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def anomaly_days(daily: DataFrame, min_days: int = 7, factor: float = 10.0) -> DataFrame:
    """(ip, day) rows whose traffic exceeds ``factor`` times the IP's median daily traffic.

    Only IPs with totals on at least ``min_days`` days are judged.  A group
    here is one IP's days, bounded by the calendar span rather than by the
    number of log lines, so the exact median is cheap even for a crawler.
    """
    stats = (
        daily.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("_days"), F.median("total_bytes").alias("median_bytes"))
        .where(F.col("_days") >= min_days)
    )
    return (
        daily.join(stats, "ip")
        .where(F.col("total_bytes") > F.col("median_bytes") * factor)
        .select("ip", "day", "total_bytes", "median_bytes")
    )

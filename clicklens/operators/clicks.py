"""Click messages to click lines, typed clicks, rejects and referring hosts.

A click message holds one or more click lines joined by commas.  A click line
has five tab-separated fields: client IP, ``yyyy-MM-dd HH:mm:ss`` time, the
quoted request ``"METHOD path PROTOCOL"``, referrer and HTTP status.  The
category is the second ``/`` piece of a path that starts with ``www``; other
paths give category 0, which the counters drop.

Lines are parsed once, with the whole parse behind a generator barrier
(``inline``): Catalyst cannot push a filter through a generator, so the
validation filters above it never copy the nested split expressions back into
the scan.  Redelivered messages (same partition and offset) are removed late,
on the narrow parsed columns each report needs, so the de-duplication shuffle
carries compact tuples instead of raw message text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions import click_event_time, java_split, strict_int, utc_instant

LINE_KEY = ["msg_partition", "msg_offset", "line_no"]

CLICK_COLUMNS = ["msg_partition", "msg_offset", "line_no", "ip", "event_time", "day", "category_id", "status", "referrer"]

REJECT_REASONS = ["fields", "request", "category", "time", "status"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per topic position; redelivered copies are identical rows."""
    return messages.dropDuplicates(["msg_partition", "msg_offset"])


def split_messages(messages: DataFrame, split_commas: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per click line: ``msg_partition, msg_offset, line_no, line``.

    With ``split_commas`` a message is cut at every comma (a comma inside a
    referrer therefore cuts a line in two); without it each non-null message
    is exactly one line.  Null messages give no lines.  No de-duplication is
    done here; see :func:`dedupe_lines`.
    """
    pieces = java_split(F.col("value"), ",") if split_commas else F.when(F.col("value").isNotNull(), F.array(F.col("value")))
    return messages.select(
        "msg_partition", "msg_offset", *extra, F.posexplode(pieces).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("int"))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Keep one copy of each (msg_partition, msg_offset, line_no).

    Redelivered copies are identical, so every column derived from a message
    is equal across copies and a plain ``distinct`` is a de-duplication by
    line key.  ``distinct`` runs as a hash aggregate with no buffers, with a
    map-side pass that already drops copies within a task.
    """
    return lines.distinct()


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Validate and type every click line; ``reason`` is null for accepted lines.

    Checks run in order and the first failure is the reason: ``fields`` (under
    five tab pieces), ``request`` (no path in the third piece), ``category``
    (a ``www`` path whose second ``/`` piece is not an INT), ``time`` (not a
    real ``yyyy-MM-dd HH:mm:ss``), ``status`` (not an INT).  ``day`` and
    ``hour`` are read from the time text, ``event_time`` is that text as UTC.
    Columns other than the parsed ones pass through unchanged.
    """
    passthrough = [c for c in lines.columns]
    step1 = lines.select(*passthrough, java_split(F.col("line"), "\t").alias("_f"))
    step2 = step1.select(
        *passthrough,
        F.size("_f").alias("_n"),
        F.get("_f", 0).alias("_ip"),
        F.get("_f", 1).alias("_time"),
        java_split(F.get("_f", 2), " ").alias("_req"),
        F.get("_f", 3).alias("_referrer"),
        strict_int(F.get("_f", 4)).alias("_status"),
    )
    step3 = step2.select(
        *passthrough, "_n", "_ip", "_time", "_referrer", "_status",
        F.size("_req").alias("_req_n"),
        F.get("_req", 1).alias("_path"),
    ).select(
        *passthrough, "_n", "_ip", "_time", "_referrer", "_status", "_req_n",
        F.coalesce(F.col("_path").startswith("www"), F.lit(False)).alias("_www"),
        strict_int(F.get(java_split(F.col("_path"), "/"), 1)).alias("_cat"),
        click_event_time(F.col("_time")).alias("_event_time"),
    )
    reason = (
        F.when(F.col("_n") < 5, F.lit("fields"))
        .when(F.col("_req_n") < 2, F.lit("request"))
        .when(F.col("_www") & F.col("_cat").isNull(), F.lit("category"))
        .when(F.col("_event_time").isNull(), F.lit("time"))
        .when(F.col("_status").isNull(), F.lit("status"))
    )
    parsed = F.struct(
        *[F.col(c) for c in passthrough],
        F.col("_ip").alias("ip"),
        F.col("_event_time").alias("event_time"),
        F.concat(F.substring("_time", 1, 4), F.substring("_time", 6, 2), F.substring("_time", 9, 2)).alias("day"),
        F.when(F.col("_event_time").isNotNull(), F.substring("_time", 12, 2).try_cast("int")).alias("hour"),
        F.when(F.col("_www"), F.col("_cat")).otherwise(F.lit(0)).alias("category_id"),
        F.col("_status").alias("status"),
        F.col("_referrer").alias("referrer"),
        reason.alias("reason"),
    )
    # Generator barrier: filters above cannot be pushed into the parse.
    return step3.select(F.inline(F.array(parsed)))


def referrer_host(referrer: Column) -> Column:
    """Referring host: after ``//`` becomes ``/``, the second ``/`` piece when there are more than two.

    Returns null when there is no host (``-``, ``https://a.example/``) or the
    piece is empty.  Case, ports, dots and spaces are kept as written.
    """
    pieces = java_split(F.replace(referrer, F.lit("//"), F.lit("/")), "/")
    host = F.when(F.size(pieces) > 2, F.get(pieces, 1))
    return F.when(host != "", host)


def parsed_clicks(messages: DataFrame, split_commas: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every click line of every message copy, parsed; duplicates are still present."""
    return parse_click_lines(split_messages(messages, split_commas, extra))


def click_table(parsed: DataFrame) -> DataFrame:
    """Accepted lines as the typed click table (category 0 included)."""
    return dedupe_lines(parsed.where(F.col("reason").isNull()).select(*CLICK_COLUMNS))


def click_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their exact text and the first failing check."""
    return dedupe_lines(parsed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason"))


def kept_clicks(parsed: DataFrame, *columns: str) -> DataFrame:
    """Accepted lines with a non-zero category, narrowed to ``columns`` and de-duplicated."""
    cols = list(dict.fromkeys([*LINE_KEY, *columns]))
    return dedupe_lines(parsed.where(F.col("reason").isNull() & (F.col("category_id") != 0)).select(*cols))


def referred_clicks(parsed: DataFrame, *columns: str) -> DataFrame:
    """Kept clicks that name a referring host, with a ``host`` column."""
    cols = [c for c in columns if c != "host"]
    with_host = parsed.where(F.col("reason").isNull() & (F.col("category_id") != 0)).withColumn("host", referrer_host(F.col("referrer")))
    return dedupe_lines(with_host.where(F.col("host").isNotNull()).select(*dict.fromkeys([*LINE_KEY, *cols, "host"])))


def line_outcomes(parsed: DataFrame) -> DataFrame:
    """Count every line as ``kept``, ``dropped`` (category 0) or ``rejected``."""
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("category_id") == 0, F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    return (
        dedupe_lines(parsed.select(*LINE_KEY, outcome.alias("outcome")))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def topic_completeness(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, copies, positions up to the last that nothing holds, and broker times in UTC."""
    positions = messages.groupBy("msg_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("msg_time").alias("first"), F.max("msg_time").alias("last")
    )
    found = positions.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"), (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.max("msg_offset").alias("last_offset"), F.min("first").alias("first"), F.max("last").alias("last"),
    )
    return found.select("msg_partition", "messages", "copies", "last_offset", (F.col("last_offset") + 1 - F.col("messages")).alias("missing"),
                        utc_instant(F.col("first")).alias("first_time"), utc_instant(F.col("last")).alias("last_time"))

"""Comma-separated token lines to token rows and counts.

A line splits at every comma: an empty line gives one empty token, a line of
only commas gives none, otherwise trailing empty pieces are dropped while
leading and inner empty pieces are tokens.  Tokens are never trimmed,
case-folded or normalised.  Landed lines repeating (file_name, line_no) are
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import java_split


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); copies are identical rows."""
    return lines.select("file_name", "line_no", "value").distinct()


def tokenize(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence, column ``token`` plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(java_split(F.col("value"), ",")).alias("token"))


def token_counts(tokens: DataFrame, *by: str) -> DataFrame:
    """Occurrences per token (and per ``by`` columns) as ``token_count``."""
    return tokens.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("token_count"))


def token_index(tokens: DataFrame) -> DataFrame:
    """The numbers of the lines that hold each token, per file, from tokens with ``file_name`` and ``line_no``."""
    lines = F.sort_array(F.collect_set("line_no")).alias("line_nos")
    return tokens.groupBy("token", "file_name").agg(lines)


def frequency_order(counts: DataFrame) -> DataFrame:
    """Highest count first, ties by token in code point (UTF-8 byte) order."""
    return counts.orderBy(F.col("token_count").desc(), F.col("token").asc())


def top_tokens(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent tokens with a 1-based ``rank`` (distributed top-k)."""
    order = [F.col("token_count").desc(), F.col("token").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "token", "token_count"
    )


def frequency_lines(counts: DataFrame) -> DataFrame:
    """``(token,count)`` text lines in frequency order, ready for a text sink."""
    return frequency_order(counts).select(F.format_string("(%s,%d)", "token", "token_count").alias("value"))


def token_relevance(counts: DataFrame) -> DataFrame:
    """Score each file's tokens (``file_name, token, token_count``) by how much they set it apart from other files.

    The score is the count times the logarithm of all files with tokens over those
    that hold the token (``file_count``); a token found in all files scores 0.
    """
    files = counts.select("file_name").distinct().agg(F.count(F.lit(1))).scalar()
    holding = counts.groupBy("token").agg(F.count(F.lit(1)).alias("file_count"))
    score = F.col("token_count") * F.log(files / F.col("file_count"))
    return counts.join(holding, "token").select("file_name", "token", "token_count", "file_count", score.alias("score"))

"""Judge URLs by a short table of rules and a long list of blocked addresses.

Only DataFrame functions run here.  A blocked Bloom filter of the listed URLs
keeps most pages out of the exact join with the list.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 13  # blocks of eight 64-bit words: half a megabyte, however long the list is
WORDS = 8


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """From the first `://` to the next `/`, `?` or `#`, with A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host to the next `?` or `#`; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One spelling for addresses that name the same page: no scheme, `www.`, query or closing slash."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.rtrim(path, F.lit("/")))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict), or null."""
    fits = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
            F.struct(
                F.lit(len(rule.host + rule.path)).alias("size"),
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _masks(url: Column) -> list[Column]:
    """One bit in each of the eight words of a block."""
    bits = F.xxhash64(url, F.lit(1))
    place = [F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in place]


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS)).cast("int")


def bloom_filter(listed: DataFrame) -> DataFrame:
    """The blocked Bloom filter of the column `url`: (block, w0 to w7), at most BLOCKS rows."""
    words = [F.bit_or(mask).alias(f"w{k}") for k, mask in enumerate(_masks(F.col("url")))]
    return listed.where("url is not null").groupBy(_block(F.col("url")).alias("block")).agg(*words)


def url_verdicts(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """Allow or block each page (page_id, url).

    The longest rule that fits decides.  Without one, a page is blocked if its
    canonical address is in `listed` (column `url`, as canonical() makes it; a
    null there lists nothing).  Returns page_id, host, path, rule and verdict,
    one row per page; null and broken URLs have empty hosts and paths, fit no
    rule and are not looked up.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    open_url = F.when(F.col("fit").isNull() & (F.col("host") != ""), canonical(F.col("host"), F.col("path")))
    keyed = ruled.withColumn("url", open_url).withColumn("block", _block(F.col("url")))
    passes = [F.col(f"w{k}").bitwiseAND(mask) == mask for k, mask in enumerate(_masks(F.col("url")))]
    possible = F.col("url").isNotNull() & F.coalesce(reduce(and_, passes), F.lit(False))
    tested = keyed.join(F.broadcast(bloom_filter(listed)), "block", "left").withColumn("possible", possible)
    hits = tested.where("possible").join(
        listed.select("url").distinct().withColumn("found", F.lit(True)), "url", "left"
    )
    columns = ["page_id", "host", "path", F.col("fit.rule").alias("rule")]
    decided = tested.where("not possible").select(*columns, F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"))
    looked_up = hits.select(*columns, F.when(F.col("found"), "block").otherwise("allow").alias("verdict"))
    return decided.union(looked_up)

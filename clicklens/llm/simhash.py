"""Near duplicates by SimHash fingerprints and an index of their bytes.

Two 64-bit fingerprints that differ in at most four bits agree in at least four
of their eight bytes.  Lists of fingerprints under one single byte would hold
1/256 of all of them, so the index keeps lists under three positional bytes
each, for twenty choices of positions of which any four equal bytes contain
one.  Within a list the equal bytes of each pair are counted, pairs with too
few are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import components
from clicklens.llm.joins import join_split

SEED = 42
MOST_BITS = 4
LIST_ROWS = 1024


def byte_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions such that any four positions contain one of them.

    Positions fall into three groups.  Of any four, three are in one group, or
    two are in one group and another is in the next.
    """
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [t for g in groups for t in combinations(g, 3)]
    across = [(*two, one) for k, g in enumerate(groups) for two in combinations(g, 2) for one in groups[(k + 1) % 3]]
    return inside + across


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(word) + 1 for word in found))
    starts = [0, *ends]
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashed = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 65536):
        ones += np.unpackbits(hashed[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def close_links(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link every fingerprint of a list that is close to others, directly or through them, to one of these."""
    least_equal = 8 - most_bits
    group = np.arange(len(prints))
    waiting = np.ones(len(prints), bool)
    for first in range(len(prints)):
        if not waiting[first]:
            continue
        waiting[first] = False
        frontier = [first]
        while frontier:
            left = np.flatnonzero(waiting)
            differ = prints[left] ^ prints[frontier.pop()]
            equal_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            left, differ = left[equal_bytes >= least_equal], differ[equal_bytes >= least_equal]
            near = left[np.bitwise_count(differ.view(np.uint64)) <= most_bits]
            waiting[near] = False
            group[near] = first
            frontier += near.tolist()
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints within `most_bits` bits, given distinct `fingerprint` values.

    Not every close pair gets a row of its own, but each is joined by a path of
    rows.  Lists longer than LIST_ROWS are cut into blocks and each two blocks
    meet in a row of their own, so that no task holds a list whose length grows
    with the data.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    byte = [F.shiftrightunsigned("fingerprint", 8 * k).bitwiseAND(F.lit(255)) for k in range(8)]
    keys = [
        F.lit(n).cast("long") * (1 << 24) + byte[i] * (1 << 16) + byte[j] * (1 << 8) + byte[k]
        for n, (i, j, k) in enumerate(byte_triples())
    ]
    postings = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    blocks = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = blocks.select("key", F.ceil(F.col("n") / LIST_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    met = join_split(postings, blocks, "key").select(
        "key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    lists = met.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list("fingerprint").alias("prints")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [close_links(row.values.to_numpy(), most_bits) for row in batch.column("prints") if len(row) > 1]
            a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return lists.select("prints").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes doc_id and text; returns doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id of the group, one row per document.
    Texts without words have fingerprint zero and are linked like others.
    Repeated rows stay repeated; a group without any doc_id has a null
    component_id.
    """
    found = fingerprints(documents, shingle_words).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(fingerprint_links(distinct.select("fingerprint"), most_bits))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(named, "root").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

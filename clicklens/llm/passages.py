"""Passages that stand at several places, found with sparse sorted suffixes.

Every run of LEAST_WORDS words picks one anchor inside it: where the run of GRAM
words with the lowest hash starts.  Equal runs pick the same anchor, so only
suffixes that start at anchors are kept, and of these only the ones whose first
GRAM words stand at several places.  They are sorted twice, by the words that
follow and by the words before, and neighbours in each order are compared.  A
run of LEAST_WORDS words is repeated if two suffixes agree on enough words on both
sides, and repeated runs next to each other extend a passage left and right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.joins import join_split
from clicklens.llm.words import Words, hashes, mixed, runs, slices, words

SPANS, SPANS_OF = "__passages", "__passages_of"  # columns that are added for a while
LEAST_WORDS = 50
GRAM = 24
AROUND = LEAST_WORDS - GRAM  # words of a run that are not in its anchor's run of GRAM words
ROW_SPAN = 1 << 40  # more words than any text has
SORTED_TOGETHER = 50_000  # suffixes that one task sorts at a time, about
SPAN_SCHEMA = "doc_id long, start long, end long, earlier boolean"


class Anchors(NamedTuple):
    """Anchor k stands at word place[k] of text[k] and serves n[k] runs, the first of which starts before[k] words ahead of it."""

    text: np.ndarray
    place: np.ndarray
    key: np.ndarray
    before: np.ndarray
    n: np.ndarray


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))


def _gram_hashes(one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the two and of the GRAM words that start at each word."""
    two = mixed(one, _ahead(one, 1))
    four = mixed(two, _ahead(two, 2))
    eight = mixed(four, _ahead(four, 4))
    return two, mixed(mixed(eight, _ahead(eight, 8)), _ahead(eight, 16))


def anchors(w: Words, gram: np.ndarray) -> Anchors:
    """The anchors of all runs of LEAST_WORDS words within one text; of equal hashes in a run the first counts."""
    lowest, place, done = gram, np.arange(len(gram)), 1
    while done < AROUND + 1:
        step = min(done, AROUND + 1 - done)
        other = _ahead(lowest, step)
        less = other < lowest
        lowest, place = np.where(less, other, lowest), np.where(less, _ahead(place, step), place)
        done += step
    text = w.texts
    at = np.flatnonzero(w.first[text + 1] - np.arange(len(text)) >= LEAST_WORDS)
    place = place[at]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    n = np.diff(np.append(first, len(at)))
    return Anchors(text[at[first]], place[first], gram[place[first]], place[first] - at[first], n)


def _anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        w = words(batch.column("text"))
        found = anchors(w, _gram_hashes(hashes(w.data, w.starts, w.ends))[1])
        columns = [pa.array(found.key.view(np.int64)), batch.column("doc_id").take(pa.array(found.text))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id"])


def _wanted_anchors(batch: pa.RecordBatch, name: str) -> tuple[Words, np.ndarray, Anchors]:
    """Words, their hashes, and the anchors whose keys are in the list `name` of their text."""
    w = words(batch.column("text"))
    one = hashes(w.data, w.starts, w.ends)
    found = anchors(w, _gram_hashes(one)[1])
    keys = batch.column(name)
    owner = np.repeat(np.arange(len(batch)), keys.value_lengths().to_numpy())
    wanted = mixed(keys.flatten().to_numpy().view(np.uint64), owner.astype(np.uint64))
    some = np.isin(mixed(found.key, found.text.astype(np.uint64)), wanted)
    return w, one, Anchors(*(x[some] for x in found))


def _sides(before: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Which of the AROUND words before (nearest first) and after an anchor's GRAM words belong to its runs."""
    step = np.arange(AROUND)
    return np.hstack([step < before[:, None], step < (AROUND - before + n - 1)[:, None]])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted suffixes, with 32 bits for each word around the first GRAM."""
    for batch in slices(batches):
        w, one, found = _wanted_anchors(batch, "keys")
        step = np.arange(AROUND)
        inside = _sides(found.before, found.n)
        near = np.hstack([found.place[:, None] - 1 - step, found.place[:, None] + GRAM + step])[inside]
        ends = np.append(0, np.cumsum(inside.sum(1) * 4))
        around = (one[near] >> np.uint64(32)).astype(np.uint32)
        columns = [
            pa.array(found.key.view(np.int64)),
            batch.column("doc_id").take(pa.array(found.text)),
            pa.array(found.place - w.first[found.text]),
            pa.array(found.before),
            pa.array(found.n),
            pa.Array.from_buffers(pa.binary(), len(found.n), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(around)]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "place", "before", "n", "around"])


def _intervals(key: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and the words of one side; return the order and how many words each row shares with the one before it."""
    rows = np.ascontiguousarray(np.hstack([key.view(np.uint32).reshape(-1, 2), side]))
    order = np.argsort(rows.view(f"S{rows.shape[1] * 4}").ravel())
    rows = rows[order]
    shared = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(1) - 2
    return order, np.append(-1, shared)


def _repeated(suffixes: pa.Table) -> pa.Table:
    """The repeated runs of some suffixes, given all that start with the same words; neighbouring runs are joined."""
    suffixes = suffixes.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    key, doc, place, before, n = (suffixes.column(x).to_numpy() for x in ("key", "doc_id", "place", "before", "n"))
    words_around = np.zeros((len(key), 2 * AROUND), np.uint32)
    words_around[_sides(before, n)] = np.frombuffer(b"".join(suffixes.column("around").to_pylist()), np.uint32)
    orders = [_intervals(key, words_around[:, :AROUND]), _intervals(key, words_around[:, AROUND:])]
    found = {True: [], False: []}
    for ahead in range(AROUND + 1):  # runs that start this many words before their anchor
        some = np.flatnonzero((before - n < ahead) & (ahead <= before))
        alike = np.zeros(len(some), np.int64)
        for (order, shared), depth in zip(orders, (ahead, AROUND - ahead)):
            group = np.empty(len(key), np.int64)
            group[order] = np.cumsum(shared < depth)
            alike = alike * (len(key) + 1) + group[some]
        by_group = np.argsort(alike, kind="stable")
        some, alike = some[by_group], alike[by_group]
        edges = np.flatnonzero(np.diff(alike, prepend=-1, append=-1))
        sizes = np.diff(edges)
        for earlier, other in ((True, some[edges[:-1]]), (False, some[edges[1:] - 1])):
            other = np.repeat(other, sizes)
            apart = some[(doc[other] != doc[some]) | (np.abs(place[other] - place[some]) >= LEAST_WORDS)]
            found[earlier].append((doc[apart], place[apart] - ahead))
    tables = []
    for earlier, parts in found.items():
        owner, start = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        new = np.ones(len(start) + 1, bool)
        new[1:-1] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + 1)
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        columns = [owner[first], start[first], start[last] + LEAST_WORDS, np.full(len(first), earlier)]
        tables.append(pa.table(dict(zip(("doc_id", "start", "end", "earlier"), columns))))
    return pa.concat_tables(tables)


def _single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each run whose anchor has one of the `common` keys."""
    for batch in slices(batches):
        w, one, found = _wanted_anchors(batch, "common")
        two, gram = _gram_hashes(one)
        whole = mixed(mixed(gram, _ahead(gram, GRAM)), _ahead(two, 2 * GRAM))
        at = np.repeat(found.place - found.before, found.n) + runs(found.n)
        text = np.repeat(found.text, found.n)
        columns = [pa.array(whole[at].view(np.int64)), batch.column("doc_id").take(pa.array(text)), pa.array(at - w.first[text])]
        yield pa.RecordBatch.from_arrays(columns, ["run", "doc_id", "start"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join spans that touch or overlap, given each document's spans in order."""
    for batch in batches:
        for name in ("earlier", "later"):
            spans = batch.column(name)
            row = np.repeat(np.arange(len(batch)), spans.value_lengths().to_numpy())
            start, end = (spans.flatten().field(x).to_numpy() + row * ROW_SPAN for x in ("start", "end"))
            reached = np.maximum.accumulate(end)
            new = np.ones(len(start) + 1, bool)
            new[1:-1] = start[1:] > reached[:-1]
            first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            if len(start):
                columns = [batch.column("doc_id").take(pa.array(row[first])), pa.array(start[first] % ROW_SPAN), pa.array(reached[last] % ROW_SPAN)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(first), name == "earlier"))], ["doc_id", "start", "end", "earlier"])


def _common_runs(texts: DataFrame) -> DataFrame:
    """The repeated runs whose anchors have one of the `common` keys of their text, each by itself."""
    single = texts.mapInArrow(_single_runs, "run long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    ends = single.groupBy("run").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    apart = "{0}.doc_id <> doc_id or abs({0}.start - start) >= " + str(LEAST_WORDS)
    sides = F.array(F.when(F.expr(apart.format("low")), True), F.when(F.expr(apart.format("high")), False))
    matched = join_split(single, ends, "run").select("doc_id", "start", (F.col("start") + LEAST_WORDS).alias("end"), F.explode(sides).alias("earlier"))
    return matched.where("earlier is not null")


def shared_passages(documents: DataFrame, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """Find the passages of LEAST_WORDS words or more that also stand at another place.

    Takes doc_id and text; returns doc_id, start and end (word positions, the
    end not included) and `earlier`, one row per passage.  If `earlier` is true,
    each run of LEAST_WORDS words in the passage also stands in a document with a
    smaller doc_id or further ahead in the same one; otherwise in one with a
    greater doc_id or further on.  Two places in one document count if they don't
    overlap.  Passages of one kind don't overlap.  Documents without text or
    doc_id have no rows, and rows with one doc_id count as one document.

    Suffixes with equal first words are sorted in one task.  Where there are more than
    `sorted_together` of them, their runs are grouped by a hash of all words instead,
    which has the same result and spreads over all tasks.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    starts = texts.mapInArrow(_anchor_keys, "key long, doc_id long")
    repeated = starts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    lists = [F.collect_set(F.when(F.col("n") <= sorted_together, F.col("key"))).alias("keys")]
    lists.append(F.collect_set(F.when(F.col("n") > sorted_together, F.col("key"))).alias("common"))
    wanted = join_split(starts, repeated, "key").groupBy("doc_id").agg(*lists).checkpoint()
    sorted_keys, common_keys = wanted.agg(F.sum(F.size("keys")), F.sum(F.size("common"))).first()
    some = texts.join(wanted, "doc_id")  # both uses below read the same shuffled texts
    suffixes = some.mapInArrow(_suffixes, "key long, doc_id long, place long, before long, n long, around binary")
    groups = (sorted_keys or 0) // sorted_together + 1
    spans = suffixes.groupBy(F.pmod("key", F.lit(groups))).applyInArrow(_repeated, SPAN_SCHEMA)
    if common_keys:
        spans = spans.union(_common_runs(some))
    kinds = {"earlier": F.col("earlier"), "later": ~F.col("earlier")}
    lists = [F.sort_array(F.collect_list(F.when(kind, F.struct("start", "end")))).alias(name) for name, kind in kinds.items()]
    return spans.groupBy("doc_id").agg(*lists).mapInArrow(_joined, SPAN_SCHEMA)


def without_repeats(documents: DataFrame) -> DataFrame:
    """Cut passages out of `text` that a document with a smaller doc_id has too, or the same one further ahead.

    The first place keeps each passage.  A document is dropped if it loses
    all its words; one that had none, or has no doc_id, stays as it is.  All
    columns stay.
    """
    spans = shared_passages(documents).where("earlier").groupBy("doc_id")
    spans = spans.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(SPANS))
    names = documents.columns
    joined = documents.join(spans.withColumnRenamed("doc_id", SPANS_OF), F.col("doc_id") == F.col(SPANS_OF), "left").select(*names, SPANS)
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"))
            texts, stays = batch.column("text").to_pylist(), np.ones(len(batch), bool)
            for row, spans in enumerate(batch.column(SPANS).to_pylist()):
                if not spans:
                    continue
                whole, first, base = w.data[w.offsets[row] : w.offsets[row + 1]].tobytes(), w.first[row], w.offsets[row]
                rest, done = [], 0
                for span in spans:
                    rest.append(whole[done : w.starts[first + span["start"]] - base])
                    done = w.ends[first + span["end"] - 1] - base
                texts[row] = b"".join([*rest, whole[done:]]).decode()
                stays[row] = bool(texts[row].split())
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 : -1]]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(stays))

    return joined.mapInArrow(cut, documents.schema)

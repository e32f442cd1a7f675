"""Toxic passages as segments of high-scoring words.

Every word scores the log-odds of being seen in toxic documents, smoothed by
Dirichlet priors that follow the word's first letters.  One pass over a text
finds all its maximal segments of positive total score.  The best segment is
judged by the distribution that such maxima have in clean documents, which is an
extreme-value distribution growing with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.words import Words, hashes, mixed, slices, words

TRAINING_DOCUMENTS = 20_000  # labelled documents that the word scores are learnt from, on average at most
BEGINNINGS = (4, 5, 6)  # bytes
LEAST_DOCUMENTS = 3
LEAST_DEVIATION = 5.0  # standard deviations between a word's toxic share and the usual one
PRIOR_WEIGHT = 4.0
DRIFT = 0.5  # taken from every word's log-odds, so that neutral text scores below zero
SURPRISE = 1e-3  # share of clean texts with as good a segment, at which the score is one half
SEGMENT = "array<struct<start:long,end:long,score:double>>"


class ToxicModel(NamedTuple):
    """Scores by hash of a word or beginning, and the clean maxima's location and scale."""

    keys: np.ndarray
    scores: np.ndarray
    location: float
    scale: float


def features(w: Words) -> list[np.ndarray]:
    """Hashes of each word's beginnings, the shortest first, and of the whole word, all in lower case."""
    lower = w.data + 32 * ((w.data >= 65) & (w.data <= 90)).astype(np.uint8)
    cuts = [np.minimum(w.ends, w.starts + n) for n in BEGINNINGS]
    return [hashes(lower, w.starts, end) ^ np.uint64(k) for k, end in enumerate([*cuts, w.ends])]


def word_scores(model: ToxicModel, w: Words) -> np.ndarray:
    """The score of each word: that of the longest beginning the model knows, less the drift."""
    score = np.zeros(len(w.starts))
    if len(model.keys):
        for keys in features(w):
            at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
            score = np.where(model.keys[at] == keys, model.scores[at], score)
    return score - DRIFT


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), in linear time.

    Each is a run whose score no longer or shorter run around it reaches; they
    don't overlap.  With each segment goes the place of the nearest earlier one
    with a lower total before it, so that no search passes those between again.
    """
    total = np.append(0.0, np.cumsum(scores))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, totals before and after, place
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = at, at + 1, float(total[at]), float(total[at + 1])
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            start, _, before, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((start, end, before, after, k))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def chance(model: ToxicModel, best: float, n_words: int) -> float:
    """Share of clean texts of this length that hold a segment of at least this score."""
    expected = (best - model.location) / model.scale - np.log(max(n_words, 1))
    return float(-np.expm1(-np.exp(-np.clip(expected, -30, 700))))


def score_texts(documents: DataFrame, model: ToxicModel) -> DataFrame:
    """(doc_id, score, passages) for each whole text of `documents` (doc_id, text).

    The score lies between 0 and 1.  `passages` holds the segments that are
    significant on their own, as word positions.  Texts without words score as
    those without any suspicious word.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"))
            scores = word_scores(model, w)
            result, passages = [], []
            for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
                found = segments(scores[a:b])
                least = chance(model, max((s for _, _, s in found), default=0.0), b - a)
                result.append(SURPRISE / (SURPRISE + least))
                passages.append(
                    [{"start": i, "end": j, "score": s} for i, j, s in found if chance(model, s, b - a) <= SURPRISE]
                )
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(result, pa.float64()), pa.array(passages, kind)], ["doc_id", "score", "passages"]
            )

    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id long, score double, passages {SEGMENT}")


def train(labelled: DataFrame) -> ToxicModel:
    """Learn from `labelled` (doc_id, text, toxic 0/1).

    About TRAINING_DOCUMENTS rows are used, picked by a hash of their doc_id, or
    all if there are fewer; rows with a null label are left out.  In how many
    documents of each class a word or beginning occurs is counted on the
    cluster; those whose toxic share stands out make the model.
    """
    usable = labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic")
    share_used = min(1.0, TRAINING_DOCUMENTS / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share_used * 1_000_000).checkpoint()

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            keys = features(w)
            parents = [np.zeros(len(w.starts), np.uint64), *keys[:-1]]
            for level, (key, parent) in enumerate(zip(keys, parents)):
                once = np.unique(mixed(key, w.texts.astype(np.uint64)), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(once), level), pa.int32()),
                        pa.array(key[once].view(np.int64)),
                        pa.array(parent[once].view(np.int64)),
                        pa.array(toxic[w.texts[once]]),
                    ],
                    ["level", "key", "parent", "toxic"],
                )

    rows = sample.mapInArrow(occurrences, "level int, key long, parent long, toxic long")
    counts = rows.groupBy("level", "key", "parent").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    classes = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    base = (classes[0] + 1) / (classes[1] + 2)
    telling = F.abs(F.col("toxic") - F.col("n") * F.lit(base)) / F.sqrt(F.col("n") * F.lit(base * (1 - base)))
    standing_out = (F.col("n") >= LEAST_DOCUMENTS) & (telling >= LEAST_DEVIATION)
    kept = counts.where(standing_out).collect()
    share: dict[int, float] = {}
    for row in sorted(kept, key=lambda r: r["level"]):
        prior = share.get(row["parent"], base)
        share[row["key"]] = (row["toxic"] + PRIOR_WEIGHT * prior) / (row["n"] + PRIOR_WEIGHT)
    keys = np.array(list(share), np.int64).view(np.uint64)
    odds = np.array(list(share.values()), np.float64)
    scores = np.log(odds / (1 - odds)) - np.log(base / (1 - base))
    order = np.argsort(keys)
    unfitted = ToxicModel(keys[order], scores[order], 0.0, 1.0)
    return calibrate(unfitted, sample.where("toxic = 0"))


def calibrate(model: ToxicModel, clean: DataFrame) -> ToxicModel:
    """Fit the extreme-value distribution to the best segments of clean texts, by their mean and spread."""

    def maxima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"))
            scores = word_scores(model, w)
            best = [max((s for *_, s in segments(scores[a:b])), default=0.0) for a, b in zip(w.first[:-1], w.first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.float64()), pa.array(np.diff(w.first))], ["best", "n_words"])

    found = clean.select("text").mapInArrow(maxima, "best double, n_words long")
    spread, mean, length = found.agg(
        F.stddev("best"), F.avg("best"), F.avg(F.log(F.greatest("n_words", F.lit(1))))
    ).first()
    scale = max((spread or 0.0) * 6**0.5 / np.pi, 0.25)
    return model._replace(scale=scale, location=(mean or 0.0) - scale * (np.euler_gamma + (length or 0.0)))


def held_out(doc_id: Column) -> Column:
    """Rows that no label is learnt from: a third, by a checksum of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))

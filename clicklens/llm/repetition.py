"""Quality rules from the repeated passages of each document.

A suffix array over the words of a text puts equal passages side by side.  The
longest common prefix of neighbours gives the longest passage starting at each
word that occurs again in the same text.  A document is rejected when such
passages cover too much of it or one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicklens.llm.words import WHITE, hashes, slices, words

SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[list(b"#*$%&|<>")] = 1
WHITE_SPACE = " \t\n\v\f\r"

REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, covered_words long, longest_repeat long, kept boolean"
)


def longest_repeats(symbols: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each position, how many symbols from there on occur again elsewhere in the same text.

    `symbols` holds the word hashes of all texts end to end, `text_of` the text
    of each.  The suffix array is built by prefix doubling: ranks by the first
    2^k symbols give ranks by the first 2^(k+1), and only tied suffixes are
    sorted again.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    left = np.searchsorted(text_of, text_of, "right") - np.arange(n)  # symbols to the end of the text
    order = np.lexsort((symbols, text_of))
    new = np.ones(n, bool)
    new[1:] = (symbols[order][1:] != symbols[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels = [rank]
    tied = np.sort(order[~(new & np.append(new[1:], True))])
    width = 1
    while len(tied):
        rank = levels[-1]
        follows = np.where(left[tied] > width, rank[np.minimum(tied + width, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + follows
        by = np.argsort(key, kind="stable")
        old, key, tied = rank[tied[by]], key[by], tied[by]
        place = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        new = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - group
        levels.append(rank)
        tied = tied[~(new & np.append(new[1:], True))]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    pair = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[pair], suffixes[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        room = common + (1 << k) <= np.minimum(left[a], left[b])
        at = np.where(room, common, 0)
        common += np.where(room & (levels[k][a + at] == levels[k][b + at]), 1 << k, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeated passage of at least `least` symbols."""
    at = np.arange(len(longest))
    return np.maximum.accumulate(np.where(longest >= least, at + longest, 0)) > at


def per_text(values: np.ndarray, bounds: np.ndarray, fold: np.ufunc = np.add) -> np.ndarray:
    """Fold `values` between neighbouring `bounds`; 0 where there are none."""
    out, some = np.zeros(len(bounds) - 1, np.int64), np.diff(bounds) > 0
    if some.any():
        out[some] = fold.reduceat(values, bounds[:-1][some], dtype=np.int64)
    return out


def repeated_lines(text: str | None) -> int:
    """How many lines that hold a word are equal to an earlier one."""
    lines = [line for line in (text or "").split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def report(batch: pa.RecordBatch, least_words: int, least_repeat: int, most_covered: float, most_repeated: int) -> pa.RecordBatch:
    """The rows of quality_report() for one batch with doc_id and text."""
    w = words(batch.column("text"))
    longest = longest_repeats(hashes(w.data, w.starts, w.ends), w.texts)
    n = np.diff(w.first)
    characters = ((w.data & 0xC0) != 0x80) & ~WHITE[w.data]  # first bytes of code points
    triples = per_text(covered(np.where(longest >= 3, 3, 0), 3), w.first)
    passages = per_text(covered(longest, least_repeat), w.first)
    most = per_text(longest, w.first, np.maximum)
    failed = (n < least_words) | (100 * triples > 50 * n)
    kept = ~failed & (passages <= most_covered * n) & (most <= most_repeated)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(n),
            pa.array(per_text(characters, w.offsets)),
            pa.array(per_text(SYMBOLS[w.data], w.offsets)),
            pa.array([repeated_lines(t) for t in batch.column("text").to_pylist()], pa.int64()),
            pa.array(triples),
            pa.array(failed),
            pa.array(passages),
            pa.array(most),
            pa.array(kept),
        ],
        names=[x.split()[0] for x in REPORT_SCHEMA.split(", ")],
    )


def quality_report(
    documents: DataFrame,
    least_words: int = 50,
    least_repeat: int = 10,
    most_covered: float = 0.4,
    most_repeated: int = 200,
) -> DataFrame:
    """Judge every document by its length and by what it repeats.

    Takes doc_id and text; returns REPORT_SCHEMA, one row per document.  The
    base rules reject texts under `least_words` words and texts in which over
    half of the words lie in repeated three-word windows.  Of the others, those
    are rejected in which repeated passages of `least_repeat` words or more
    cover over `most_covered` of the words, or one repeat has over
    `most_repeated` words.  Null and empty texts have no words and fail the
    base rules; further columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield report(batch, least_words, least_repeat, most_covered, most_repeated)

    return documents.select("doc_id", "text").mapInArrow(judge, REPORT_SCHEMA)


def good_documents(
    documents: DataFrame,
    least_words: int = 50,
    least_repeat: int = 10,
    most_covered: float = 0.4,
    most_repeated: int = 200,
) -> DataFrame:
    """The rows that quality_report() keeps, with all their columns; each row is judged by itself, whatever its doc_id."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(report(batch, least_words, least_repeat, most_covered, most_repeated).column("kept"))

    return documents.mapInArrow(judge, documents.schema)

"""The language of a text from what it says and where it comes from.

The text's letter triples give likelihoods.  They are combined by Bayes' rule
with the language that the page declares, the last part of its address, and what
the same host mostly publishes; hosts with few texts lean on their address
suffix, and suffixes on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.joins import join_split
from clicklens.llm.urls import host_of
from clicklens.llm.words import slices, text_bytes

TRAINING_DOCUMENTS = 5_000  # texts that the triples of each declared language are learnt from, on average at most
BINS = 1 << 14
ENOUGH_TRIPLES = 200  # longer texts weigh as much as one of this length
PRIOR_WEIGHT = 20.0
UNKNOWN = "und"
MOST_HONEST = 0.95  # share of right declarations that is believed at most
LEAST_SURE = 0.5
JUDGED_ROWS = 1_000  # rows whose scores for all languages are in memory at a time

#: Bytes of a text as letters: A-Z in lower case, other bytes under 128 that aren't letters as one blank.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


class LanguageModel(NamedTuple):
    """Logarithms of each language's triple frequencies, of shape (BINS, languages); the last language is UNKNOWN."""

    languages: list[str]
    logs: np.ndarray


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bins of all letter triples of the texts, and the text of each; triples that begin with two blanks are left out."""
    data, offsets = text_bytes(column)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = LETTERS[data]
    code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    good = ((code >> 8) != 0x2020) & ((code & 0xFFFF) != 0x2020)
    ends = np.concatenate([offsets[1:-1] - 1, offsets[1:-1] - 2])
    good[ends[(ends >= 0) & (ends < len(good))]] = False  # no triple crosses into the next text
    at = np.flatnonzero(good)
    return ((code[at] * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64), np.searchsorted(offsets, at, "right") - 1


def train(declared: DataFrame) -> LanguageModel:
    """Learn triples from texts with a declared language: columns text and declared.

    Every declared language is learnt, from about TRAINING_DOCUMENTS texts that
    a hash of the text picks, or from all if it has fewer.  The text with the
    lowest hash is always among them, so that no language is left without any.
    """
    usable = declared.where("declared is not null and text is not null")
    placed = usable.withColumn("place", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53))
    sizes = placed.groupBy("declared").agg(F.count("*").alias("n"), F.min("place").alias("least"))
    bounds = sizes.select("declared", F.greatest("least", TRAINING_DOCUMENTS / F.col("n")).alias("bound")).checkpoint()
    languages = sorted(row["declared"] for row in bounds.select("declared").collect())
    sample = placed.join(F.broadcast(bounds), "declared").where("place <= bound")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages) + 1) * BINS, np.int64)
        for batch in slices(batches):
            own = {name: k for k, name in enumerate(languages)}
            language = np.array([own.get(x, len(languages)) for x in batch.column("declared").to_pylist()], np.int64)
            bins, text = triples(batch.column("text"))
            counts += np.bincount(language[text] * BINS + bins, minlength=len(counts))
        some = np.flatnonzero(counts[: len(languages) * BINS])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bin", "n"])

    seen = sample.select("text", "declared").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    counts = np.full((len(languages) + 1) * BINS, 0.5)
    found = seen.toArrow()  # at most BINS rows for each language
    counts[found["bin"].to_numpy()] += found["n"].to_numpy()
    frequencies = counts.reshape(-1, BINS)
    return LanguageModel([*languages, UNKNOWN], np.log(frequencies / frequencies.sum(1, keepdims=True)).T.astype(np.float32))


def text_evidence(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns other than text, with `evidence` (the log-likelihood of each language) and `by_text` (the likeliest, or null).

    `by_text` is null, and all likelihoods are equal, if a text has no letters.
    """
    others = [name for name in texts.columns if name != "text"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bins, text = triples(batch.column("text"))
            bounds = np.searchsorted(text, np.arange(len(batch) + 1))
            n = np.diff(bounds)
            logs = np.zeros((len(batch), len(model.languages)))
            for k in range(len(model.languages)):
                sums = np.append(0.0, np.cumsum(model.logs[bins, k], dtype=np.float64))
                logs[:, k] = sums[bounds[1:]] - sums[bounds[:-1]]
            logs *= (np.minimum(n, ENOUGH_TRIPLES) / np.maximum(n, 1))[:, None]
            best = pa.array([model.languages[k] if some else None for k, some in zip(logs.argmax(1), n)], pa.string())
            evidence = pa.array(logs.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in others), evidence, best], [*others, "evidence", "by_text"])

    fields = ", ".join(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in others)
    return texts.select(*others, "text").mapInArrow(judge, f"{fields}, evidence array<double>, by_text string")


def languages_of(texts: DataFrame, key: str) -> DataFrame:
    """Name the language of each row: columns `key`, text, declared, host and suffix; the last three may be null.

    Returns `key`, language, confidence and kept, one row per row.  A text isn't
    kept if it has no letters, if its likeliest language is UNKNOWN, or if the
    confidence is under LEAST_SURE.
    """
    model = train(texts.select("text", "declared"))
    found = text_evidence(texts.select(key, "text", "declared", "host", "suffix"), model).checkpoint()
    number = {name: k for k, name in enumerate(model.languages)}

    def published(place: str) -> DataFrame:
        """How many texts of each language a host or suffix has, as a list of those that it has."""
        counted = found.where(F.col(place).isNotNull() & F.col("by_text").isNotNull()).groupBy(place, "by_text").agg(F.count("*").alias("n"))
        return counted.groupBy(place).agg(F.collect_list(F.struct("by_text", "n")).alias(f"{place}_texts"))

    agrees = F.count_if(F.col("declared") == F.col("by_text"))
    both = F.count_if(F.col("declared").isNotNull() & F.col("by_text").isNotNull())
    overall = found.agg(agrees.alias("agrees"), both.alias("both")).first()
    honest = min((overall["agrees"] + 1) / (overall["both"] + 2), MOST_HONEST)
    corpus = np.ones(len(number))
    for row in found.where("by_text is not null").groupBy("by_text").count().collect():  # a row for each language
        corpus[number[row["by_text"]]] += row["count"]
    corpus /= corpus.sum()

    def smoothed(texts_of: pa.Array, parent: np.ndarray) -> np.ndarray:
        """Shares of each language among the counts, drawn towards `parent` where there are few."""
        counts = np.zeros((len(texts_of), len(number)))
        listed = texts_of.flatten()
        row = np.repeat(np.arange(len(texts_of)), texts_of.value_lengths().fill_null(0).to_numpy())
        counts[row, [number[name] for name in listed.field("by_text").to_pylist()]] = listed.field("n").to_numpy()
        return (counts + PRIOR_WEIGHT * parent) / (counts.sum(1, keepdims=True) + PRIOR_WEIGHT)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), JUDGED_ROWS):
                batch = whole.slice(at, JUDGED_ROWS)
                scores = batch.column("evidence").flatten().to_numpy().reshape(len(batch), len(number))
                scores = scores + np.log(smoothed(batch.column("host_texts"), smoothed(batch.column("suffix_texts"), corpus)))
                said = np.array([number.get(name, -1) for name in batch.column("declared").to_pylist()])
                known = np.flatnonzero(said >= 0)
                scores[known] += np.log((1 - honest) / len(number))
                scores[known, said[known]] += np.log(honest) - np.log((1 - honest) / len(number))
                best = scores.argmax(1)
                confidence = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
                language = pa.array([model.languages[k] for k in best], pa.string())
                columns = [batch.column(key), batch.column("by_text"), language, pa.array(confidence)]
                yield pa.RecordBatch.from_arrays(columns, [key, "by_text", "language", "confidence"])

    placed = join_split(join_split(found, published("suffix"), "suffix", "left"), published("host"), "host", "left")
    placed = placed.select(key, "declared", "by_text", "evidence", "suffix_texts", "host_texts")
    kind = texts.schema[key].dataType.simpleString()
    judged = placed.mapInArrow(decide, f"`{key}` {kind}, by_text string, language string, confidence double")
    kept = F.col("by_text").isNotNull() & (F.col("language") != UNKNOWN) & (F.col("confidence") >= LEAST_SURE)
    return judged.select(key, "language", "confidence", kept.alias("kept"))


def document_evidence(documents: DataFrame) -> DataFrame:
    """Evidence for documents (doc_id, text, lang, source): the source stands for the host, and there is no address.

    Of a language with a region, such as `en-US`, only the language counts.
    """
    return documents.select(
        "doc_id", "text", F.regexp_extract(F.lower("lang"), "^[^-_]*", 0).alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix")
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence for web pages (page_id, url, html): text without markup, the `lang` of the html element, host and suffix.

    A script, style or comment that isn't closed goes on to the end of the page.
    """
    html = F.regexp_replace("html", r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    host = host_of(F.col("url"))
    return pages.select(
        "page_id",
        F.regexp_replace(html, r"&[#\w]+;", " ").alias("text"),
        F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
    )

"""How far the sources of a language differ in the words they use.

Every source of a language gives each of the language's frequent terms a smoothed
share of its words.  Two sources differ by the sum of the gaps between their
shares.  Most sources lack most terms, and all that a source lacks have one
share, its baseline; so sources are compared by the terms that they have.  The
terms of a source are looked up in an index from terms to sources, and what a
shared term changes is added up in an array with one place for each other source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.words import runs, slices, words
from clicklens.session import new_work_dir

LEAST_DOCUMENTS = 30
SHARES = 1_000_000_000  # shares are whole numbers out of so many, plus one
SMOOTHING = 5  # occurrences added to every term
MOST_TERMS = 50  # terms reported for each source
BLOCK_ROWS = 100_000  # rows of the index in one task, on average
BLOCK_SOURCES = 500  # sources that one task compares with all others
SLICE_BYTES = 8 << 20

NO_LETTER = np.ones(256, bool)  # bytes of ASCII characters other than letters
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences `n` of each term, and documents that have it, by lang and source of record batches."""
    for batch in slices(batches, limit=SLICE_BYTES):
        w = words(batch.column("text"), NO_LETTER)
        letters = w.data[~NO_LETTER[w.data]]
        letters = letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
        offsets = np.append(0, np.cumsum(w.ends - w.starts))
        spelled = pa.LargeStringArray.from_buffers(len(w.starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        names = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
        lang, source = (x.indices.to_numpy(zero_copy_only=False).astype(np.int64) for x in names)
        group, terms = lang * len(names[1].dictionary) + source, max(len(spelled.dictionary), 1)
        in_text, n = np.unique(w.texts * terms + spelled.indices.to_numpy(zero_copy_only=False), return_counts=True)
        keys, place = np.unique(group[in_text // terms] * terms + in_text % terms, return_inverse=True)
        of_group, of_term = keys // terms, keys % terms
        yield pa.RecordBatch.from_arrays(
            [
                names[0].dictionary.take(pa.array(of_group // max(len(names[1].dictionary), 1))),
                names[1].dictionary.take(pa.array(of_group % max(len(names[1].dictionary), 1))),
                spelled.dictionary.take(pa.array(of_term)).cast(pa.string()),
                pa.array(np.bincount(place, n, len(keys)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(keys)).astype(np.int64)),
            ],
            ["lang", "source", "term", "n", "documents"],
        )


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with `n` of `total` occurrences, in a language of `terms` terms."""
    wide = "decimal(20,0)"
    part = F.lit(SHARES).cast("decimal(10,0)") * (n + SMOOTHING).cast(wide)
    whole = F.greatest(total + SMOOTHING * terms, F.lit(1)).cast(wide)
    return F.lit(1) + F.call_function("div", part, whole)


def gaps(sorted_values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, the sum of its distances to all values."""
    below = np.searchsorted(sorted_values, points)
    sums = np.append(0, np.cumsum(sorted_values))
    return points * (2 * below - len(sorted_values)) + sums[-1] - 2 * sums[below]


def compare_sources(index: pa.Table, sources: pa.Table) -> pa.Table:
    """The parts that these terms, and the sources marked `own`, have in the difference of every two sources.

    `index` holds term, source and share; `sources` holds all sources with the
    share `base` of a term they lack.  Each pair is named in one order, so its
    parts can be added up.
    """
    sources = sources.sort_by("source")
    names, base = sources.column("source").combine_chunks(), sources.column("base").to_numpy()
    term = index.column("term").combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    peer = pc.index_in(index.column("source"), names).to_numpy().astype(np.int64)
    order = np.lexsort((peer, term))
    term, peer, value = term[order], peer[order], index.column("share").to_numpy()[order]
    n_terms = int(term.max(initial=-1)) + 1
    ends = np.searchsorted(term, term, "right")
    by_source = np.argsort(peer, kind="stable")
    begins = np.searchsorted(peer[by_source], np.arange(len(names) + 1))
    low, high, parts = [], [], []
    for g in np.flatnonzero(sources.column("own").to_numpy(zero_copy_only=False)).tolist():
        own = by_source[begins[g] : begins[g + 1]]
        apart = np.abs(base[g] - base)  # the gap where neither has the term
        part = gaps(np.sort(value[own]), base) - len(own) * apart
        part[g + 1 :] += n_terms * apart[g + 1 :]
        later = ends[own] - own - 1  # sources after this one with the same term
        at, mine = np.repeat(own + 1, later) + runs(later), np.repeat(value[own], later)
        other = peer[at]
        both = np.abs(mine - value[at]) - np.abs(mine - base[other]) - np.abs(base[g] - value[at]) + apart[other]
        np.add.at(part, other, both)
        others = np.delete(np.arange(len(names)), g)
        low.append(np.minimum(others, g))
        high.append(np.maximum(others, g))
        parts.append(part[others])
    none = [np.zeros(0, np.int64)]
    columns = [names.take(pa.array(np.concatenate(x or none))) for x in (low, high)]
    return pa.table([*columns, pa.array(np.concatenate(parts or none))], ["one", "other", "part"])


def source_divergence(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Compare the sources of each language in `documents` (text, lang, source; null counts as empty).

    A term is a run of letters, where all characters beyond ASCII count as
    letters and only A to Z are lower-cased.  A language keeps the terms that
    LEAST_DOCUMENTS of its documents have.  Returns lang, source, part, item,
    value and rank.  Part `pair` holds the difference to every other source of the
    language; part `term` the MOST_TERMS terms that the source uses most beyond
    their share in the language.  Ranks go by falling value, then by item.  A
    source without any term is compared like others; a language without frequent
    terms has differences of 0; repeated rows count as documents of their own.
    """
    filled = documents.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    found = filled.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
    folder = new_work_dir(spark, "term-counts")
    found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).write.parquet(folder)
    counts = spark.read.parquet(folder)

    frequent = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"))
    frequent = frequent.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")
    kept_folder = new_work_dir(spark, "frequent-terms")
    counts.drop("documents").join(frequent, ["lang", "term"]).write.parquet(kept_folder)
    kept = spark.read.parquet(kept_folder)

    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang")
    of_lang = of_lang.agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = filled.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
    sources = sources.fillna(0).withColumn("base", share(F.lit(0), F.col("total"), F.col("terms"))).checkpoint()

    shares = kept.join(sources, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = F.col("share") - share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= MOST_TERMS)

    numbered = sources.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    blocks = -(-kept.count() // BLOCK_ROWS) or 1
    groups = -(-(numbered.agg(F.max("number")).first()[0] or 0) // BLOCK_SOURCES) or 1
    each_block, each_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, groups))
    index = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    index = index.withColumn("group", each_group)
    peers = numbered.select("lang", "source", "base", "number").withColumn("block", each_block).withColumn("group", each_group)
    peers = peers.withColumn("own", F.col("number") % groups == F.col("group"))
    keys = ["lang", "block", "group"]

    def compare(key: tuple, index: pa.Table, sources: pa.Table) -> pa.Table:
        found = compare_sources(index, sources)
        return found.add_column(0, "lang", pa.repeat(key[0], len(found)))

    parts = index.groupBy(*keys).cogroup(peers.groupBy(*keys)).applyInArrow(compare, "lang string, one string, other string, part long")
    pairs = parts.groupBy("lang", "one", "other").agg(F.sum("part").alias("value"))
    ways = [F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("one", "other"), ("other", "one"))]
    pairs = pairs.select("lang", "value", F.inline(F.array(*ways))).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(terms)


# The same report in DuckDB's SQL, with shares of all terms for all sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
sources AS (SELECT DISTINCT lang, source FROM texts),
found AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
frequent AS (SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT id) >= 30),
kept AS (SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN frequent USING (lang, term) GROUP BY ALL),
of_lang AS (SELECT lang, count(*) AS v, sum(n) AS total FROM frequent GROUP BY ALL),
of_source AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM sources LEFT JOIN kept USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, coalesce(k.n, 0) AS n, 1 + 1000000000 * (coalesce(k.n, 0) + 5) // (s.total + 5 * v) AS p,
         1 + 1000000000 * (f.n + 5) // (l.total + 5 * v) AS q
  FROM of_source s JOIN of_lang l USING (lang) JOIN frequent f USING (lang) LEFT JOIN kept k USING (lang, source, term)),
valued AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 50"""

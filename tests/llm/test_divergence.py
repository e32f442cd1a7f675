"""The comparison of sources against its SQL and a plain Python version; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest

from clicklens.llm import divergence
from clicklens.session import checkpoint_root

COLUMNS = "text string, lang string, source string, term string, n int"


@pytest.fixture(autouse=True)
def work_folder(spark):
    checkpoint_root(spark)


def plain(rows):
    """All differences and marking terms, from a share for every term and source."""
    found, texts = {}, Counter()
    for text, lang, source, *_ in rows:
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in own]
        found.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(own)
        texts.update({(lang or "", x) for x in own})
    out = set()
    for lang, sources in found.items():
        kept = [term for (of, term), n in texts.items() if of == lang and n >= divergence.LEAST_DOCUMENTS]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        for source, counts in sources.items():
            own = shares(counts)
            others = [(-sum(abs(own[t] - x) for t, x in shares(c).items()), s) for s, c in sources.items() if s != source]
            marking = [(whole[t] - own[t], t) for t in kept if counts[t] and own[t] > whole[t]]
            for part, items in (("pair", sorted(others)), ("term", sorted(marking)[: divergence.MOST_TERMS])):
                out |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(items)}
    return out


def made_up_rows(n):
    draw = random.Random(n)
    terms = ["the", "The", "été", "ÉTÉ", "漢字", "a1b", "x_y", "don't", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(" ".join(draw.choices(terms[: draw.randint(4, 28)], k=draw.randint(0, 30))), draw.choice(["en", "de", None]),
             draw.choice("abcdefg") if draw.random() < 0.6 else "hot", "x", 1) for _ in range(n)]
    return rows + [(None, "en", "silent", "x", 1), ("Only here", "fr", None, None, None), ("", "fr", "b", "x", 1), *rows[:20]]


@pytest.mark.parametrize("block_rows, block_sources", [(100_000, 500), (20, 2)])
def test_differences_equal_a_plain_version(spark, monkeypatch, block_rows, block_sources):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block_sources)
    rows = made_up_rows(600)
    found = divergence.source_divergence(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == plain(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark, spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_differences_equal_their_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    expected = con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    found = divergence.source_divergence(spark, spark.read.parquet(path)).collect()
    assert Counter(map(tuple, found)) == Counter(expected)

"""The text operators on small tables with odd rows; all rows are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicklens.llm import languages, neighbours, packing, passages, repetition, simhash, token_files, toxicity, urls
from clicklens.llm.queries import tokenizer_file
from clicklens.session import checkpoint_root, new_work_dir

DOCUMENTS = "doc_id long, text string, source string, _n long"


@pytest.fixture(autouse=True)
def work_folder(spark):
    checkpoint_root(spark)


def some_words(draw, n):
    return [draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randint(0, 99)) for _ in range(n)]


def odd_documents(spark):
    long = " ".join(some_words(random.Random(1), 3000))
    rows = [(1, long, "s", 1), (1, long, "s", 1), (2, None, None, None), (3, "", "s", 2), (None, "a b", "s", 3), (4, "x " * 70, "t", 4)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.mark.parametrize("empty", [False, True])
def test_every_operator_takes_odd_and_empty_tables(spark, empty):
    documents = odd_documents(spark).where("false") if empty else odd_documents(spark)
    n = 0 if empty else 6
    assert repetition.quality_report(documents).count() == n
    assert simhash.near_duplicates(documents).count() == n
    assert passages.shared_passages(documents).count() == 0
    assert passages.without_repeats(documents).count() == n
    evidence = documents.select("doc_id", "text", F.lit("en").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    assert languages.languages_of(evidence, "doc_id").count() == n
    model = toxicity.train(documents.select("doc_id", "text", F.lit(0).alias("toxic")))
    assert toxicity.score_texts(documents, model).where("score between 0 and 1").count() == n
    folder = new_work_dir(spark, "odd-files")
    token_files.write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json"), 2, 50_257)
    read = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert len(read) == n and all(a.start + a.n_tokens == b.start for a, b in zip(read, read[1:]))
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), 2, 128).checkpoint()
    packed = packing.pack(pieces, 128).collect()
    assert sum(x.length for x in packed) == sum(x.n_tokens for x in read)
    assert len({(x.sequence_id, x.offset) for x in packed}) == len(packed)


def test_shared_passages_cover_those_of_fifty_words_and_the_first_copy_stays(spark):
    draw = random.Random(4)
    shared = [some_words(draw, n) for n in (49, 50, 75, 130)]
    own = [some_words(draw, 40) for _ in range(40)]
    rows = [(k, " ".join(own[k] + shared[k % 4] + own[-k - 1]), "s", k) for k in range(20)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = {(r.doc_id, r.earlier): r.end - r.start for r in passages.shared_passages(documents).collect()}
    sizes = (49, 50, 75, 130)
    assert {x: n for x, n in found.items() if x[1]} == {(k, True): sizes[k % 4] for k in range(4, 20) if k % 4}
    assert {k: found[k, False] for k in (1, 2, 3)} == {1: 50, 2: 75, 3: 130} and not any(k % 4 == 0 for k, _ in found)
    left = {r.doc_id: len(r.text.split()) for r in passages.without_repeats(documents).collect()}
    assert left == {k: 80 + (sizes[k % 4] if k < 4 or k % 4 == 0 else 0) for k in range(20)}


def test_shared_passages_are_whole_if_many_documents_share_their_end(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(30):
        common, before = some_words(draw, 45), some_words(draw, 15)
        texts = [some_words(draw, 30) + common + some_words(draw, 30) for _ in range(60)]
        for at in draw.sample(range(60), 2):
            texts[at][15:30] = before
        rows += texts
    documents = spark.createDataFrame([(k, " ".join(x), "s", k) for k, x in enumerate(rows)], DOCUMENTS)
    found = passages.shared_passages(documents).where("earlier").collect()
    assert len({r.doc_id // 60 for r in found}) == 30 and {(r.start, r.end) for r in found} == {(15, 75)}


@pytest.mark.parametrize("sorted_together", [50_000, 3])
def test_shared_passages_equal_those_of_all_pairs_of_runs(spark, sorted_together):
    draw = random.Random(8)
    parts = [some_words(draw, draw.randint(5, 60)) for _ in range(12)] + [["same"] * 70, ["a", "b"] * 40]
    texts = [sum((draw.choice(parts) for _ in range(draw.randint(1, 9))), []) for _ in range(80)]
    runs = {}
    for k, text in enumerate(texts):
        for at in range(len(text) - 49):
            runs.setdefault(tuple(text[at : at + 50]), []).append((k, at))
    wanted = set()
    for places in runs.values():
        for k, at in places:
            apart = [p > (k, at) for p in places if p[0] != k or abs(p[1] - at) >= 50]
            wanted |= {(k, at + i, not later) for later in set(apart) for i in range(50)}
    documents = spark.createDataFrame([(k, " ".join(x), "s", k) for k, x in enumerate(texts)], DOCUMENTS)
    found = passages.shared_passages(documents, sorted_together).collect()
    assert {(r.doc_id, at, r.earlier) for r in found for at in range(r.start, r.end)} == wanted and len(wanted) > 1000


def test_fingerprint_groups_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    prints = draw.integers(-(2**63), 2**63 - 1, 300)
    for k in range(100, 300):  # chains of small changes
        prints[k] = prints[draw.integers(0, k)] ^ np.bitwise_or.reduce(np.int64(1) << draw.integers(0, 63, draw.integers(1, 7)))
    prints = np.unique(prints)
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 4
    root = np.arange(len(prints))
    while (new := np.where(near, root[None], len(prints)).min(1)).tolist() != root.tolist():
        root = new
    links = simhash.fingerprint_links(spark.createDataFrame([(int(x),) for x in prints], "fingerprint long"))
    found = {r.node: r.root for r in simhash.components(links).collect()}
    assert found == {int(prints[k]): int(prints[root[k]]) for k in range(len(prints)) if root[k] != k}


def test_url_rules_and_list(spark):
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/")]
    pages = ["http://A.Example.net/en/1?x", "https://b.net/", "http://www.c.org/p/", "http://c.org/q", None, "no address", "http://net"]
    table = spark.createDataFrame([(k, url, "x") for k, url in enumerate(pages)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("c.org/p",), (None,), ("c.org/p",)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.url_verdicts(table, rules, listed).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("b.net", "/", "net/", "block"),
        2: ("www.c.org", "/p/", None, "block"), 3: ("c.org", "/q", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("net", "", None, "allow"),
    }


def test_vector_search_leaves_out_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 5.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest_by_product(table.where("vec_id in (0, 3)"), table, 5).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]


def test_toxic_and_language_verdicts_on_held_out_texts(spark):
    draw = random.Random(7)
    plain = {"en": "the of and to in is that it was for".split(), "de": "der die und das nicht ist ein zu von mit".split()}
    rows = []
    for k in range(400):
        language = "en" if k % 2 else "de"
        own = draw.choices(plain[language], k=60)
        if k % 5 == 0:
            own[20:23] = draw.choices(["grobble", "snarkle", "vexnit"], k=3)
        rows.append((k, " ".join(own), language, int(k % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, language string, toxic int")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train(table.where(~held).select("doc_id", "text", "toxic"))
    scored = toxicity.score_texts(table, model).join(table, "doc_id").where(held)
    assert scored.where("(score >= 0.7) <> (toxic = 1)").count() == 0
    evidence = table.select("doc_id", "text", F.when(F.col("doc_id") < 300, F.col("language")).alias("declared"),
                            F.lit("h").alias("host"), F.lit("org").alias("suffix"))
    named = languages.languages_of(evidence, "doc_id").withColumnRenamed("language", "found").join(table, "doc_id")
    assert named.where("found = language and kept").count() == 400


def test_rare_languages_are_learnt_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(languages, "TRAINING_DOCUMENTS", 20)
    draw = random.Random(3)
    names = [a + b for a in "abcdefghij" for b in "klmnopq"]  # made-up languages, each with words of its own
    own = {name: ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)] for name in names}
    rows = [(name, " ".join(draw.choices(own[name], k=60))) for name in names for _ in range(600 if name == "ak" else 3)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, declared string, text string")
    evidence = table.withColumns({"host": F.lit(None).cast("string"), "suffix": F.lit(None).cast("string")})
    named = languages.languages_of(evidence, "doc_id").join(table, "doc_id")
    assert named.where("language = declared and kept").count() == len(rows)


def test_languages_with_regions_count_as_one(spark):
    draw = random.Random(5)
    plain = {"en": "the of and to in is that it was for".split(), "de": "der die und das nicht ist ein zu von mit".split()}
    declared = [("en", "en"), ("en-US", "en"), ("EN_gb", "en"), ("de", "de"), ("de-AT", "de"), (None, "de")]
    rows = [(k, " ".join(draw.choices(plain[declared[k % 6][1]], k=60)), declared[k % 6][0], "s") for k in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    named = languages.languages_of(languages.document_evidence(table), "doc_id").collect()
    assert {r.doc_id: (r.language, r.kept) for r in named} == {k: (declared[k % 6][1], True) for k in range(240)}


def test_unclosed_scripts_are_no_text_and_cost_no_time(spark):
    pages = [(1, "http://a.org/", "<html lang=en-GB><p>the text</p>" + "<script>x" * 20_000), (2, None, "a <!-- b --> c <!-- d" + "<!--" * 20_000), (3, "", None)]
    found = languages.page_evidence(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert [(r.text and r.text.split(), r.declared, r.suffix) for r in found] == [(["the", "text"], "en", "org"), (["a", "c"], None, None), (None, None, None)]


def test_pipeline_judges_rows_without_or_with_repeated_doc_id_by_themselves(spark, tmp_path):
    draw = random.Random(8)
    text = [" ".join(some_words(draw, 80)) for _ in range(6)]
    rows = [(1, text[0]), (1, text[0]), (2, text[0]), (None, text[1]), (None, text[2]), (3, text[3]), (3, text[4]), (3, "too short"), (4, text[5])]
    table = spark.createDataFrame([(*row, "en", "s", len(row[1])) for row in rows], "doc_id long, text string, lang string, source string, n_chars int")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in pieces) == [0, 0, 1, 3, 3, 4]


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    draw = random.Random(9)
    names = ["row_id", "given_id", "_id", "_spans", "whole", "kept", "component_id", "key"]
    rows = [(k, " ".join(some_words(draw, 80)), "en", "s", 0, *(k * 10 + i for i in range(len(names)))) for k in range(5)]
    schema = "doc_id long, text string, lang string, source string, n_chars int" + "".join(f", {name} int" for name in names)
    docs = spark.createDataFrame(rows, schema)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert sorted(tuple(r) for r in docs.select("doc_id", *names).collect()) == [(row[0], *row[5:]) for row in rows]


def test_held_out_rows_are_a_checksum_third(spark):
    found = {r[0]: r[1] for r in spark.range(50).select("id", toxicity.held_out(F.col("id"))).collect()}
    assert found == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in range(50)}

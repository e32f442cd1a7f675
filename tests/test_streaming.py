"""Streaming jobs equal the batch result for any file split, across a failure and restart.

Every log line, message, increment and cell in this module is made up for the test,
including the deliberately malformed ones.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicklens.operators import clicks, counters, counts, tokens
from clicklens.session import new_work_dir
from clicklens.sources.tables import CLICK_MESSAGES, TEXT_LINES
from clicklens.streaming import clicks as stream_clicks
from clicklens.streaming import files as stream_files
from conftest import rows


def _messages(spark, n=60):
    data = []
    for i in range(n):
        part = i % 3
        day = 1 + (i * 7) % 5
        line = "\t".join([f"10.0.0.{i % 4}", f"2020-04-0{day} 1{i % 10}:00:00", f'"GET www/{i % 4} HTTP/1.0"',
                          "https://s.example/q" if i % 2 else "-", "200"])
        value = line if i % 5 else line + "," + line.replace("www/", "list/")  # some messages hold two lines
        if i % 11 == 0:
            value = "junk"
        data.append((i // 3, part, f"2020-04-10 00:{i // 60:02d}:{i % 60:02d}", None, value))
    df = spark.createDataFrame(data, "msg_offset long, msg_partition int, t string, msg_key string, value string")
    return df.select("msg_offset", "msg_partition", F.to_timestamp_ntz("t").alias("msg_time"), "msg_key", "value")


def _stage(df, path, chunks, order):
    ordered = df.orderBy(*order).collect()
    size = (len(ordered) + chunks - 1) // chunks
    spark = df.sparkSession
    for c in range(chunks):
        part = ordered[c * size:(c + 1) * size]
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(os.path.join(path, f"chunk-{c:03d}"))


class _FailOnce(stream_clicks.ClickCounters):
    """Fails right after the category table write of batch 1, once."""

    failed = False

    def write(self, parsed, messages, batch_id):
        self.category.write_batch(counts.category_clicks(parsed), self.writer_id, batch_id)
        if batch_id == 1 and not _FailOnce.failed:
            _FailOnce.failed = True
            raise RuntimeError("injected failure between the two counter writes")
        super().write(parsed, messages, batch_id)


def test_click_counters_survive_failure_between_writes(spark):
    msgs = _messages(spark)
    # Message offsets 0..4 of partition 0 are delivered a second time in a later file.
    redelivered = msgs.where((F.col("msg_partition") == 0) & (F.col("msg_offset") < 5))
    work = new_work_dir(spark, "t-stream")
    landing = os.path.join(work, "landing")
    _stage(msgs.unionByName(redelivered), landing, 4, ["msg_time", "msg_partition", "msg_offset"])
    store = os.path.join(work, "store")
    checkpoint = os.path.join(work, "checkpoint")

    def run(output):
        stream = spark.readStream.schema(CLICK_MESSAGES).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(landing)
        return stream_clicks.run_click_stream(stream, [output], work, checkpoint, available_now=True)

    with pytest.raises(Exception):
        run(_FailOnce(spark, store, "w")).awaitTermination()
    run(stream_clicks.ClickCounters(spark, store, "w")).awaitTermination()

    parsed = clicks.parsed_clicks(msgs)
    final = stream_clicks.ClickCounters(spark, store, "w")
    assert rows(final.category.totals()) == rows(counts.category_clicks(parsed))
    assert rows(final.referrer.totals()) == rows(counts.referrer_clicks(parsed))


def test_token_stream_counts_a_reshipped_file_once(spark):
    lines = spark.createDataFrame(
        [("a.txt", 1, "x,y,,"), ("a.txt", 2, ""), ("b.txt", 1, "y, y"), ("c.txt", 1, "x")],
        "file_name string, line_no long, value string",
    )
    work = new_work_dir(spark, "t-tokens")
    landing = os.path.join(work, "landing")
    for i, df in enumerate([lines.where("file_name = 'a.txt'"), lines.where("file_name != 'a.txt'"),
                            lines.where("file_name = 'a.txt'")]):
        df.coalesce(1).write.parquet(os.path.join(landing, f"chunk-{i:03d}"))
    stream = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(landing)
    out = stream_files.TokenTotals(spark, os.path.join(work, "tokens"), "w")
    stream_files.run_line_stream(stream, [out], work, os.path.join(work, "checkpoint"), available_now=True).awaitTermination()
    expected = tokens.token_counts(tokens.tokenize(lines))
    assert rows(out.totals()) == rows(expected)
    assert isinstance(out.table, counters.CounterTable)


def _run_outputs(spark, msgs, outputs_factory, chunks=3):
    work = new_work_dir(spark, "t-outputs")
    landing = os.path.join(work, "landing")
    _stage(msgs, landing, chunks, ["msg_time", "msg_partition", "msg_offset"])
    outputs = outputs_factory(work)
    stream = spark.readStream.schema(CLICK_MESSAGES).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(landing)
    stream_clicks.run_click_stream(stream, outputs, work, os.path.join(work, "checkpoint"), available_now=True).awaitTermination()
    return work, outputs


def test_batch_counts_sum_to_totals_and_windows_match_brute_force(spark):
    msgs = _messages(spark, 90)
    work, (per_batch, clean) = _run_outputs(
        spark, msgs, lambda w: [stream_clicks.BatchCounts(spark, os.path.join(w, "b")),
                                stream_clicks.CleanClicks(spark, os.path.join(w, "c"))])
    batches = per_batch.table()
    assert batches.select("batch_id").distinct().count() == 3
    summed = batches.groupBy("day", "category_id").agg(F.sum("click_count").alias("click_count"))
    assert rows(summed) == rows(counts.category_clicks(clicks.parsed_clicks(msgs)))

    schema = spark.read.parquet(clean.table_path).schema
    clicks_stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(clean.table_path)
    out = os.path.join(work, "windows")
    stream_clicks.windowed_category_clicks(clicks_stream, out, os.path.join(work, "wck"), available_now=True).awaitTermination()
    kept = clicks.kept_clicks(clicks.parsed_clicks(msgs), "event_time", "category_id")
    brute = {(r[0], r[1]): r[2] for r in kept.groupBy(F.date_trunc("hour", "event_time"), "category_id").count().collect()}
    for r in spark.read.parquet(out).collect():
        assert r["click_count"] <= brute[(r["window_start"], r["category_id"])]


def test_stream_heavy_hitters_keep_their_bounds_with_few_counters(spark):
    data = []
    rnd = __import__("random").Random(8)
    for i in range(600):
        ip = f"10.9.0.{min(int(rnd.paretovariate(0.8)), 60)}"
        line = "\t".join([ip, "2020-04-01 10:00:00", '"GET www/3 HTTP/1.0"', "-", "200"])
        data.append((i, 0, f"2020-04-10 00:{i // 60:02d}:{i % 60:02d}", None, line))
    msgs = spark.createDataFrame(data, "msg_offset long, msg_partition int, t string, msg_key string, value string").select(
        "msg_offset", "msg_partition", F.to_timestamp_ntz("t").alias("msg_time"), "msg_key", "value")
    k = 5
    _, (hh,) = _run_outputs(spark, msgs, lambda w: [stream_clicks.HeavyHitterIps(spark, os.path.join(w, "hh"), k=k)], 4)
    exact = {}
    for _, _, _, _, line in data:
        exact[line.split("\t")[0]] = exact.get(line.split("\t")[0], 0) + 1
    n = len(data)
    got = {r[0]: r[1] for r in hh.heavy_hitters(0.2).collect()}
    for ip, c in exact.items():
        if c >= 0.2 * n:
            assert ip in got
    for ip, est in got.items():
        assert exact[ip] <= est <= exact[ip] + n / (k + 1)

"""Access-log parsing and token counting, including the text sink format and order.

Every log line, message, increment and cell in this module is made up for the test,
including the deliberately malformed ones.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clicklens.operators import access, tokens
from clicklens.plans import jobs
from clicklens.session import checkpoint_root
from clicklens.sources.sinks import write_text_lines
from conftest import rows

ACCESS_SAMPLE = [
    '192.0.2.1 - - [27/Mar/2020:10:00:00 +0000] "GET /a HTTP/1.1" 200 100 "-" "Mozilla/5.0 (X11)"',
    '192.0.2.1 - - [27/Mar/2020:10:00:01 +0000] "GET /b HTTP/1.1" 404 50',
    '192.0.2.2 - - [27/Mar/2020:10:00:02 +0000] "GET /c HTTP/1.1" 200 16777216',
    '192.0.2.2 - - [27/Mar/2020:10:00:03 +0000] "GET /d HTTP/1.1" 200 1',
    '192.0.2.3 - - [27/Mar/2020:10:00:04 +0000] "GET /e HTTP/1.1" 304 -',
    "192.0.2.4 too short",
]


def _lines(spark, values, file_name="f.log"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")


def test_traffic_sums_as_double_and_rejects_bad_lines(spark):
    parsed = access.parse_access_lines(_lines(spark, ACCESS_SAMPLE))
    assert rows(access.traffic_by_ip(parsed)) == [("192.0.2.1", 150.0), ("192.0.2.2", 16777217.0)]
    assert rows(access.rejected(parsed), "line_no", "reason") == [(5, "bytes"), (6, "fields")]


def test_repeated_file_rows_count_once_and_shifted_lines_fall_as_read(spark):
    doubled = ACCESS_SAMPLE[:1] + ['192.0.2.9 - -  [27/Mar/2020:10:00:00 +0000] "GET /a HTTP/1.1" 200 7 "-" "x"']
    lines = _lines(spark, doubled).unionByName(_lines(spark, doubled[:1]))
    parsed = access.parse_access_lines(lines)
    got = rows(access.accepted(parsed, "ip", "bytes", "status"), "ip", "bytes", "status")
    # The doubled space shifts every later piece by one: piece 10 is now the status.
    assert got == [("192.0.2.1", 100.0, "200"), ("192.0.2.9", 200.0, "HTTP/1.1\"")]


def test_hourly_requests_count_5xx_errors_in_utc_hours(spark):
    values = [
        '1.1.1.1 - - [27/Mar/2020:10:59:59 +0100] "GET /a HTTP/1.1" 503 10 "-" "-"',
        '1.1.1.1 - - [27/Mar/2020:09:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "-"',
        '1.1.1.1 - - [27/Mar/2020:09:30:00 +0000] "GET /a HTTP/1.1" 5xx 5 "-" "-"',
        '1.1.1.1 - - [bad time] "GET /a HTTP/1.1" 500 5 "-" "-"',
    ]
    got = access.hourly_requests(access.parse_access_lines(_lines(spark, values))).collect()
    assert len(got) == 1
    assert (got[0]["requests"], got[0]["total_bytes"], got[0]["errors"]) == (3, 20.0, 1)


TOKEN_LINES = ["a,b,a", "a,b,,", ",a", "A,, b", "", ",,"]


def test_token_counts_and_frequency_file(spark, tmp_path):
    lines = _lines(spark, TOKEN_LINES, "t.txt")
    counts = tokens.token_counts(tokens.tokenize(tokens.distinct_lines(lines)))
    out = os.path.join(tmp_path, "freq")
    write_text_lines(tokens.frequency_lines(counts), out)
    text = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                text.extend(fh.read().splitlines())
    assert text == ["(a,4)", "(,3)", "(b,2)", "( b,1)", "(A,1)"]
    with pytest.raises(Exception):
        write_text_lines(tokens.frequency_lines(counts), out)


def test_top_tokens_rank_ties_by_code_point(spark):
    lines = _lines(spark, ["b,a,B,é,é", "é"], "t.txt")
    top = tokens.top_tokens(tokens.token_counts(tokens.tokenize(lines)), 3)
    assert rows(top) == [(1, "é", 2), (2, "B", 1), (3, "a", 1)]


def test_traffic_and_token_plans_shuffle_twice_without_python(spark, data_dir):
    from clicklens.plans import access as access_plans
    from clicklens.plans import tokens as token_plans

    for df in (access_plans.traffic_by_ip(spark, f"{data_dir}/sf0.001"), token_plans.token_counts(spark, f"{data_dir}/sf0.001")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
        # At most one shuffle removes repeated rows (none when the input was already spread by its
        # row key) and one aggregates.
        assert 1 <= plan.count("ENSURE_REQUIREMENTS") <= 2


def test_token_relevance_weighs_counts_by_how_few_files_hold_a_token(spark):
    files = {"a": ["x", "x", "X", ""], "b": ["x", "", "y", "y", "y"], "c": ["x"], "d": ["x"]}
    counts = spark.createDataFrame([(name, t, own.count(t)) for name, own in files.items() for t in set(own)],
                                   "file_name string, token string, token_count long")
    held = {t: sum(t in own for own in files.values()) for own in files.values() for t in own}
    found = {(r.file_name, r.token): (r.file_count, r.score) for r in tokens.token_relevance(counts).collect()}
    assert found == {(name, t): (held[t], pytest.approx(own.count(t) * math.log(4 / held[t]))) for name, own in files.items() for t in own}
    assert found["c", "x"][1] == 0


def test_index_holds_every_line_of_a_token_in_token_order(spark, tmp_path):
    checkpoint_root(spark)
    _lines(spark, TOKEN_LINES, "a.txt").union(_lines(spark, TOKEN_LINES[:2] * 2, "b.txt")).write.parquet(str(tmp_path / "token_lines.parquet"))
    index = jobs.token_index_job(spark, str(tmp_path), str(tmp_path / "index"))
    expected = {("a", "a.txt"): [1, 2, 3], ("b", "a.txt"): [1, 2], ("", "a.txt"): [3, 4, 5], ("A", "a.txt"): [4], (" b", "a.txt"): [4],
                ("a", "b.txt"): [1, 2, 3, 4], ("b", "b.txt"): [1, 2, 3, 4]}
    assert {(r.token, r.file_name): r.line_nos for r in index.collect()} == expected
    files = index.groupBy(F.input_file_name()).agg(F.min(F.struct("token", "file_name")).alias("a"), F.max(F.struct("token", "file_name")).alias("b"))
    ends = sorted((tuple(r.a), tuple(r.b)) for r in files.collect())
    assert all(one[1] < two[0] for one, two in zip(ends, ends[1:]))


def test_billed_bandwidth_leaves_out_the_busiest_intervals(spark):
    def log(server, intervals):
        values = [f'1.1.1.1 - - [{1 + k // 288:02}/Feb/2021:{k % 288 // 12:02}:{k % 12 * 5:02}:00 +0000] "GET /a HTTP/1.1" 200 {k + 1}' for k in range(intervals)]
        return _lines(spark, values, f"{server}/access.log")

    parsed = access.parse_access_lines(log("one", 403).union(log("two/x", 404)).union(log("three", 1000)))
    found = rows(access.billable_bandwidth(parsed), "server", "month", "peak_bytes", "billed_bytes")
    assert found == [("one", "202102", 403.0, 0.0), ("three", "202102", 1000.0, 597.0), ("two/x", "202102", 404.0, 1.0)]

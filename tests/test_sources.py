"""Plain-text inputs, the text sink and the relational upsert statement.

Every log line, message, increment and cell in this module is made up for the test,
including the deliberately malformed ones.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens import cli
from clicklens.operators import counters
from clicklens.plans import jobs
from clicklens.plans.jobs import UPFLOW_COLUMN_TYPES
from clicklens.sources import sinks
from clicklens.sources.tables import read_text_files
from clicklens.streaming.clicks import utc_wall_clock
from conftest import rows


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_traffic_and_tokens_over_plain_text_files(spark, tmp_path):
    logs = tmp_path / "logs"
    _write(str(logs / "a.log"), [
        '192.0.2.1 - - [27/Mar/2020:10:00:00 +0000] "GET /a HTTP/1.1" 200 100 "-" "x"',
        '192.0.2.1 - - [27/Mar/2020:10:00:00 +0000] "GET /a HTTP/1.1" 200 100 "-" "x"',
    ])
    _write(str(logs / "b.log"), ['192.0.2.2 - - [27/Mar/2020:10:00:00 +0000] "GET /b HTTP/1.1" 304 -'])
    # Identical lines in a plain file are separate requests and both count.
    assert rows(jobs.traffic_files(spark, str(logs))) == [("192.0.2.1", 200.0)]
    assert {r[0].rsplit("/", 1)[-1] for r in read_text_files(spark, str(logs)).select("file_name").collect()} == {"a.log", "b.log"}

    text = tmp_path / "text"
    _write(str(text / "t.txt"), ["a,b,a", "a,b,,", ",a", "A,, b", "", ",,"])
    out = str(tmp_path / "freq")
    jobs.token_frequency_files(spark, str(text), out)
    written = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                written.extend(fh.read().splitlines())
    assert written == ["(a,4)", "(,3)", "(b,2)", "( b,1)", "(A,1)"]


def test_upsert_statement_per_dialect():
    mysql = sinks.merge_statement("jdbc:mysql://db/x", "upflow", "upflow_staging", "ip", ["ip", "sum"])
    assert mysql == ("INSERT INTO upflow (ip, sum) SELECT ip, sum FROM upflow_staging "
                     "ON DUPLICATE KEY UPDATE sum = VALUES(sum)")
    standard = sinks.merge_statement("jdbc:postgresql://db/x", "upflow", "upflow_staging", "ip", ["ip", "sum"])
    assert standard == ("MERGE INTO upflow t USING upflow_staging s ON t.ip = s.ip "
                        "WHEN MATCHED THEN UPDATE SET sum = s.sum "
                        "WHEN NOT MATCHED THEN INSERT (ip, sum) VALUES (s.ip, s.sum)")


def test_command_line_token_frequency(spark, tmp_path):
    from clicklens import cli

    _write(str(tmp_path / "in" / "t.txt"), ["x,y,x", "y,,"])
    out = str(tmp_path / "out")
    cli.main(["token-frequency", str(tmp_path / "in"), out])
    written = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                written.extend(fh.read().splitlines())
    assert written == ["(x,2)", "(y,2)"]


def test_command_line_click_stream_over_landed_files(spark, tmp_path):
    from clicklens import cli
    from clicklens.operators import counters
    from pyspark.sql import functions as F

    line = "\t".join(["10.0.0.1", "2020-04-01 10:00:00", '"GET www/4 HTTP/1.0"', "https://a.example/x/y", "200"])
    msgs = spark.createDataFrame([(0, 0, None, line), (1, 0, None, line + "," + line)],
                                 "msg_offset long, msg_partition int, msg_key string, value string")
    msgs = msgs.withColumn("msg_time", F.lit("2020-04-01 10:00:00").cast("timestamp_ntz"))
    # One landed file: a landing folder must deliver each partition's offsets in order.
    msgs.coalesce(1).write.parquet(str(tmp_path / "landing"))
    store = str(tmp_path / "store")
    cli.main(["click-stream", "--landing", str(tmp_path / "landing"), "--store", store, "--work",
              str(tmp_path / "work"), "--available-now"])
    assert rows(counters.category_table(spark, store).totals()) == [("20200401", 4, 3)]
    assert rows(counters.referrer_table(spark, store).totals()) == [("20200401", "a.example", 4, 3)]


def test_second_run_with_a_new_work_folder_adds_only_new_messages(spark, tmp_path):
    """The messages are made up for the test."""
    line = "1.1.1.1\t2020-04-01 10:00:00\t\"GET www/4 HTTP/1.0\"\t-\t200"
    schema = "msg_offset long, msg_partition int, msg_time timestamp_ntz, msg_key string, value string"
    time = datetime.datetime(2020, 4, 1, 10)
    store = str(tmp_path / "store")
    for run, offsets in enumerate([[5, 6], [4, 5, 7], [1, 4]]):
        messages = spark.createDataFrame([(k, 0, time, None, line) for k in offsets], schema)
        messages.coalesce(1).write.parquet(str(tmp_path / f"landing-{run}"))
        cli.main(["click-stream", "--landing", str(tmp_path / f"landing-{run}"), "--store", store, "--work",
                  str(tmp_path / f"work-{run}"), "--available-now"])
    assert rows(counters.category_table(spark, store).totals()) == [("20200401", 4, 5)]


def test_traffic_table_types_are_readable_by_spark(spark):
    kinds = [field.dataType.simpleString() for field in T.StructType.fromDDL(UPFLOW_COLUMN_TYPES)]
    assert kinds == ["varchar(64)", "double"]


def test_broker_time_is_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        instant = F.timestamp_seconds(F.lit(1_585_699_200))  # 2020-04-01 00:00:00 UTC
        shown = spark.range(1).select(utc_wall_clock(instant, "Asia/Shanghai").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shown == "2020-04-01 00:00:00"


def test_file_landed_again_replaces_its_rows_and_rejects(spark, tmp_path):
    """The log lines are made up for the test."""
    def land(name, lines):
        folder = tmp_path / name
        rows_ = [(file, k + 1, value) for file, values in lines.items() for k, value in enumerate(values)]
        spark.createDataFrame(rows_, "file_name string, line_no long, value string").write.parquet(str(folder / "access_lines.parquet"))
        return rows(jobs.access_landing_job(spark, str(folder), str(tmp_path / "out")).select("file_name", "line_no", "bytes"))

    line = '1.1.1.1 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 {} "-" "-"'
    assert land("one", {"a": [line.format(1), "bad"], "b": [line.format(2)]}) == [("a", 1, 1.0), ("b", 1, 2.0)]
    assert land("two", {"a": [line.format(3), "bad", line.format(4)], "c": ["bad"]}) == [("a", 1, 3.0), ("a", 3, 4.0), ("b", 1, 2.0)]
    land("three", {"c": ["bad"]})
    assert rows(jobs.landed_rejects(spark, str(tmp_path / "out")).select("file_name", "line_no")) == [("a", 2), ("c", 1)]


def test_traffic_plan_reads_no_times(spark, tmp_path):
    (tmp_path / "log.txt").write_text("x\n")
    plan = jobs.traffic_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract" not in plan and plan.count("hashpartitioning") == 1

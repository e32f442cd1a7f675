"""Counter tables (retry safety, lookups, roll-up, day replacement) and the cell store.

The increments of 20171122 and the cell 20271111_88 are published sample values; all other
lines, messages, increments and cells in this module are made up for the test,
including the deliberately malformed ones.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clicklens.operators import cells, counters
from clicklens.session import new_work_dir
from conftest import rows

T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)


def _refs(spark, data):
    return spark.createDataFrame(data, "day string, host string, category_id int, search_click_count long")


def test_referrer_increments_replay_and_new_batch(spark):
    table = counters.referrer_table(spark, new_work_dir(spark, "t-counters"))
    batch = _refs(spark, [("20171122", "1", 8, 300), ("20171122", "2", 9, 600), ("20171122", "2", 10, 1600)])
    wanted = spark.createDataFrame([("20171122", "2", 2), ("20171122", "2", 9), (None, "2", 9)], "day string, host string, category_id int")
    assert [r[3] for r in rows(table.lookup(wanted))] == [0, 0, 0]
    table.write_batch(batch, "demo", 0)
    table.write_batch(batch, "demo", 0)  # replay: changes nothing
    assert rows(table.totals()) == [("20171122", "1", 8, 300), ("20171122", "2", 9, 600), ("20171122", "2", 10, 1600)]
    table.write_batch(batch, "demo", 1)  # a new batch doubles the totals
    assert [r[3] for r in rows(table.totals())] == [600, 1200, 3200]
    assert rows(table.lookup(wanted), "day", "search_click_count") == [(None, 0), ("20171122", 0), ("20171122", 1200)]


def test_rollup_covers_committed_batches_and_later_batches_add(spark):
    table = counters.category_table(spark, new_work_dir(spark, "t-rollup"))
    one = spark.createDataFrame([("20200404", 4, 5)], "day string, category_id int, click_count long")
    table.write_batch(one, "w", 0)
    table.write_batch(one, "w", 1)
    assert rows(table.rollup()) == [("20200404", 4, 10)]
    assert rows(table.rollup()) == [("20200404", 4, 10)]  # rolling up again changes nothing
    table.write_batch(one, "w", 1)  # replaying a covered batch changes nothing
    table.write_batch(one, "w", 2)
    assert rows(table.totals()) == [("20200404", 4, 15)]


def test_batch_first_written_after_a_rollup_counts_whatever_its_number(spark):
    table = counters.category_table(spark, new_work_dir(spark, "t-late-batch"))
    one = spark.createDataFrame([("20200404", 4, 5)], "day string, category_id int, click_count long")
    table.write_batch(one, "w", 1)
    table.rollup()
    table.write_batch(one, "w", 0)
    assert rows(table.totals()) == [("20200404", 4, 10)]
    assert rows(table.rollup()) == [("20200404", 4, 10)]


def test_both_counters_change_together_when_days_are_replaced(spark, monkeypatch):
    store = new_work_dir(spark, "t-together")
    category = spark.createDataFrame([("d1", 4, 5)], "day string, category_id int, click_count long")
    referrer = _refs(spark, [("d1", "h", 4, 2)])
    counters.replace_days(spark, store, category, referrer)

    def totals():
        tables = counters.category_table(spark, store), counters.referrer_table(spark, store)
        return [rows(table.totals()) for table in tables]

    assert totals() == [[("d1", 4, 5)], [("d1", "h", 4, 2)]]
    more = category.withColumn("click_count", F.lit(9).cast("long"))
    write = counters.CounterTable.write_base

    def fail_on_referrers(table, *args):
        if "host" in table.keys:
            raise OSError("lost")
        write(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(counters.CounterTable, "write_base", fail_on_referrers)
        with pytest.raises(OSError):
            counters.replace_days(spark, store, more, referrer)
    assert totals() == [[("d1", 4, 5)], [("d1", "h", 4, 2)]]
    counters.replace_days(spark, store, more, referrer)
    assert totals() == [[("d1", 4, 9)], [("d1", "h", 4, 2)]]


def test_replacing_days_clears_a_day_without_new_rows(spark):
    table = counters.category_table(spark, new_work_dir(spark, "t-empty-day"))
    schema = "day string, category_id int, click_count long"
    table.write_batch(spark.createDataFrame([("d1", 1, 5), ("d2", 1, 7)], schema), "w", 0)
    table.rollup(replace=spark.createDataFrame([], schema), days=spark.createDataFrame([("d1",)], "day string"))
    assert rows(table.totals()) == [("d2", 1, 7)]


def test_replacing_days_keeps_other_days(spark):
    table = counters.category_table(spark, new_work_dir(spark, "t-replace"))
    table.write_batch(spark.createDataFrame([("d1", 1, 5), ("d2", 1, 7)], "day string, category_id int, click_count long"), "w", 0)
    fresh = spark.createDataFrame([("d1", 1, 2), ("d1", 3, 1)], "day string, category_id int, click_count long")
    table.rollup(replace=fresh)
    table.rollup(replace=fresh)
    assert rows(table.totals()) == [("d1", 1, 2), ("d1", 3, 1), ("d2", 1, 7)]


def test_retried_batch_rows_count_once_latest_write_wins(spark):
    data = [
        ("w", 0, "category", "d", None, 1, 5, T0),
        ("w", 0, "category", "d", None, 1, 6, T0 + datetime.timedelta(seconds=1)),  # retry, later amount wins
        ("w", 1, "category", "d", None, 1, -1, T0),
        ("w", 1, "referrer", "d", "Host_a.", 1, 2, T0),
        ("w", 1, "referrer", "d", "host_a.", 1, 3, T0),
    ]
    inc = spark.createDataFrame(data, "writer_id string, batch_id long, counter string, day string, host string, category_id int, amount long, written_at timestamp_ntz")
    got = rows(counters.counter_totals(inc))
    assert got == [("category", "d", None, 1, 5), ("referrer", "d", "Host_a.", 1, 2), ("referrer", "d", "host_a.", 1, 3)]
    keys = rows(counters.row_keys(counters.counter_totals(inc)), "row_key")
    assert keys == [("d_1",), ("d_Host_a._1",), ("d_host_a._1",)]


def _requests(spark, data):
    return spark.createDataFrame(
        [(i, a, t, f, T0) for i, a, t, f in data],
        "request_id long, action string, table_name string, families array<string>, requested_at timestamp_ntz",
    )


def test_catalog_replays_creates_and_drops_in_order(spark):
    req = _requests(spark, [
        (10, "create", "score", ["info", "person", "info"]), (20, "create", "score", ["x"]), (30, "drop", "score", None),
        (40, "drop", "score", None), (50, "create", "Score", []), (60, "create", "Score", None),
        (70, "create", "Score", ["info"]), (80, "drop", "gone", None), (90, "create", "score", ["y"]),
    ])
    outcomes = rows(cells.request_outcomes(req), "request_id", "outcome")
    assert outcomes == [(10, "created"), (20, "exists"), (30, "dropped"), (40, "missing"), (50, "refused"),
                        (60, "refused"), (70, "created"), (80, "missing"), (90, "created")]
    assert rows(cells.catalog(req)) == [("Score", "info"), ("score", "y")]


def test_cell_scan_latest_write_wins_in_key_order(spark):
    req = _requests(spark, [(1, "create", "category_clickcount", ["info", "person"])])
    writes = spark.createDataFrame([
        (1, "category_clickcount", "002", "info", "name", 1, "math"),
        (2, "category_clickcount", "20271111_88", "info", "click_count", 1, "2"),
        (3, "category_clickcount", "002", "info", "name", 1, "art"),
        (3, "category_clickcount", "002", "info", "name", 1, "art"),
        (4, "category_clickcount", "002", "person", "name", 2, "kim"),
        (5, "category_clickcount", "002", "stats", "name", 9, "no family"),
        (6, "score", "002", "info", "name", 9, "no table"),
        (7, "category_clickcount", "002", "person", "name", 1, "older ts loses"),
    ], "seq long, table_name string, row_key string, family string, qualifier string, ts long, value string")
    valid, rejected = cells.split_writes(cells.distinct_writes(writes), cells.catalog(req))
    scan = cells.scan_order(cells.current_cells(valid)).select("row_key", "family", "value").collect()
    assert [tuple(r) for r in scan] == [("002", "info", "art"), ("002", "person", "kim"), ("20271111_88", "info", "2")]
    assert rows(rejected, "seq", "reason") == [(5, "no_family"), (6, "no_table")]

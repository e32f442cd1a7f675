"""Click parsing edge cases, the line accounting law and the shape of the plan.

Case C1 and the referrer of the search-term test are a published sample click line; all
other lines, messages, increments and cells in this module are made up for the test,
including the deliberately malformed ones.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.operators import clicks, counts
from conftest import rows


def _message(spark, values):
    data = [(i, 0, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "msg_offset long, msg_partition int, msg_key string, value string")
    return df.withColumn("msg_time", F.lit(None).cast("timestamp_ntz"))


def _line(time, path, referrer, status, ip="192.0.2.9"):
    return "\t".join([ip, time, f'"GET {path} HTTP/1.0"', referrer, status])


# (case, time, path, referrer, status, category key or None, referrer key or None, rejected)
CASES = [
    ("C1", "2020-04-01 17:42:41", "www/4", "https://www.sogou.com/web?qu=猎场", "404", ("20200401", 4), ("20200401", "www.sogou.com", 4), False),
    ("C2", "2020-04-01 23:59:59", "www/4", "-", "200", ("20200401", 4), None, False),
    ("C3", "2020-04-02 00:00:00", "www/4", "https://a.example/", "200", ("20200402", 4), None, False),
    ("C4", "2020-04-02 08:00:00", "www/007", "https://a.example/?q=1", "200", ("20200402", 7), ("20200402", "a.example", 7), False),
    ("C5", "2020-04-02 08:00:00", "www/-3", "https://A.example:8080/x", "200", ("20200402", -3), ("20200402", "A.example:8080", -3), False),
    ("C6", "2020-04-02 08:00:00", "www2/5/x", "a.example/x/y", "200", ("20200402", 5), ("20200402", "x", 5), False),
    ("C7", "2020-04-02 08:00:00", "www/0", "https://a.example/x", "200", None, None, False),
    ("C8", "2020-04-02 08:00:00", "/www/4", "-", "200", None, None, False),
    ("C9", "2020-04-02 08:00:00", "list/821", "-", "200", None, None, False),
    ("C10", "2020-04-02 08:00:00", "www/4.html", "-", "200", None, None, True),
    ("C11", "2020-04-02 08:00:00", "www", "-", "200", None, None, True),
    ("C12", "2020-04-02 08:00:00", "list/821", "-", "OK", None, None, True),
    ("C13", "not a time", "www/4", "-", "200", None, None, True),
    ("C14", "2020-02-30 00:00:00", "www/4", "-", "200", None, None, True),
]


def test_fixture_cases_one_message_each(spark):
    msgs = _message(spark, [_line(t, p, r, s) for _, t, p, r, s, *_ in CASES])
    parsed = clicks.parsed_clicks(msgs)
    cats = rows(counts.category_clicks(parsed))
    refs = rows(counts.referrer_clicks(parsed))
    want_cats = {}
    want_refs = {}
    for _, _, _, _, _, ck, rk, _ in CASES:
        if ck:
            want_cats[ck] = want_cats.get(ck, 0) + 1
        if rk:
            want_refs[rk] = want_refs.get(rk, 0) + 1
    assert cats == sorted((k[0], k[1], v) for k, v in want_cats.items())
    assert refs == sorted((k[0], k[1], k[2], v) for k, v in want_refs.items())
    rejected = {r[0] for r in clicks.click_rejects(parsed).select("msg_offset").collect()}
    assert rejected == {i for i, case in enumerate(CASES) if case[-1]}


def test_reject_reasons_follow_check_order(spark):
    values = [
        "1.2.3.4\t2020-04-01 00:00:00\t\"GET www/4 HTTP/1.0\"\t-",          # four fields
        "1.2.3.4\t2020-04-01 00:00:00\t\"GET\"\t-\t200",                  # no path
        "1.2.3.4\tbad\t\"GET www/x HTTP/1.0\"\t-\tOK",                    # category before time/status
        "1.2.3.4\tbad\t\"GET list/1 HTTP/1.0\"\t-\tOK",                   # time before status
        "1.2.3.4\t2020-04-01 00:00:00\t\"GET list/1 HTTP/1.0\"\t-\t2OO",  # status
        "1.2.3.4\t2020-04-01 00:00:00\t\"GET www/４ HTTP/1.0\"\t-\t200",  # full-width digit
        "1.2.3.4\t2020-04-01 00:00:00\t\"GET www/4 HTTP/1.0\"\t-\t200\r",  # carriage return on status
    ]
    got = rows(clicks.click_rejects(clicks.parsed_clicks(_message(spark, values))), "msg_offset", "reason")
    assert got == [(0, "fields"), (1, "request"), (2, "category"), (3, "time"), (4, "status"), (5, "category"), (6, "status")]


def test_comma_in_referrer_cuts_the_line(spark):
    value = _line("2020-04-02 08:00:00", "www/4", "https://a.example/s?q=a,b", "200")
    parsed = clicks.parsed_clicks(_message(spark, [value]))
    assert rows(clicks.click_rejects(parsed), "line_no", "reason") == [(0, "fields"), (1, "fields")]
    whole = clicks.parsed_clicks(_message(spark, [value]), split_commas=False)
    assert rows(counts.category_clicks(whole)) == [("20200402", 4, 1)]


def test_split_messages_positions_and_empty_values(spark):
    msgs = _message(spark, ["a,b,,", ",,", "", None, ",x"])
    got = rows(clicks.split_messages(msgs), "msg_offset", "line_no", "line")
    assert got == [(0, 0, "a"), (0, 1, "b"), (2, 0, ""), (4, 0, ""), (4, 1, "x")]


def test_redelivered_messages_count_once_but_identical_lines_twice(spark):
    line = _line("2020-04-01 10:00:00", "www/4", "-", "200")
    msgs = _message(spark, [line, line]).unionByName(_message(spark, [line]))  # offset 0 delivered twice
    assert rows(counts.category_clicks(clicks.parsed_clicks(msgs))) == [("20200401", 4, 2)]


def test_every_line_has_exactly_one_outcome(spark, data_dir):
    from clicklens.sources.tables import read_table

    msgs = read_table(spark, f"{data_dir}/odd", "click_messages")
    parsed = clicks.parsed_clicks(msgs)
    outcomes = dict(clicks.line_outcomes(parsed).collect())
    total = clicks.dedupe_lines(clicks.split_messages(msgs)).count()
    assert sum(outcomes.values()) == total
    kept = clicks.click_table(parsed).count()
    assert kept + clicks.click_rejects(parsed).count() == total
    cat = dict(((r[0], r[1]), r[2]) for r in counts.category_clicks(parsed).collect())
    ref = {}
    for r in counts.referrer_clicks(parsed).collect():
        ref[(r[0], r[2])] = ref.get((r[0], r[2]), 0) + r[3]
    assert all(v <= cat[k] for k, v in ref.items())


def test_click_plan_splits_once_and_has_no_python(spark, data_dir):
    from clicklens.sources.tables import read_table

    df = counts.referrer_clicks(clicks.parsed_clicks(read_table(spark, f"{data_dir}/sf0.001", "click_messages")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("\t, -1)") == 1
    # One shuffle removes redelivered lines and one aggregates; spreading a single-file input adds
    # a requested repartition, which is not a shuffle the query itself needs.
    assert plan.count("ENSURE_REQUIREMENTS") == 2


def test_search_terms_daily_matches_brute_force(spark):
    import urllib.parse

    from clicklens.operators import reports

    refs = ["https://www.sogou.com/web?qu=%E7%8C%8E%E5%9C%BA", "https://s.example/s?wd=a+b&x=1", "https://s.example/s?x=1&q=a%20b",
            "https://s.example/s?wd=", "https://s.example/s?q=%zz", "-", "https://s.example/p?query=Z", "http://m.example/v?keyword=z"]
    values = [_line("2020-04-01 10:00:00", "www/2", r, "200") for r in refs for _ in range(2)]
    got = rows(reports.search_terms_daily(clicks.parsed_clicks(_message(spark, values))), "term", "clicks", "rank")
    counts_by_term = {}
    for r in refs:
        parsed = urllib.parse.urlsplit(r)
        for key, raw in [p.split("=", 1) for p in parsed.query.split("&") if "=" in p]:
            if key in ("q", "qu", "wd", "query", "keyword"):
                term = raw if "%zz" in raw else urllib.parse.unquote_plus(raw)
                if term:
                    counts_by_term[term] = counts_by_term.get(term, 0) + 2
                break
    expected = sorted(counts_by_term.items(), key=lambda kv: (-kv[1], kv[0]))
    assert sorted((t, c) for t, c, _ in got) == sorted(expected)
    assert [t for t, _, _ in sorted(got, key=lambda x: x[2])] == [t for t, _ in expected]

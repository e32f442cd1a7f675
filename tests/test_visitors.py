"""Time lines and visitor reports against plain Python; one made-up client makes most clicks."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklens.operators import access, clicks, timeline, visitors
from clicklens.session import checkpoint_root
from conftest import rows

START = datetime.datetime(2026, 3, 1, 20)
GAP = datetime.timedelta(minutes=30)


@pytest.fixture(autouse=True)
def many_stretches(spark):
    """Keep small stretches apart, which Spark would join."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("own, backwards", [(True, False), (False, False), (True, True), (False, True)])
def test_latest_values_are_carried_across_stretches(spark, own, backwards):
    draw = random.Random(3)
    events = [(draw.choice(["hot"] * 8 + ["a", "b", None]), k, draw.choice([None] * 30 + [1, 2, 3])) for k in range(3000)]
    table = timeline.cut_by(spark.createDataFrame(events, "key string, at int, value int").repartition(3), "key", "at")
    assert table.where("key = 'hot'").select(timeline.STRETCH).distinct().count() > 1
    found = timeline.latest(table, "key", ["at"], F.col("value"), "latest", own, backwards)
    expected, known = [], {}
    for key, at, value in reversed(events) if backwards else events:
        before = known.get(key)
        known[key] = before if value is None else value
        expected.append((key, at, known[key] if own else before))
    assert rows(found, "key", "at", "latest") == sorted(expected, key=lambda t: tuple((x is not None, x) for x in t))


def test_running_sums_go_on_across_stretches(spark):
    table = timeline.cut_by(spark.range(1000).withColumn("n", F.col("id") % 7), "id")
    found = timeline.running_sums(table, ["id"], total="n", ids="id")
    total, expected = 0, []
    for k in range(1000):
        total += k % 7
        expected.append((k, total, k * (k + 1) // 2))
    assert rows(found, "id", "total", "ids") == expected


def made_up_clicks():
    """(ip, time, category, host) of kept clicks, with many at the same second and sessions across midnight."""
    draw = random.Random(9)
    out = []
    for k in range(2500):
        ip = "10.250.0.7" if k % 5 else f"10.0.0.{draw.randint(1, 40)}"
        at = START + datetime.timedelta(seconds=draw.randint(0, 9 * 3600) if k % 5 else draw.randint(0, 5 * 86400))
        out.append((ip, at, draw.choice([4, 4, 4, 5, -1]), draw.choice([None] * 6 + ["a.example", "b.example"])))
    return out


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [f'{ip}\t{at}\t"GET www/{category} HTTP/1.1"\t{f"http://{host}/s/x" if host else "-"}\t200'
             for ip, at, category, host in made_up_clicks()]
    messages = [(k, 0, line) for k, line in enumerate(lines)]
    table = spark.createDataFrame(messages + messages[:50], "msg_offset long, msg_partition int, value string")
    return clicks.parsed_clicks(table.repartition(5))


def by_client():
    out = {}
    for place, (ip, at, category, host) in enumerate(made_up_clicks()):
        out.setdefault(ip, []).append((at, place, category, host))
    return {ip: sorted(own, key=lambda x: x[:2]) for ip, own in out.items()}


def sessions():
    for own in by_client().values():
        session = [own[0]]
        for click in own[1:]:
            if click[0] - session[-1][0] > GAP:
                yield session
                session = []
            session.append(click)
        yield session


def test_clicks_without_host_are_credited_to_the_last_one(spark, parsed):
    expected = {}
    for own in by_client().values():
        known = None
        for at, _, category, host in own:
            known = host or known
            expected.setdefault((f"{at:%Y%m%d}", known, category), [0, 0])[host is None] += 1
    found = {tuple(r)[:3]: list(r)[3:] for r in visitors.referrer_attribution(parsed).collect()}
    assert found == expected


def test_category_moves_cover_every_click_once(spark, parsed):
    expected = Counter()
    for session in sessions():
        path = [None, *(click[2] for click in session), None]
        expected.update(zip(path, path[1:]))
    assert {(r.from_category, r.to_category): r.moves for r in visitors.category_flow(parsed).collect()} == expected


def test_most_concurrent_sessions_of_each_day(spark, parsed):
    spans = [(session[0][0], session[-1][0]) for session in sessions()]
    midnights = [datetime.datetime(2026, 3, day) for day in range(1, 12)]
    expected = {}
    for at in sorted({a for a, _ in spans} | {m for m in midnights if any(a <= m <= b for a, b in spans)}):
        n = sum(a <= at <= b for a, b in spans)
        if n > expected.get(f"{at:%Y%m%d}", (0,))[0]:
            expected[f"{at:%Y%m%d}"] = (n, at)
    found = {r.day: (r.peak_sessions, r.peak_at) for r in visitors.concurrent_sessions_daily(parsed).collect()}
    assert found == expected


def test_retention_follows_the_clients_of_each_first_day(spark, parsed):
    days = {ip: {click[0].date() for click in own} for ip, own in by_client().items()}
    new = Counter(min(x) for x in days.values())
    expected = Counter((min(x), (day - min(x)).days) for x in days.values() for day in x)
    found = {(r.first_day, r.days_after): (r.clients, r.share) for r in visitors.client_retention(parsed).collect()}
    assert found == {(f"{first:%Y%m%d}", after): (n, n / new[first]) for (first, after), n in expected.items()}


def test_profiles_join_clicks_and_requests(spark, parsed):
    draw = random.Random(4)
    requests = [("10.250.0.7" if k % 3 else f"10.0.0.{draw.randint(30, 60)}", START + datetime.timedelta(hours=k), draw.randint(0, 2**33), k % 7 > 0)
                for k in range(300)]
    lines = [("f", k, f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S}{" +0000" if timed else " UTC"}] "GET / HTTP/1.1" 200 {size}')
             for k, (ip, at, size, timed) in enumerate(requests)]
    table = spark.createDataFrame(lines + lines[:9], "file_name string, line_no long, value string")
    expected = {}
    for ip, own in by_client().items():
        favourite = Counter(click[2] for click in own)
        expected[ip] = [len(own), 0, 0.0, [click[0] for click in own], min(favourite, key=lambda c: (-favourite[c], c))]
    for ip, at, size, timed in requests:
        profile = expected.setdefault(ip, [0, 0, 0.0, [], None])
        profile[1] += 1
        profile[2] += size
        profile[3] += [at] if timed else []
    found = {r[0]: list(r)[1:] for r in visitors.client_profiles(parsed, access.parse_access_lines(table)).collect()}
    assert found == {
        ip: [n, asked, size, min(times, default=None), max(times, default=None), len({t.date() for t in times}), top]
        for ip, (n, asked, size, times, top) in expected.items()
    }


def test_topic_completeness_counts_gaps_and_copies_in_any_time_zone(spark):
    at = datetime.datetime(2026, 3, 8, 2, 30)  # a time that New York's clocks skip
    table = spark.createDataFrame([(0, 5, at), (0, 5, at), (3, 5, at), (1, 5, at), (0, 6, at)], "msg_offset long, msg_partition int, msg_time timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = clicks.topic_completeness(table).withColumn("first_time", F.unix_seconds("first_time")).drop("last_time")
        seconds = int(at.replace(tzinfo=datetime.UTC).timestamp())
        assert rows(found) == [(5, 3, 1, 3, 1, seconds), (6, 1, 0, 0, 0, seconds)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_clicks_give_no_rows(spark, parsed):
    none = parsed.where("false")
    for report in (visitors.referrer_attribution, visitors.category_flow, visitors.concurrent_sessions_daily, visitors.client_retention):
        assert report(none).count() == 0

"""Sessions and heavy hitters checked against brute-force versions on built rows."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pandas as pd

from clicklens.operators import sketches
from clicklens.operators.sessions import sessionize
from clicklens.operators.tokens import tokenize
from clicklens.plans import clicks, tokens
from clicklens.sources.tables import read_table
from conftest import rows

BASE = datetime.datetime(2026, 3, 1)


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for key, t, cat in events:
        by_key.setdefault(key, []).append((t, cat))
    for key, evs in by_key.items():
        evs.sort()
        current = None
        for t, cat in evs:
            if current is None or (t - current["end"]).total_seconds() > gap:
                if current:
                    out.append(current)
                current = {"key": key, "start": t, "end": t, "n": 0, "cats": set()}
            current["end"] = t
            current["n"] += 1
            current["cats"].add(cat)
        out.append(current)
    return sorted((s["key"], s["start"], s["end"], s["n"], len(s["cats"])) for s in out)


def test_sessions_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(11)
    events = []
    for _ in range(3000):  # one hot client with many clicks
        events.append(("hot", BASE + datetime.timedelta(seconds=rnd.randint(0, 6 * 3600)), rnd.randint(1, 5)))
    for i in range(200):
        events.append((f"c{i % 17}", BASE + datetime.timedelta(minutes=rnd.randint(0, 2000)), rnd.randint(1, 3)))
    # exact-gap and same-time edge cases
    events += [("edge", BASE, 1), ("edge", BASE + datetime.timedelta(minutes=30), 2),
               ("edge", BASE + datetime.timedelta(minutes=60, seconds=1), 1), ("edge", BASE + datetime.timedelta(minutes=60, seconds=1), 3)]
    df = spark.createDataFrame(events, "ip string, t timestamp, cat int")
    got = rows(sessionize(df, "ip", "t", 1800, "cat"))
    assert got == _brute_sessions(events, 1800)


def test_misra_gries_bounds_hold_when_pruning(spark):
    rnd = random.Random(5)
    items = [f"w{min(int(rnd.paretovariate(1.1)), 400)}" for _ in range(20000)] + ["Case", "case", " case"]
    df = spark.createDataFrame(pd.DataFrame({"token": items})).repartition(4)
    exact = Counter(items)
    n = len(items)
    result = {r[0]: r[1] for r in sketches.heavy_hitters(df, "token", min_fraction=0.02, error_fraction=0.005).collect()}
    for tok, c in exact.items():
        if c >= 0.02 * n:
            assert tok in result
        if c < 0.015 * n:
            assert tok not in result
    for tok, est in result.items():
        assert exact[tok] <= est <= exact[tok] + 0.005 * n


def test_bytes_quantiles_meet_the_rank_rule(spark):
    import math

    from clicklens.operators import access

    rnd = random.Random(3)
    lines = []
    for i in range(4000):
        status = "200" if i % 3 else "404"
        size = int(rnd.lognormvariate(8, 2)) if i % 50 else 7  # many equal small values
        lines.append(("f.log", i, f'1.1.1.1 - - [01/Mar/2026:00:00:00 +0000] "GET /x HTTP/1.1" {status} {size} "-" "-"'))
    df = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    got = access.bytes_quantiles(access.parse_access_lines(df)).collect()
    by_status = {}
    for _, _, v in lines:
        parts = v.split(" ")
        by_status.setdefault(parts[8], []).append(float(parts[9]))
    for r in got:
        values = sorted(by_status[r["status"]])
        n = len(values)
        assert r["n"] == n
        for q, est in [(0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])]:
            ranks = [i + 1 for i, x in enumerate(values) if x == est]
            assert any(abs(rank - math.ceil(q * n)) <= 0.01 * n for rank in ranks)


def test_estimated_distinct_counts_are_within_five_percent(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    exact = {(r.day, r.category_id): r.distinct_ips for r in clicks.distinct_ips_daily(spark, tables_dir).collect()}
    found = {(r.day, r.category_id): r.est_ips for r in clicks.approx_distinct_ips_daily(spark, tables_dir).collect()}
    assert found.keys() == exact.keys() and exact
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())

    by_file = tokenize(read_table(spark, tables_dir, "token_lines"), "file_name").select("file_name", "token").distinct()
    pairs = [tuple(r) for r in by_file.collect()]
    exact = Counter(name for name, _ in pairs) | {None: len({token for _, token in pairs})}
    found = {r.file_name: r.est_distinct for r in tokens.approx_distinct_tokens(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())

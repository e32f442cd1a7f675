"""Cell histories and real result tables; all writes are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from clicklens.operators import cells
from clicklens.operators.cell_tables import CellTables, recreate_table
from clicklens.session import checkpoint_root
from conftest import rows

WRITES = "seq long, table_name string, row_key string, family string, qualifier string, ts long, value string"


@pytest.fixture(autouse=True)
def many_stretches(spark):
    """Keep small stretches apart, which Spark would join."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def made_up_writes(n):
    """Writes of which most go to one cell, many with equal times and values."""
    draw = random.Random(n)
    return [(seq, draw.choice(["score", "Score", "odd name.'x'"]), "hot" if seq % 4 else draw.choice("abc"), "info", "q",
             draw.randint(0, n // 3), draw.choice(["", "", "x", "y"])) for seq in range(n)]


def test_versions_cover_the_time_of_each_cell_without_gaps(spark):
    writes = made_up_writes(900)
    counted = {}
    for seq, *cell, ts, value in writes:
        counted.setdefault(tuple(cell), {})[ts] = value  # a later write has a greater seq
    expected = []
    for cell, by_time in counted.items():
        times = sorted(by_time)
        begins = [ts for before, ts in zip([None, *times], times) if before is None or by_time[before] != by_time[ts]]
        expected += [(*cell, a, b, by_time[a]) for a, b in zip(begins, [*begins[1:], None])]
    found = cells.cell_versions(spark.createDataFrame(writes, WRITES).repartition(4))
    assert rows(found) == sorted(expected, key=lambda t: tuple((x is not None, x) for x in t))
    assert cells.cell_versions(spark.createDataFrame([], WRITES)).count() == 0


def test_a_recreated_table_has_lost_its_cells_and_others_keep_theirs(spark, tmp_path):
    writes = made_up_writes(300)
    store = CellTables(spark, str(tmp_path / "store"))
    for table in ("score", "Score", "odd name.'x'", "empty"):
        store.create(table)
        store.create(table)
    found = recreate_table(store, spark.createDataFrame(writes, WRITES), "score", 50)
    kept = sorted(w for w in writes if w[1] != "score" or w[5] >= 50)
    assert rows(found, *(c.split()[0] for c in WRITES.split(", "))) == kept
    store.drop("Score")
    store.drop("never created")
    assert rows(store.cells(), "seq") == [(w[0],) for w in kept if w[1] != "Score"]
    assert len(os.listdir(tmp_path / "store" / "tables")) == 3


def test_recreating_a_missing_table_creates_none(spark, tmp_path):
    store = CellTables(spark, str(tmp_path / "store"))
    store.create("Score")
    found = recreate_table(store, spark.createDataFrame(made_up_writes(30), WRITES), "score", 5)
    assert {r.table_name for r in found.collect()} == {"Score"}

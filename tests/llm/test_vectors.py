"""Searches and whitening of vectors against plain numpy; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from clicklens.llm import queries, small_worlds, whitening
from clicklens.session import checkpoint_root

ODD = [(9_000, None), (9_050, []), (9_100, [None, 1.0, 2.0, 3.0]), (9_150, [float("nan"), 1.0, 2.0, 3.0]),
       (9_200, [1.0, float("inf"), 0.0, 0.0]), (9_250, [1.0, 2.0]), (9_300, [0.0] * 4)]


@pytest.fixture(autouse=True)
def work_folder(spark):
    checkpoint_root(spark)


def vector_table(spark, folder, rows):
    """Save rows as an embeddings table with a column that operators use as a name of their own."""
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<float>, score int")
    table.write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def some_vectors(n, size=4, seed=0):
    draw = np.random.default_rng(seed)
    rows = draw.integers(-40, 40, (n, size)) / 16  # coarse steps make ties
    rows[::7] = rows[0]
    return rows


@pytest.mark.parametrize("name", ["nearest_vectors", "whitened_vectors", "close_vectors"])
def test_tables_without_usable_vectors_give_no_rows(spark, tmp_path, name):
    assert getattr(queries, name)(spark, vector_table(spark, tmp_path / "none", [])).count() == 0
    assert getattr(queries, name)(spark, vector_table(spark, tmp_path / "odd", ODD[:5])).count() == 0


def test_products_equal_all_pairs_and_skip_values_that_are_not_finite(spark, tmp_path):
    rows = some_vectors(400)
    folder = vector_table(spark, tmp_path, [(k, x.tolist()) for k, x in enumerate(rows)] + ODD[:6])
    found = {}
    for r in queries.nearest_vectors(spark, folder).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(rows * 256).astype(int)
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ x), k) for k, x in enumerate(whole) if k != q)[:5]
        assert found.pop(q) == [(k, -score) for score, k in best]
    assert not found


def test_close_vectors_find_nearly_all_neighbours_and_exact_distances(spark, tmp_path):
    rows = np.random.default_rng(1).normal(size=(5000, 16)).astype(np.float32)
    rows[1::3] = rows[1]  # a third of all rows are copies
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(rows)], "vec_id long, vector array<float>")
    asked = table.where("vec_id % 25 = 0")
    found = {}
    for r in small_worlds.nearest_by_distance(spark, asked, table, 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    right = 0
    for q in range(0, 5000, 25):
        away = np.sqrt(((rows.astype(float) - rows[q].astype(float)) ** 2).sum(1))
        best = [k for k in np.lexsort((np.arange(5000), away)) if k != q][:10]
        right += len({k for k, _ in found[q]} & set(best))
        assert len(found[q]) == 10 and all(abs(score - away[k]) < 1e-12 for k, score in found[q])
        if q % 3 == 1:
            assert [k for k, _ in found[q]] == best
    assert right >= 0.95 * 10 * 200


def test_close_vectors_return_all_if_there_are_few(spark, tmp_path):
    folder = vector_table(spark, tmp_path, [(0, [1.0, 0.0, 0.0, 0.0]), (0, [1.0, 0.0, 0.0, 0.0]), (3, [0.0, 2.0, 0.0, 0.0]), (2, [0.0, 0.0, 2.0, 0.0]), *ODD])
    found = queries.close_vectors(spark, folder).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 5**0.5), (0, 2, 3, 5**0.5)]


@pytest.mark.parametrize("size, n", [(1, 5), (5, 40), (12, 700)])
def test_spectra_followed_vector_by_vector_equal_the_scatter_matrix(size, n):
    rows = np.random.default_rng(size).integers(-90, 90, (n, size)) + 1000
    rows[::3, 0] = rows[::3, -1]
    spectra = whitening.no_spectra(4, size)
    for low in range(0, n, 4):
        new = rows[low : low + 4]
        spectra = whitening.with_vectors(spectra, np.pad(new, ((0, 4 - len(new)), (0, 0))), np.arange(4) < len(new))
    whole = whitening.combined(spectra)
    apart = rows - rows.mean(0)
    scatter, axes = apart.T @ apart, whole.vectors[0]
    assert whole.n.tolist() == [n] and (whole.sums[0] == rows.sum(0)).all()
    assert np.abs(axes.T @ axes - np.eye(size)).max() < 1e-12
    assert np.abs(axes * whole.values[0] @ axes.T - scatter).max() < 1e-9 * scatter.max()


def test_whitened_vectors_equal_a_direct_decomposition(spark, tmp_path):
    rows = some_vectors(300, 6, seed=2)
    rows[:, 5] = rows[:, 4]  # one direction without any variance
    folder = vector_table(spark, tmp_path, [(k, x.tolist()) for k, x in enumerate(rows)] + ODD)
    found = queries.whitened_vectors(spark, folder).collect()
    whole = np.floor(rows * 64).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    variance, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    variance, axes = variance[::-1][:5], axes[:, ::-1][:, :5]
    expected = (n * whole - sums) / n @ axes / np.sqrt(variance)
    assert len(found) == 300 * 5
    for r in found:
        assert r.n == n and r.deviation == int(((n * whole[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - abs(expected[r.vec_id, r.component - 1])) < 1e-8
        assert abs(r.explained - variance[r.component - 1] / variance.sum()) < 1e-9


def test_deviations_too_large_for_a_long_are_null():
    model = whitening.Whitening(10**9, np.array([0]), np.array([1]), np.eye(1), np.ones(1), 1.0, 0.0)
    assert whitening.deviations(model, np.array([[1], [5]])) == [(10**9 - 1) ** 2, None]

"""Whiten vectors: uncorrelated components of variance one.

The eigenvectors of the covariance are learnt vector by vector.  A new vector
changes the scatter matrix by a rank-one term, and the eigenvalues afterwards are
the roots of a secular equation, one between every two old eigenvalues.  Tasks
follow their own vectors this way.  The spectrum of one task is added to that of
another by one such update for each eigenvector.  The result is the basis in which
a last pass over all vectors measures the covariance, whose small remaining
correlations one more decomposition removes.

Spectra are handled in batches: all arrays have a first axis over independent
spectra, which take one step together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.vectors import matrix

STREAMS = 16  # spectra that a task follows side by side before it combines them
MERGING_TASKS = 64
NEGLIGIBLE = 1e-14  # of the largest eigenvalue
ROOT_STEPS = 40  # most steps to a root; about six are usual
SPECTRUM = "task int, n long, sums array<long>, values array<double>, vectors array<double>"


class Spectra(NamedTuple):
    """For each spectrum: how many vectors, their sums, and the eigenvalues and eigenvectors (columns) of their scatter."""

    n: np.ndarray
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


class Whitening(NamedTuple):
    """`centre` and `rest` / n make the mean; `axes` has unit eigenvectors as columns, by falling `variance`."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    total_variance: float
    identity_error: float


def no_spectra(count: int, size: int) -> Spectra:
    """Spectra of no vectors."""
    axes = np.broadcast_to(np.eye(size), (count, size, size)).copy()
    return Spectra(np.zeros(count, np.int64), np.zeros((count, size), np.int64), np.zeros((count, size)), axes)


def deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, least: np.ndarray) -> None:
    """Turn eigenvectors of equal eigenvalues, in place, so that `z` has an entry for one of them only."""
    for k in range(z.shape[1] - 1):
        equal = (values[:, k + 1] - values[:, k] <= least) & (z[:, k] != 0)
        if not equal.any():
            continue
        at = np.flatnonzero(equal)
        a, b = z[at, k], z[at, k + 1]
        length = np.hypot(a, b)
        cos, sin = (b / length)[:, None], (a / length)[:, None]
        left, right = vectors[at, :, k], vectors[at, :, k + 1]
        vectors[at, :, k], vectors[at, :, k + 1] = cos * left - sin * right, sin * left + cos * right
        z[at, k], z[at, k + 1] = 0, length


def secular_roots(poles: np.ndarray, squares: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum of squares / (poles - root) = 0 for the root above each of the first `live` poles.

    Returns poles - roots, as (spectrum, pole, root), and the roots.  A root is
    sought as its distance from the nearer pole, so that small distances keep
    all their digits.  Newton steps that leave the bracket become halvings.
    """
    places = np.arange(poles.shape[1])
    used = places < live[:, None]
    last = places == live[:, None] - 1
    width = np.where(last, squares.sum(1, keepdims=True), np.roll(poles, -1, 1) - poles)
    width = np.where(used, width, 1.0)

    def slope_and_value(distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inverse, weights = 1 / distance, squares[:, None, :]
        value = 1 + (weights @ inverse)[:, 0]
        return (weights @ np.square(inverse, out=inverse))[:, 0], value

    apart = poles[:, :, None] - poles[:, None, :]
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        upper = (slope_and_value(apart - width[:, None, :] / 2)[1] < 0) & ~last & used
        origin = np.where(upper, np.minimum(places + 1, len(places) - 1), places)
        apart = poles[:, :, None] - np.take_along_axis(poles, origin, 1)[:, None, :]
        low, high = np.where(upper, -width / 2, 0.0), np.where(upper, 0.0, np.where(last, width, width / 2))
        far = np.where(upper, -width, width)  # the other pole, seen from the origin
        step = (low + high) / 2
        for _ in range(ROOT_STEPS):
            slope, value = slope_and_value(apart - step[:, None, :])
            low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
            # times the distances to both poles, the function is nearly straight
            both = np.where(last, step, step * (far - step))
            turned = np.where(last, 1.0, far - 2 * step)
            new = step - both * value / (turned * value + both * slope)
            new = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
            moved = np.abs(new - step) > 1e-14 * np.abs(new)
            step = new
            if not (moved & used).any():
                break
    distance = np.where(used[:, None, :], apart - step[:, None, :], 1.0)
    return distance, np.where(used, np.take_along_axis(poles, origin, 1) + step, poles)


def add_rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors after adding weight * change * change' to each matrix."""
    z = np.einsum("bij,bi->bj", vectors, change) * np.sqrt(weight)[:, None]
    scale = np.maximum(values[:, -1], (z**2).sum(1))
    vectors = vectors.copy()
    deflate(values, vectors, z, NEGLIGIBLE * scale)
    z[z**2 <= NEGLIGIBLE**2 * scale[:, None]] = 0
    order = np.argsort(z == 0, axis=1, kind="stable")  # eigenvectors that stay as they are go last
    poles, z = np.take_along_axis(values, order, 1), np.take_along_axis(z, order, 1)
    live = (z != 0).sum(1)
    distance, roots = secular_roots(poles, z**2, live)
    places = np.arange(z.shape[1])
    used = places < live[:, None]
    # The entries for which these roots are exact keep the new eigenvectors at right angles.
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = poles[:, :, None] - poles[:, None, :]
        gap[:, places, places] = 1.0
        ratio = np.divide(distance, gap, out=gap)
        ratio[~(used[:, None, :] & used[:, :, None])] = 1.0
    exact = np.sqrt(np.abs(ratio.prod(2))) * np.where(z < 0, -1.0, 1.0)
    mix = np.where(used[:, :, None] & used[:, None, :], exact[:, :, None] / distance, np.eye(len(places)))
    mix /= np.sqrt((mix**2).sum(1, keepdims=True))
    vectors = np.take_along_axis(vectors, order[:, None, :], 2) @ mix
    rising = np.argsort(roots, axis=1, kind="stable")
    return np.take_along_axis(roots, rising, 1), np.take_along_axis(vectors, rising[:, None, :], 2)


def with_vectors(spectra: Spectra, new: np.ndarray, present: np.ndarray) -> Spectra:
    """Add one vector to each spectrum where `present` is set."""
    mean = spectra.sums / np.maximum(spectra.n, 1)[:, None]
    weight = np.where(present, spectra.n / (spectra.n + 1), 0.0)
    values, vectors = add_rank_one(spectra.values, spectra.vectors, new - mean, weight)
    return Spectra(spectra.n + present, spectra.sums + new * present[:, None], values, vectors)


def combined(spectra: Spectra) -> Spectra:
    """One spectrum of all vectors that the given ones have seen."""
    while len(spectra.n) > 1:
        if len(spectra.n) % 2:
            spectra = Spectra(*(np.concatenate(x) for x in zip(spectra, no_spectra(1, spectra.values.shape[1]))))
        one, other = (Spectra(*(x[k::2] for x in spectra)) for k in (0, 1))
        n = one.n + other.n
        apart = one.sums / np.maximum(one.n, 1)[:, None] - other.sums / np.maximum(other.n, 1)[:, None]
        values, vectors = add_rank_one(one.values, one.vectors, apart, one.n * other.n / np.maximum(n, 1))
        for k in range(values.shape[1]):
            values, vectors = add_rank_one(values, vectors, other.vectors[:, :, k], np.maximum(other.values[:, k], 0))
        spectra = Spectra(n, one.sums + other.sums, values, vectors)
    return spectra


def packed(spectra: Spectra, task: int) -> pa.RecordBatch:
    """One spectrum as a table row."""
    row = [task, int(spectra.n[0]), spectra.sums[0].tolist(), spectra.values[0].tolist(), spectra.vectors[0].ravel().tolist()]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], ["task", "n", "sums", "values", "vectors"])


def unpacked(table: pa.Table) -> Spectra:
    """The spectra of table rows."""
    sums, values = matrix(table.column("sums")), matrix(table.column("values"))
    vectors = matrix(table.column("vectors")).reshape(len(values), values.shape[1], -1)
    return Spectra(table.column("n").to_numpy(), sums, values, vectors)


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of all vectors of a task."""
    spectra = None
    for batch in batches:
        rows = matrix(batch.column("vector"))
        if not len(rows):
            continue
        spectra = spectra or no_spectra(STREAMS, rows.shape[1])
        for low in range(0, len(rows), STREAMS):
            new = rows[low : low + STREAMS]
            present = np.arange(STREAMS) < len(new)
            spectra = with_vectors(spectra, np.pad(new, ((0, STREAMS - len(new)), (0, 0))), present)
    if spectra:
        yield packed(combined(spectra), TaskContext.get().partitionId())


def centred(rows: np.ndarray, n: int, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Whole-number vectors less their mean; the large common part is taken off exactly."""
    return (rows - centre) - rest / n


def covariance(rows: DataFrame, n: int, centre: np.ndarray, rest: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of the vectors along `axes`, measured over all rows."""
    size = axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                along = centred(matrix(batch.column("vector")), n, centre, rest) @ axes
                found += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(found.ravel())], ["place", "value"])

    sums = rows.mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)]).reshape(size, size) / n


def learn_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Learn from `rows` (vector: equally long arrays of whole numbers), which are read three times; None without rows.

    Directions in which the vectors don't vary have no whitened component.
    """
    tasks = rows.select("vector").mapInArrow(follow, SPECTRUM)

    def join(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([packed(combined(unpacked(table)), table.column("task")[0].as_py())])

    by_task = tasks.groupBy(F.col("task") % MERGING_TASKS)
    found = by_task.applyInArrow(join, SPECTRUM).toArrow()
    if not len(found):
        return None
    spectrum = combined(unpacked(found))
    n = int(spectrum.n[0])
    centre, rest = np.divmod(spectrum.sums[0], n)
    basis = np.linalg.qr(spectrum.vectors[0])[0]
    variance, turn = np.linalg.eigh(covariance(rows, n, centre, rest, basis))
    falling = np.argsort(-variance)
    kept = falling[variance[falling] > 1e-12 * variance.max()][:components]
    axes = basis @ turn[:, kept]
    axes /= np.sqrt((axes**2).sum(0))
    whole = Whitening(n, centre, rest, axes, variance[kept], float(variance.sum()), 0.0)
    if not len(kept):
        return whole
    left = covariance(rows, n, centre, rest, axes / np.sqrt(variance[kept])) - np.eye(len(kept))
    return whole._replace(identity_error=float(np.abs(left).max()))


def whitened(model: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the whitened components of each vector."""
    return lambda rows: centred(rows, model.n, model.centre, model.rest) @ (model.axes / np.sqrt(model.variance))


def deviations(model: Whitening, rows: np.ndarray) -> list[int | None]:
    """The squared length of n * vector - sums, exactly; None where it doesn't fit a long."""
    apart = rows - model.centre
    if float(np.abs(apart).max(initial=0) + 1) ** 2 * float(model.n) ** 2 * rows.shape[1] < 2.0**62:
        return ((model.n * apart - model.rest) ** 2).sum(1).tolist()
    exact = ((model.n * apart.astype(object) - model.rest.astype(object)) ** 2).sum(1)
    return [int(x) if x < 2**63 else None for x in exact]


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Whiten `vectors` (vec_id, vector: equally long arrays of whole numbers), learning from each distinct vector once.

    Returns a row for each vector and component: vec_id, component (from 1, by
    falling variance), n (distinct vectors), deviation (see deviations),
    whitened, explained (share of the total variance) and identity_error, the
    largest gap between the whitened vectors' covariance and the identity.
    Repeated rows are all returned.  Vectors that are all equal have no component,
    and an empty table gives an empty result.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = learn_whitening(vectors.select("vector").distinct().checkpoint(), components)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or model is None or not len(model.variance):
                continue
            rows, k = matrix(batch.column("vector")), len(model.variance)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * k, model.n)),
                    pa.array(deviations(model, rows), pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                    pa.array(whitened(model)(rows).ravel()),
                    pa.array(np.tile(model.variance / model.total_variance, len(rows))),
                    pa.array(np.full(len(rows) * k, model.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select("vec_id", "vector").mapInArrow(rows_of, schema)

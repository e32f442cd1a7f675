"""Exact search for the vectors with the highest inner products, over pairs of cover trees.

A cover tree groups vectors under a centre with a covering radius, and splits
each group until it is small.  Queries and candidates both get trees.  No pair
of a query from one node and a candidate from another can score higher than the
centres and radii allow; pairs of nodes whose bound is below the worst kth score
of the queries are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
LEAF_ROWS = 256
MOST_CHILDREN = 8
FOUND_SCHEMA = "query_id long, vec_id long, score double"


class Node(NamedTuple):
    """The rows from `low` to `high` of a tree's order lie within `radius` of `centre`."""

    low: int
    high: int
    centre: np.ndarray
    norm: float
    radius: float
    children: tuple


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the rows and the root node over it.

    A node's children have centres from its own rows, each further than the
    covering distance from those before it, until all rows are covered or there
    are MOST_CHILDREN; every row goes to the nearest centre.  Radii are measured
    afterwards, so bounds hold for whatever rows a child got.
    """
    order = np.arange(len(points))

    def split(low: int, high: int, centre: np.ndarray) -> Node:
        rows = order[low:high]
        distance = np.sqrt(((points[rows] - centre) ** 2).sum(1))
        radius = float(distance.max(initial=0.0))
        node = Node(low, high, centre, float(np.sqrt((centre**2).sum())), radius, ())
        if high - low <= LEAF_ROWS or radius == 0:
            return node
        cover, owner = radius / 2, np.zeros(len(rows), np.int64)
        nearest = np.full(len(rows), np.inf)
        centres = []
        while len(open_rows := np.flatnonzero(nearest > cover)) and len(centres) < MOST_CHILDREN:
            centres.append(points[rows[open_rows[0]]])
            to_new = np.sqrt(((points[rows] - centres[-1]) ** 2).sum(1))
            owner = np.where(to_new < nearest, len(centres) - 1, owner)
            nearest = np.minimum(to_new, nearest)
        by = np.argsort(owner, kind="stable")
        order[low:high] = rows[by]
        ends = low + np.cumsum(np.bincount(owner, minlength=len(centres)))
        begins = np.append(low, ends[:-1])
        children = tuple(split(a, b, c) for a, b, c in zip(begins.tolist(), ends.tolist(), centres) if b > a)
        return node._replace(children=children)

    return order, split(0, len(points), points.mean(0)) if len(points) else Node(0, 0, np.zeros(0), 0.0, 0.0, ())


def best_scores(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows for each query, other than its own id; ties go to smaller ids.

    Places without a row hold -1 and minus infinity.
    """
    found = np.full((len(queries), k), -1, np.int64)
    scores = np.full((len(queries), k), -np.inf)
    if not len(queries) or not len(rows):
        return found, scores
    query_order, query_root = cover_tree(queries)
    row_order, row_root = cover_tree(rows)

    def bound(q: Node, r: Node) -> float:
        top = q.centre @ r.centre + q.norm * r.radius + r.norm * q.radius + q.radius * r.radius
        return float(top) + 1e-6 * (1 + abs(float(top)))  # room for rounding

    def compare(q: Node, r: Node) -> None:
        own, other = query_order[q.low : q.high], row_order[r.low : r.high]
        new = queries[own] @ rows[other].T
        new[query_ids[own][:, None] == ids[other][None, :]] = -np.inf
        better = (new >= scores[own, -1:]).any(1)
        own, new = own[better], new[better]
        every = np.concatenate([scores[own], new], axis=1)
        names = np.concatenate([found[own], np.broadcast_to(ids[other], new.shape)], axis=1)
        by = np.lexsort((names, -every), axis=1)[:, :k]
        scores[own], found[own] = np.take_along_axis(every, by, 1), np.take_along_axis(names, by, 1)

    waiting = [(query_root, row_root)]
    while waiting:
        q, r = waiting.pop()
        if bound(q, r) < scores[query_order[q.low : q.high], -1].min():
            continue
        if not q.children and not r.children:
            compare(q, r)
            continue
        if q.children and (not r.children or q.radius >= r.radius):
            pairs = [(child, r) for child in q.children]
        else:
            pairs = [(q, child) for child in r.children]
        waiting += sorted(pairs, key=lambda pair: bound(*pair))  # the most promising pair comes off first
    found[scores == -np.inf] = -1
    return found, scores


def nearest_by_product(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query, without its own vec_id.

    Both take vec_id and vector (array of doubles).  Vectors that are null,
    empty or hold null or non-finite components, and rows without vec_id, take
    no part.  Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id.  Candidates and queries are dealt into blocks of bounded
    size, and every two blocks meet in a task row of their own.  Of many equal
    vectors only the k + 1 smallest ids are compared: no other can be returned.
    """
    usable = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    queries, candidates = (x.select("vec_id", "vector").where(usable).distinct() for x in (queries, candidates))
    same = Window.partitionBy("vector").orderBy("vec_id")
    candidates = candidates.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    n_queries, n_rows = queries.count(), candidates.count()
    groups, blocks = max(1, -(-n_queries // QUERY_ROWS)), max(1, -(-n_rows // BLOCK_ROWS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        mine = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        return mine.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = dealt(queries, "_group", groups, "_block", blocks)
    right = dealt(candidates, "_block", blocks, "_group", groups)

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table.column("vector").combine_chunks()
        return np.array(vectors.to_pylist(), np.float64), table.column("vec_id").to_numpy()

    def search(own: pa.Table, other: pa.Table) -> pa.Table:
        if not len(own) or not len(other):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (vectors, query_ids), (rows, ids) = arrays(own), arrays(other)
        found, scores = best_scores(vectors, query_ids, rows, ids, k)
        some = found >= 0
        return pa.table({"query_id": np.repeat(query_ids, k)[some.ravel()], "vec_id": found[some], "score": scores[some]})

    met = left.groupBy("_group", "_block").cogroup(right.groupBy("_group", "_block")).applyInArrow(search, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

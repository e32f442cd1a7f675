"""Approximate nearest neighbours over layered neighbour graphs.

Vectors are dealt into shards.  In each shard every vector has links to close
vectors in different directions, and a small share of them, layer above layer, has
such links among themselves.  A search walks from the top layer to the vector
nearest the query, and starts in the next layer from there.  A layer is a flat
array of neighbour numbers, a fixed number for each vector.  A shard's graph is one
row of the index table; each shard is searched for itself and the results are merged.

All steps are taken for many vectors at once, so that numpy does the work.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.vectors import matrix, usable_vectors
from clicklens.llm.words import runs
from clicklens.session import new_work_dir

SHARD_ROWS = 32_768
QUERY_ROWS = 16_384
LINKS = 16  # of each vector in a layer; twice as many in the lowest
LAYER_SHARE = 16  # one in so many vectors of a layer is also in the layer above
BUILD_WIDTH = 64  # nearest vectors kept in view while links are sought
SEARCH_WIDTH = 320  # the same while a query is answered
STEPS = 4  # vectors whose links are followed at once for a query
TOGETHER = 256  # vectors that are linked, or queries that are answered, in one go
INDEX = "shard int, size int, vectors binary, layers array<binary>, ids array<long>, owners array<int>"
FOUND = "query_id long, vec_id long, score double"


class Graph(NamedTuple):
    """Neighbour numbers of each layer's vectors, from the top; a layer holds the first rows of `vectors`, and -1 is no link."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def distances(vectors: np.ndarray, of: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of each row of `of` to its own row numbers `to`; infinite for -1."""
    points = vectors[to]
    points -= of[:, None, :]
    return np.where(to < 0, np.inf, np.einsum("ijk,ijk->ij", points, points))


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` nearest vectors that a walk from `start` finds for each query, nearest first, with squared distances.

    The nearest vectors whose links weren't followed yet are always next, a few
    at a time; the walk ends when all in view were followed.
    """
    n, steps = len(queries), min(STEPS, width)
    near = np.full((n, width), -1)
    near[:, 0] = start
    away = distances(vectors, queries, near)
    followed = near < 0
    seen = np.zeros((n, len(links) + 1), bool)
    seen[:, -1] = True  # where -1 points
    seen[np.arange(n), start] = True
    going = np.arange(n)
    while len(going):
        rows = going[:, None]
        at = np.argsort(followed[going], axis=1, kind="stable")[:, :steps]
        new = np.where(followed[rows, at][:, :, None], -1, links[near[rows, at]]).reshape(len(going), -1)
        followed[rows, at] = True
        new[seen[rows, new]] = -1
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[rows, new] = True
        new = new[:, (new >= 0).any(0)]
        all_away = np.concatenate([away[going], distances(vectors, queries[going], new)], axis=1)
        order = np.argsort(all_away, axis=1)[:, :width]
        near[going] = np.take_along_axis(np.concatenate([near[going], new], axis=1), order, 1)
        followed[going] = np.take_along_axis(np.concatenate([followed[going], new < 0], axis=1), order, 1)
        away[going] = np.take_along_axis(all_away, order, 1)
        going = going[~followed[going].all(1)]
    return near, away


def spread_out(vectors: np.ndarray, near: np.ndarray, away: np.ndarray, most: int) -> np.ndarray:
    """Pick `most` of each row's vectors, given nearest first: those nearer to the row's own than to one picked before, then others."""
    points = vectors[near]
    lengths = np.einsum("ijk,ijk->ij", points, points)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    picked = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        hidden = (picked & (between[:, k] < away[:, k, None])).any(1)
        picked[:, k] = ~hidden & (near[:, k] >= 0) & (picked.sum(1) < most)
    order = np.argsort(np.where(picked, 0, np.where(near < 0, 2, 1)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1)


def link_back(vectors: np.ndarray, links: np.ndarray, own: np.ndarray, chosen: np.ndarray) -> None:
    """Give the chosen neighbours links to `own` as well; those with too many keep a choice."""
    width = links.shape[1]
    to, back = chosen.ravel(), np.repeat(own, chosen.shape[1])
    to, back = to[to >= 0], back[to >= 0]
    gap = ((vectors[to] - vectors[back]) ** 2).sum(1)
    order = np.lexsort((gap, to))
    to, back = to[order], back[order]
    nodes, counts = np.unique(to, return_counts=True)
    place = runs(counts)
    nearest = place < width  # more than a vector can hold are no use
    offered = np.full((len(nodes), width), -1)
    offered[np.repeat(np.arange(len(nodes)), counts)[nearest], place[nearest]] = back[nearest]
    every = np.concatenate([links[nodes], offered], axis=1)
    full = (every >= 0).sum(1) > width
    loose = every[~full]
    links[nodes[~full]] = np.take_along_axis(loose, np.argsort(loose < 0, axis=1, kind="stable")[:, :width], 1)
    for low in range(0, int(full.sum()), TOGETHER):
        some = np.flatnonzero(full)[low : low + TOGETHER]
        away = distances(vectors, vectors[nodes[some]], every[some])
        order = np.argsort(away, axis=1, kind="stable")
        near, away = np.take_along_axis(every[some], order, 1), np.take_along_axis(away, order, 1)
        links[nodes[some]] = spread_out(vectors, near, away, width)


def build(vectors: np.ndarray) -> Graph:
    """Link all vectors, which should be distinct and in no particular order.

    A layer begins with the vectors and links of the layer above; the others are
    linked a few at a time, to those before them and to each other.
    """
    sizes = [len(vectors)]
    while sizes[-1] > LAYER_SHARE * LINKS:
        sizes.append(sizes[-1] // LAYER_SHARE)
    graph = Graph(vectors, [])
    for size in reversed(sizes):
        width = 2 * LINKS if size == len(vectors) else LINKS
        links, done = np.full((size, width), -1), 0
        if graph.layers:
            done = len(graph.layers[-1])
            links[:done, :LINKS] = graph.layers[-1]
        while done < size:
            own = np.arange(done, min(size, done + min(TOGETHER, max(done, LINKS))))
            fellows = np.broadcast_to(own, (len(own), len(own)))
            near, away = np.where(np.eye(len(own), dtype=bool), -1, fellows), None
            if done:
                found, _ = walk(vectors, links, vectors[own], entry(graph, vectors[own]), BUILD_WIDTH)
                near = np.concatenate([near, found], axis=1)
            away = distances(vectors, vectors[own], near)
            order = np.argsort(away, axis=1, kind="stable")[:, :BUILD_WIDTH]
            near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
            chosen = spread_out(vectors, near, away, LINKS)
            links[own, : chosen.shape[1]] = chosen
            link_back(vectors, links, own, chosen)
            done += len(own)
        graph.layers.append(links)
    return graph


def entry(graph: Graph, queries: np.ndarray, layers: int | None = None) -> np.ndarray:
    """The vector from which each query's walk below the first `layers` layers (all, if None) starts."""
    at = np.zeros(len(queries), np.int64)
    for links in graph.layers[:layers]:
        at = walk(graph.vectors, links, queries, at, 1)[0][:, 0]
    return at


def search(graph: Graph, queries: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the k nearest vectors found for each query, nearest first; -1 where there are fewer."""
    found = []
    for low in range(0, len(queries), TOGETHER):
        some = queries[low : low + TOGETHER]
        near, _ = walk(graph.vectors, graph.layers[-1], some, entry(graph, some, -1), max(SEARCH_WIDTH, k))
        found.append(near[:, :k])
    return np.concatenate(found) if found else np.zeros((0, k), np.int64)


def store(shard: int, rows: pa.Table) -> pa.Table:
    """The graph over a shard's rows (order, vector, ids) as one row: float64 vectors, int32 links, and the ids with the vector of each."""
    rows = rows.sort_by("order")
    vectors, ids = matrix(rows.column("vector")).astype(np.float64), rows.column("ids").combine_chunks()
    graph = build(vectors.astype(np.float32))
    layers = [links.astype(np.int32).tobytes() for links in graph.layers]
    columns = [[shard], [vectors.shape[1]], [vectors.tobytes()], [layers], [ids.flatten()], [ids.value_parent_indices()]]
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["shard", "size", "vectors", "layers", "ids", "owners"]
    return pa.table([pa.array([x[0].to_pylist() if isinstance(x[0], pa.Array) else x[0]], kind) for x, kind in zip(columns, kinds)], names)


def nearest_in(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest ids that a stored shard gives for each query (vec_id, vector), with exact distances."""
    row = shard.to_pylist()[0]
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["size"])
    counts = [len(vectors)]
    while len(counts) < len(row["layers"]):
        counts.append(counts[-1] // LAYER_SHARE)
    layers = [np.frombuffer(x, np.int32).reshape(n, -1) for x, n in zip(row["layers"], reversed(counts))]
    ids, owners = np.array(row["ids"], np.int64), np.array(row["owners"], np.int64)
    first, copies = np.searchsorted(owners, np.arange(len(vectors))), np.bincount(owners, minlength=len(vectors))
    own, of = matrix(queries.column("vector")).astype(np.float64), queries.column("vec_id").to_numpy()
    near = search(Graph(vectors.astype(np.float32), layers), own.astype(np.float32), k + 1)
    query, place = np.nonzero(near >= 0)
    node = near[query, place]
    score = np.sqrt(((own[query] - vectors[node]) ** 2).sum(1))
    times = copies[node]
    query, score, found = np.repeat(query, times), np.repeat(score, times), ids[np.repeat(first[node], times) + runs(times)]
    other = found != of[query]
    query, score, found = query[other], score[other], found[other]
    order = np.lexsort((found, score, query))
    order = order[runs(np.bincount(query, minlength=len(own))) < k]
    return pa.table([of[query[order]], found[order], score[order]], ["query_id", "vec_id", "score"])


def build_index(spark: SparkSession, rows: DataFrame, copies: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write the graphs of all shards of `rows` (vec_id, vector), and read them back.

    Equal vectors are one point of a graph, with the smallest `copies` ids.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.distinct().withColumn("_place", F.row_number().over(same)).where(F.col("_place") <= copies)
    points = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-points.count() // shard_rows))
    dealt = points.withColumn("order", F.xxhash64("ids")).withColumn("shard", F.pmod("order", F.lit(shards)).cast("int"))
    graphs = dealt.groupBy("shard").applyInArrow(lambda key, table: store(key[0].as_py(), table), INDEX)
    folder = new_work_dir(spark, "neighbour-graphs")
    graphs.write.parquet(folder)
    return spark.read.schema(INDEX).parquet(folder)


def nearest_by_distance(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """About the k nearest candidates of each query by Euclidean distance, other than its own vec_id.

    Both take vec_id and vector.  Vectors that are null, empty, all zero or hold
    null or non-finite components, those of another length than most, and rows
    without vec_id take no part; repeated rows count once.  Returns query_id, rank
    (from 1), vec_id and score, the exact distance; ties go to the smaller vec_id.
    Every shard of the index answers all queries, in blocks.
    """
    taking_part = "vec_id is not null and exists(vector, x -> x <> 0)"
    candidates = usable_vectors(candidates.where(taking_part), "vector").select("vec_id", "vector")
    size = candidates.select(F.size("vector")).first()
    queries = queries.where(taking_part).where(F.size("vector") == F.lit(size[0] if size else 0)).select("vec_id", "vector").distinct()
    queries = usable_vectors(queries, "vector")
    index = build_index(spark, candidates, k + 1)
    last_shard, blocks = index.agg(F.max("shard")).first()[0] or 0, max(1, -(-queries.count() // QUERY_ROWS))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(shard) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return nearest_in(shard, queries, k)

    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(answer, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Approximate nearest neighbours with a robust-pruned directed graph per shard.

Vectors are dealt to shards at random.  Each shard gets a graph whose edges are
found by greedy searches and thinned by relaxed distance pruning, which keeps
long edges in different directions.  Every query walks the graph of every shard
with a beam, and the best of all shards are merged.

The largest inner product is looked for.  Within a shard, one more coordinate
brings all vectors to the same length, which turns it into the least distance.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.session import materialise

#: Edges per vector, beam of the searches that build the graph, and relaxation of the pruning.
DEGREE, BUILD_BEAM, RELAXATION = 32, 64, 1.2
#: Beam entries whose neighbours are looked at together.
WIDTH = 4


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for all queries in step; returns the beam (positions, squared distances), nearest first.

    A short beam is padded with position -1 at infinite distance.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    found = np.full((n, beam), -1)
    near = np.full((n, beam), np.inf, np.float32)
    found[:, 0], near[:, 0] = start, ((queries - vectors[start]) ** 2).sum(1)
    opened = np.ones((n, beam), bool)
    opened[:, 0] = False
    met = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for missing edges
    met[:, start] = met[:, -1] = True
    while True:
        pick = np.argsort(np.where(opened, np.inf, near), axis=1, kind="stable")[:, :WIDTH]
        live = ~opened[rows, pick]
        if not live.any():
            return found, near
        busy = live.any(1)
        at, pick, live = np.flatnonzero(busy)[:, None], pick[busy], live[busy]
        opened[at, pick] = True
        next_ = np.where(live[:, :, None], graph[found[at, pick]], -1).reshape(len(at), -1)
        next_[met[at, next_]] = -1
        next_.sort(axis=1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        met[at, next_] = True
        apart = vectors[next_] - queries[at]
        distance = np.where(next_ >= 0, np.einsum("ijk,ijk->ij", apart, apart), np.inf).astype(np.float32)
        all_found, all_near = np.hstack([found[at[:, 0]], next_]), np.hstack([near[at[:, 0]], distance])
        all_opened = np.hstack([opened[at[:, 0]], next_ < 0])
        order = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
        take = np.arange(len(at))[:, None]
        found[at[:, 0]], near[at[:, 0]], opened[at[:, 0]] = all_found[take, order], all_near[take, order], all_opened[take, order]


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose up to DEGREE edges for each point: the nearest candidate stays and removes those that are much nearer to it."""
    candidates = np.sort(np.where(candidates == points[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    apart = vectors[candidates] - vectors[points][:, None]
    distance = np.where(candidates >= 0, np.einsum("ijk,ijk->ij", apart, apart), np.inf)
    order = np.argsort(distance, axis=1, kind="stable")[:, : 3 * DEGREE]
    rows = np.arange(len(points))
    candidates, distance = candidates[rows[:, None], order], distance[rows[:, None], order]
    others, edges = vectors[candidates], np.full((len(points), DEGREE), -1)
    for slot in range(DEGREE):
        best = np.argmin(distance, axis=1)
        live = np.isfinite(distance[rows, best])
        if not live.any():
            break
        edges[live, slot] = candidates[live, best[live]]
        apart = others - others[rows, best][:, None]
        between = np.einsum("ijk,ijk->ij", apart, apart)
        distance[(RELAXATION**2 * between <= distance) & live[:, None]] = np.inf
        distance[rows, best] = np.inf
    return edges


def build_graph(vectors: np.ndarray, seed: int = 0, block: int = 1024) -> tuple[np.ndarray, int]:
    """Edges (-1 where a vector has fewer than DEGREE) and the position where searches start."""
    random = np.random.default_rng(seed)
    n = len(vectors)
    start = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    graph = random.integers(0, n, (n, DEGREE))
    for at in np.array_split(random.permutation(n), -(-n // block)):
        near, _ = beam_search(vectors, graph, start, vectors[at], BUILD_BEAM)
        graph[at] = prune(vectors, at, np.hstack([near, graph[at]]))
        # Edges back, so that the new neighbours can be reached from both sides.
        source, target = np.repeat(at, DEGREE), graph[at].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first, many = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(ends), min(int(many.max(initial=0)), 2 * DEGREE)), -1)
        slot = np.arange(len(target)) - np.repeat(first, many)
        fits = slot < back.shape[1]
        back[np.repeat(np.arange(len(ends)), many)[fits], slot[fits]] = source[fits]
        graph[ends] = prune(vectors, ends, np.hstack([graph[ends], back]))
    return graph.astype(np.int32), start


def levelled(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate that makes them equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def _index_shard(group: pa.Table) -> pa.Table:
    """One row that holds a shard: ids, vectors, edges and the start of searches."""
    group = group.sort_by([("first_id", "ascending")])
    vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
    graph, start = build_graph(levelled(vectors))
    shard = group["shard"][0].as_py()
    return pa.table({"shard": [shard], "ids": [group["ids"].to_pylist()], "vectors": [vectors.tobytes()], "graph": [graph.tobytes()], "start": [start]}, schema=INDEX)


INDEX = pa.schema([("shard", pa.int64()), ("ids", pa.list_(pa.list_(pa.int64()))), ("vectors", pa.binary()), ("graph", pa.binary()), ("start", pa.int64())])
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _searcher(k: int, beam: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not index.num_rows or not queries.num_rows:
            return FOUND.empty_table()
        ids = index["ids"][0].as_py()
        vectors = np.frombuffer(index["vectors"][0].as_buffer(), np.float64).reshape(len(ids), -1)
        graph = np.frombuffer(index["graph"][0].as_buffer(), np.int32).reshape(len(ids), -1)
        level, out = levelled(vectors), []
        query_ids, asked = queries["query_id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.float64)
        for at in range(0, len(asked), 1024):
            block = asked[at : at + 1024]
            length = np.maximum(np.sqrt((block**2).sum(1, keepdims=True)), 1e-300)
            # A query's length doesn't change its order; that of the vectors makes distances comparable.
            scaled = np.hstack([block / length * np.sqrt((level[0].astype(np.float64) ** 2).sum()), np.zeros((len(block), 1))])
            near, _ = beam_search(level, graph, index["start"][0].as_py(), scaled.astype(np.float32), min(beam, len(ids)))
            for query_id, query, found in zip(query_ids[at : at + 1024].tolist(), block, near):
                found = found[found >= 0]
                scores = np.einsum("ij,j->i", vectors[found], query)
                rows = [(-score, other) for i, score in zip(found.tolist(), scores.tolist()) for other in ids[i] if other != query_id]
                out += [(query_id, other, -score) for score, other in sorted(rows)[:k]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), FOUND.types)], schema=FOUND) if out else FOUND.empty_table()

    return search


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128, shard_size: int = 8192, query_block: int = 32_768
) -> DataFrame:
    """The k vectors with the largest inner product found for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id (long) and embedding (array of numbers); a query
    never finds its own id.  Scores are inner products of the original vectors
    in double precision; ties go to the smaller vec_id.

    Null and zero vectors, and those with null or non-finite components, take
    no part; nor do null ids, and vectors of another length than most.  Rows
    that repeat an id with the same vector count once.

    Equal vectors are one node of a graph with their k + 1 smallest ids, since
    no query can return more of them.  Queries reach the shards in blocks.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(numbers, lambda x: x != 0)
    clean = lambda frame: frame.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"))
    rows = clean(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    same_vector = Window.partitionBy("vector").orderBy("vec_id")
    # dense_rank keeps repeats of an id from using up the places.
    ranked = rows.where(F.size("vector") == size).withColumn("place", F.dense_rank().over(same_vector)).where(F.col("place") <= k + 1)
    shards = max(1, -(-total // shard_size))
    nodes = ranked.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    nodes = nodes.withColumn("first_id", F.col("ids")[0]).withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("long"))
    index = nodes.groupBy("shard").applyInArrow(_index_shard, "shard long, ids array<array<long>>, vectors binary, graph binary, start long")
    index = materialise(index, "vector_graphs")

    asked = clean(queries).where(F.size("vector") == size).dropDuplicates(["vec_id", "vector"]).withColumnRenamed("vec_id", "query_id")
    blocks = max(1, -(-asked.count() // query_block))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("long"))
    every_block, every_shard = (F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")) for n in (blocks, shards))
    left = index.withColumn("block", F.explode(every_block)).groupBy("shard", "block")
    right = asked.withColumn("shard", F.explode(every_shard)).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(_searcher(k, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

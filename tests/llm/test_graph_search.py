"""Graph search against brute force over all vectors."""

import numpy as np

from playledger.llm import graph_search

VECTORS = "vec_id long, embedding array<float>, label int"


def slow_neighbours(rows, query, k):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], np.float32).astype(np.float64)
    scores = matrix @ np.array(query[1], np.float32).astype(np.float64)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query[0]][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_recall_and_order(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(8, 24))
    rows = [(i, (centres[i % 8] + draw.normal(size=24)).tolist()) for i in range(3000)]
    # A large group of equal vectors, and one much longer than all others.
    rows += [(5000 + i, rows[0][1]) for i in range(200)] + [(9000, (10 * centres[0]).tolist())]
    bad = [(None, [1.0] * 24), (9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] + [1.0] * 23), (9005, [1.0])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in [*rows, *bad, rows[0]]], VECTORS)
    got = {}
    for r in graph_search.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=20, shard_size=1200).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    queries = [row for row in rows if row[0] % 20 == 0]
    assert set(got) == {i for i, _ in queries}
    hits = 0
    for query in queries:
        own = sorted(got[query[0]])
        assert [rank for rank, *_ in own] == list(range(1, 21))
        assert own == sorted(own, key=lambda x: (-x[2], x[1]))
        expected = slow_neighbours(rows, query, 20)
        hits += len({i for i, _ in expected} & {i for _, i, _ in own})
    assert hits >= 0.95 * 20 * len(queries)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.0, 1.0], 0)], VECTORS)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in graph_search.nearest_neighbours(few, few.where("vec_id = 1")).collect())
    assert got == [(1, 1, 2, 1.0), (1, 2, 3, 0.0)]
    none = spark.createDataFrame([], VECTORS)
    assert graph_search.nearest_neighbours(none, none).count() == 0

"""Vector search against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from ridelake.llm import vector_search
from ridelake.llm.vector_search import build_index, search_index

COLUMNS = "vec_id long, embedding array<float>"


def _exact(rows, query, results):
    own = next(np.array(v, float) for i, v in rows if i == query)
    others = [(float(np.sqrt(((np.array(v, np.float32).astype(float) - own) ** 2).sum())), i) for i, v in rows if i != query]
    return [i for _, i in sorted(others)[:results]]


def test_most_of_the_nearest_vectors_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 700)
    random = np.random.default_rng(5)
    rows = [(k, v.tolist()) for k, v in enumerate(random.normal(size=(2000, 24)).astype(np.float32))]
    vectors = spark.createDataFrame(rows, COLUMNS)
    index = build_index(vectors).checkpoint()
    assert index.count() == 3
    found = {}
    for row in search_index(index, vectors.where("vec_id % 40 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    right = [len(set(found[q]) & set(_exact(rows, q, 10))) for q in range(0, 2000, 40)]
    assert sum(right) >= 0.95 * 500 and all(len(f) == 10 for f in found.values())


def test_copies_ties_and_vectors_that_take_no_part(spark):
    # Made up for the test: a large group of copies, and broken vectors.
    copies = [(k, [1.0, 2.0]) for k in range(100, 400)]
    rows = [(1, [1.0, 3.0]), (2, [1.0, 1.0]), (3, [5.0, 5.0]), (10, [2.0, 4.0, 6.0]), (11, [2.0, 4.0, 5.0])]
    broken = [(4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 2.0]), (9, [])]
    vectors = spark.createDataFrame(copies + rows + broken, COLUMNS)
    found = search_index(build_index(vectors), vectors, results=5).orderBy("query_id", "rank").collect()
    by_query = {}
    for query, rank, vec_id, score in found:
        by_query.setdefault(query, []).append((rank, vec_id, score))
    assert set(by_query) == {k for k, _ in copies + rows}
    assert by_query[101] == [(1, 100, 0.0), (2, 102, 0.0), (3, 103, 0.0), (4, 104, 0.0), (5, 105, 0.0)]
    assert [v for _, v, _ in by_query[1]] == [100, 101, 102, 103, 104]
    # Vectors are compared with those of their own length.
    assert by_query[10] == [(1, 11, 1.0)]


def test_empty_tables_and_bad_parameters(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0])], COLUMNS)
    nothing = vectors.limit(0)
    assert search_index(build_index(nothing), vectors).collect() == []
    assert search_index(build_index(vectors), nothing).collect() == []
    with pytest.raises(ValueError):
        search_index(build_index(vectors), vectors, results=0)

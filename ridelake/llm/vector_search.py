"""Approximate nearest neighbours of vectors, by Euclidean distance.

The vectors are dealt into shards of bounded size, and each shard gets a directed
graph of its own.  Every vertex looks for neighbours with a greedy search over the
links there are so far; of what the search meets, robust pruning keeps the close ones
that no kept one already leads to, with some slack, so that long links survive.
Searches walk that graph with a beam of the closest vertices seen.  A query visits
every shard, and the shards' findings are merged.

Equal vectors are one vertex.  A vertex carries only as many of its ids as a search
can return, the smallest ones, so very many copies of a vector cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vertices of one shard, at most about this many.
SHARD_VECTORS = 8192
#: Links per vertex.
LINKS = 32
#: Vertices a greedy search keeps in view while the graph is built, and in a query.
BUILD_BEAM = 64
QUERY_BEAM = 128
#: A neighbour is dropped if a closer one is nearer to it by this factor.
SLACK = 1.2
#: Results a search can be asked for, at most.
MOST_RESULTS = 100
#: Queries that travel together.
QUERY_BLOCK = 2048
#: Searches that run side by side in one task.
SIDE_BY_SIDE = 512


def _distances(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query (a row) to its own candidates."""
    away = points[ids] - queries[:, None, :]
    return np.einsum("qcd,qcd->qc", away, away)


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` closest vertices that each query meets, and their squared distances, nearest first.

    ``links`` has a row of neighbours per vertex, a vertex's own number standing for
    none; vertex 0 is where searches start.  Missing results are -1.
    """
    count, many = len(queries), np.arange(len(queries))
    ids = np.full((count, beam), -1, np.int64)
    found = np.full((count, beam), np.inf, points.dtype)
    fresh = np.zeros((count, beam), bool)
    ids[:, 0], fresh[:, 0] = 0, True
    found[:, 0] = _distances(points, ids[:, :1], queries)[:, 0]
    seen = np.zeros((count, len(points)), bool)
    seen[:, 0] = True
    while len(active := many[fresh.any(axis=1)]):
        # Entries are sorted, so the first fresh one is the closest.
        place = fresh[active].argmax(axis=1)
        fresh[active, place] = False
        near = links[ids[active, place]]
        known = seen[active[:, None], near]
        seen[active[:, None], near] = True
        distance = _distances(points, near, queries[active])
        distance[known] = np.inf
        all_ids = np.concatenate([ids[active], near], axis=1)
        all_found = np.concatenate([found[active], distance], axis=1)
        all_fresh = np.concatenate([fresh[active], ~known], axis=1)
        order = np.argsort(all_found, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(all_found, order, 1)
        ids[active] = np.take_along_axis(all_ids, order, 1)
        fresh[active] = np.take_along_axis(all_fresh, order, 1) & np.isfinite(found[active])
    ids[~np.isfinite(found)] = -1
    return ids, found


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, links: int) -> np.ndarray:
    """Up to ``links`` diverse neighbours for each vertex of ``own``; its own number fills the rest.

    ``candidates`` has a row per vertex; -1, repeats and the vertex itself are ignored.
    """
    rows = np.arange(len(own))
    order = np.sort(candidates, axis=1)
    order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
    order[order == own[:, None]] = -1
    distance = _distances(points, order, points[own])
    distance[order < 0] = np.inf
    by = np.argsort(distance, axis=1, kind="stable")
    order, distance = np.take_along_axis(order, by, 1), np.take_along_axis(distance, by, 1)
    vectors = points[order]
    square = np.einsum("qcd,qcd->qc", vectors, vectors)
    between = square[:, :, None] + square[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    open_ = np.isfinite(distance)
    kept = np.repeat(own[:, None], links, axis=1)
    for k in range(links):
        left = open_.any(axis=1)
        if not left.any():
            break
        pick = open_.argmax(axis=1)
        kept[left, k] = order[rows, pick][left]
        open_[rows, pick] = False
        open_ &= SLACK**2 * between[rows, pick] > distance
    return kept


def _linked_back(points: np.ndarray, links: np.ndarray, own: np.ndarray) -> None:
    """Add the way back for every link of ``own``; vertices that then have too many are pruned."""
    source, target = np.repeat(own, links.shape[1]), links[own].ravel()
    real = source != target
    source, target = source[real], target[real]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    heads = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
    if not len(target):
        return
    length = np.diff(np.append(heads, len(target)))
    place = np.arange(len(target)) - np.repeat(heads, length)
    # Few vertices get very many links at a time; those are pruned in steps.
    for low in range(0, int(length.max()), links.shape[1]):
        step = (place >= low) & (place < low + links.shape[1])
        several, row = np.unique(target[step], return_inverse=True)
        more = np.full((len(several), links.shape[1]), -1)
        more[row, place[step] - low] = source[step]
        for k in range(0, len(several), SIDE_BY_SIDE):
            part = slice(k, k + SIDE_BY_SIDE)
            both = np.concatenate([links[several[part]], more[part]], axis=1)
            links[several[part]] = robust_prune(points, several[part], both, links.shape[1])


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of every vertex; vertex 0 should lie near the middle of the points."""
    count = len(points)
    random = np.random.default_rng(count)
    width = min(LINKS, max(count - 1, 1))
    links = random.integers(0, count, (count, width))
    for start in range(0, count, SIDE_BY_SIDE):
        own = np.arange(start, min(start + SIDE_BY_SIDE, count))
        met, _ = beam_search(points, links, points[own], min(BUILD_BEAM, count))
        links[own] = robust_prune(points, own, np.concatenate([met, links[own]], axis=1), width)
        _linked_back(points, links, own)
    return links


def _usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _centred(vectors: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Vectors as single-precision numbers to find a way by: seen from the first vertex, in units of the farthest."""
    scale = np.abs(exact - exact[0]).max() or 1.0
    return np.clip((vectors - exact[0]) / scale, -1e15, 1e15).astype(np.float32)


def build_index(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A searchable index: one row per shard with its vectors, their ids and the links.

    Vectors that are NULL, all zero, or hold NULL or non-finite components take no
    part.  Vectors of different lengths lie in different shards.  Write the result
    to a table to search it more than once.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    ).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    # Spark drops the higher ranks before the exchange, so copies don't gather in one task.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= MOST_RESULTS + 1)
    points = rows.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    dealt = points.select(
        F.size("vector").alias("dims"),
        F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(shards)).alias("shard"),
        "vector",
        "ids",
        F.element_at("ids", 1).alias("first"),
    )

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        dims, shard = key[0].as_py(), key[1].as_py()
        table = table.combine_chunks().sort_by([("first", "ascending")])
        exact = _matrix(table.column("vector"), dims)
        # Searches start at the vector nearest to the middle.
        middle = int(np.argmin(((exact - exact.mean(axis=0)) ** 2).sum(axis=1)))
        order = np.concatenate([[middle], np.delete(np.arange(len(exact)), middle)])
        exact, table = exact[order], table.take(pa.array(order))
        ids = table.column("ids").combine_chunks()
        blobs = (
            exact.tobytes(),
            build_graph(_centred(exact, exact)).astype("<i4").tobytes(),
            ids.flatten().to_numpy().astype("<i8").tobytes(),
            np.diff(ids.offsets.to_numpy()).astype("<i4").tobytes(),
        )
        return pa.table(
            [pa.array([dims], pa.int32()), pa.array([shard], pa.int64()), *(pa.array([b], pa.binary()) for b in blobs)],
            ["dims", "shard", "vectors", "links", "ids", "copies"],
        )

    return dealt.groupBy("dims", "shard").applyInArrow(
        build, "dims int, shard long, vectors binary, links binary, ids binary, copies binary"
    )


def _search_shards(batches: Iterator[pa.RecordBatch], results: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            exact = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
            points = _centred(exact, exact)
            links = np.frombuffer(row["links"], "<i4").reshape(len(exact), -1)
            ids, copies = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["copies"], "<i4")
            first = np.cumsum(copies) - copies
            queries = np.array([q["vector"] for q in row["queries"]])
            for k in range(0, len(queries), SIDE_BY_SIDE):
                part = queries[k : k + SIDE_BY_SIDE]
                beam = min(max(QUERY_BEAM, 2 * results), len(exact))
                met, _ = beam_search(points, links, _centred(part, exact), beam)
                out = []
                for query, vector, near in zip(row["queries"][k : k + SIDE_BY_SIDE], part, met):
                    near = near[near >= 0]
                    distance = np.sqrt(((exact[near] - vector) ** 2).sum(axis=1))
                    many = copies[near]
                    at = np.repeat(first[near] - (np.cumsum(many) - many), many) + np.arange(many.sum())
                    found, distance = ids[at], np.repeat(distance, many)
                    other = found != query["id"]
                    found, distance = found[other], distance[other]
                    best = np.lexsort((found, distance))[:results]
                    out.append((np.full(len(best), query["id"]), found[best], distance[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def search_index(
    index: DataFrame, queries: DataFrame, results: int = 10, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank from 1, vec_id, score.

    ``score`` is the exact Euclidean distance; ties go to the smaller id.  A query does
    not find the row with its own id.  Queries whose vectors can't take part in an index
    (see :func:`build_index`) return nothing.
    """
    if not 0 < results <= MOST_RESULTS:
        raise ValueError(f"results must be between 1 and {MOST_RESULTS}")
    asked = queries.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    blocks = F.lit(max(1, -(-asked.count() // QUERY_BLOCK)))
    packed = (
        asked.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), blocks).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    )
    # Every block of queries is sent to every shard.
    last = index.agg(F.max("shard")).first()[0] or 0
    sent = packed.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    found = (
        index.join(sent.select("dims", "shard", "queries"), ["dims", "shard"])
        .mapInArrow(lambda rows: _search_shards(rows, results), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= results)
    return ranked.select("query_id", "rank", "vec_id", "score")


def vector_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, over the whole ``embeddings`` table."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = build_index(vectors).checkpoint()
    return search_index(index, vectors.where("vec_id % 100 = 0"))

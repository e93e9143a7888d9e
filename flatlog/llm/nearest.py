"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that serve as pivots.
PIVOTS = 256
#: Queries sent to all tasks at once; more are searched pass by pass.
QUERIES_PER_PASS = 16_384
#: Queries and vectors whose scores are computed at once.
QUERY_SLICE, ANNULUS = 1024, 512


def _matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def build_index(vectors: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The vectors by nearest pivot and distance to it, in that order; the pivots' ids and vectors.

    Rows are ranged by pivot, distance and id, so that neither a popular pivot nor many equal
    vectors fill one partition.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([row.vector for row in chosen], np.float64).reshape(len(chosen), -1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = _matrix(batch.column("vector"))
                squares = _squared_distances(own, pivots)
                nearest = squares.argmin(axis=1)
                distance = np.sqrt(squares[np.arange(len(own)), nearest])
                columns = [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "pivot", "distance"])

    keyed = vectors.mapInArrow(assign, "vec_id bigint, vector array<bigint>, pivot int, distance double")
    order = ["pivot", "distance", "vec_id"]
    index = keyed.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    return index, np.array([row.vec_id for row in chosen], np.int64), pivots


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T).clip(0)


class _Best:
    """The k best rows found so far for each query, and the score that a better one must reach."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.query, self.vec_id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        query, vec_id = np.concatenate([self.query, query]), np.concatenate([self.vec_id, vec_id])
        score = np.concatenate([self.score, score])
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        keep = rank < self.k
        self.query, self.vec_id, self.score = query[keep], vec_id[keep], score[keep]


def _search_pass(index: DataFrame, ids: np.ndarray, queries: np.ndarray, pivot_ids, pivots, k: int) -> DataFrame:
    """The k best rows of each partition for each query, as far as they can be among the k best of all."""
    # The pivots are rows themselves, so a query's k-th best pivot bounds its k-th best row.
    floor = np.full(len(ids), -np.inf)
    scores = queries @ pivots.T
    scores[ids[:, None] == pivot_ids] = -np.inf
    if scores.shape[1] >= k:
        floor = np.partition(scores, -k, axis=1)[:, -k]
    sent = index.sparkSession.sparkContext.broadcast((ids, queries, floor, pivots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, floor, pivots = sent.value
        best = _Best(len(ids), k, floor)
        norms = (queries**2).sum(axis=1)
        largest = np.sqrt(norms.max())
        for batch in batches:
            vec_ids = batch.column("vec_id").to_numpy()
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            vectors = _matrix(batch.column("vector"))
            squares = (vectors**2).sum(axis=1)
            for pivot_start, pivot_end in _runs(pivot):
                to_pivot = np.sqrt(_squared_distances(queries, pivots[pivot[pivot_start]][None])[:, 0])
                for start in range(pivot_start, pivot_end, ANNULUS):
                    end = min(start + ANNULUS, pivot_end)
                    # No row of the annulus is nearer to the query than its inner or outer edge.
                    gap = np.maximum(to_pivot - distance[end - 1], distance[start] - to_pivot).clip(0)
                    most = (norms + squares[start:end].max() - gap**2) / 2
                    active = np.flatnonzero(most * (1 + 1e-9) + 1 >= best.floor)
                    exact = largest * np.sqrt(squares[start:end].max()) < 2**52
                    kind = np.float64 if exact else np.int64
                    rows = vectors[start:end].astype(kind)
                    for i in range(0, len(active), QUERY_SLICE):
                        part = active[i : i + QUERY_SLICE]
                        found = queries[part].astype(kind) @ rows.T
                        hit = (found >= best.floor[part][:, None]) & (ids[part][:, None] != vec_ids[start:end])
                        query, row = np.nonzero(hit)
                        if len(query):
                            best.add(part[query], vec_ids[start + row], found[query, row].astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids[best.query], best.vec_id, best.score)], ["query_id", "vec_id", "score"]
        )

    return index.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return zip(starts.tolist(), [*starts[1:].tolist(), len(values)], strict=True)


def top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """For each row for which ``is_query`` (SQL) holds, the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and there are fewer
    rows if there are fewer others.  Rows with a null id, vector or component take no part;
    of rows with the same id the smallest vector counts; shorter vectors are filled up with 0.

    Every query is compared with all rows, a bounded number of queries per pass over the index.
    Annuli around a pivot that the triangle inequality excludes are skipped.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.where(usable).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("vector").alias("vector"))
    length = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not length:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    fill = F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat(F.col("vector").cast("array<bigint>"), fill))
    index, pivot_ids, pivots = build_index(vectors)

    queries = index.where(is_query).select("vec_id", "vector")
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    found = []
    for n in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n).collect()
        if rows:
            matrix = np.array([row.vector for row in rows], np.float64)
            found.append(_search_pass(index, np.array([row.vec_id for row in rows]), matrix, pivot_ids, pivots, k))
    if not found:
        return index.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

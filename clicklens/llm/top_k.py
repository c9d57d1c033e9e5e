"""Exact top-k search by inner product that skips blocks of rows by their bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import written

#: Rows per block, and queries sent to all tasks at once.
BLOCK = 256
QUERIES = 20_000

_NONE = np.iinfo(np.int64).min


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond a long's range they stay at its ends."""
    most = int(np.abs(a.astype(np.float64)).max(initial=0)) * int(np.abs(b.astype(np.float64)).max(initial=0)) * max(a.shape[1], 1)
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if most < 1 << 62:
        return a @ b.T
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


class Best:
    """The best rows so far of queries whose vectors have one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), _NONE, np.int64)
        self.found = np.zeros((len(ids), k), np.int64)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in rows: each query visits blocks from the highest bound down.

        A block's bound sums, over all components, the most that any value
        in the block can add. A query stops once the next bound is below its
        k-th best score; equal bounds may still hold a tie with a smaller id.
        """
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        begins = np.arange(0, len(ids), BLOCK)
        high, low = np.maximum.reduceat(vectors, begins), np.minimum.reduceat(vectors, begins)
        bounds = np.maximum(self.vectors, 0).astype(float) @ high.T.astype(float) + np.minimum(self.vectors, 0).astype(float) @ low.T.astype(float)
        bounds += np.abs(bounds) * 1e-9 + 1
        visits = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(self.ids))
        for turn in range(len(begins)):
            blocks = visits[active, turn]
            going = bounds[active, blocks] >= self.scores[active, -1]
            active, blocks = active[going], blocks[going]
            if not len(active):
                return
            for block in np.unique(blocks):
                begin = begins[block]
                self._score(active[blocks == block], ids[begin : begin + BLOCK], vectors[begin : begin + BLOCK])

    def _score(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = _products(self.vectors[queries], vectors)
        scores[self.ids[queries, None] == ids] = _NONE
        better = (scores >= self.scores[queries, -1:]).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        found = np.concatenate([self.found[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        best = np.lexsort((found, -scores.astype(np.float64) if np.abs(scores[scores > _NONE]).max(initial=0) < 1 << 53 else ~scores), axis=-1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.found[queries] = np.take_along_axis(found, best, axis=1)


def _matrices(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each vector length."""
    ids = batch["id"].to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch["id"].to_numpy()
    column = batch["vector"].combine_chunks() if isinstance(batch, pa.Table) else batch["vector"]
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield ids[own], column.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), size)


def _searched(queries: pa.Table, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {vectors.shape[1]: Best(ids, vectors, k) for ids, vectors in _matrices(queries)}
        for batch in batches:
            for ids, vectors in _matrices(batch):
                if vectors.shape[1] in best:
                    best[vectors.shape[1]].search(ids, vectors)
        for own in best.values():
            row, place = np.nonzero(own.scores > _NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.ids[row]), pa.array(own.found[row, place]), pa.array(own.scores[row, place])],
                ["query_id", "id", "score"],
            )

    return search


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    Both tables have ``id`` (a whole number) and ``vector`` (whole numbers).
    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to
    the smaller id, and a query with fewer partners returns them all. A
    query's own id is no partner. Rows with a null id, vector or component
    take no part, and only vectors of equal length meet. Queries go to the
    tasks in blocks of bounded size, each against all rows. A block's result
    is written before the next block is fetched.
    """
    whole = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    rows, queries = (df.where(whole).select("id", F.col("vector").cast("array<long>").alias("vector")) for df in (rows, queries))
    queries = queries.dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // QUERIES))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        part = written(rows.mapInArrow(_searched(own, k), "query_id long, id long, score long"), "nearest")
        found = part if found is None else found.unionByName(part)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

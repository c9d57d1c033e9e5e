"""Compress vectors to short codes: one codebook per part, learned by k-means.

A later round seldom changes a vector's nearest entry. Each vector therefore
keeps a bound: how near any other entry came when all were last compared, and
in which round that was. The codebooks of all rounds are kept, so the bound
shrinks only by how far entries have moved since that round in total, which
is less than the sum of their single moves. Only vectors whose own entry is
not clearly within the bound are compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import finite, matrix, written

PARTS = 16
#: Entries per codebook, at most 256.
ENTRIES = 64
ROUNDS = 2
#: Steps per unit that components are rounded down to.
SCALE = 256
#: Rounded components are held within this size, so that squared distances fit a long.
LARGEST = 1 << 26

STATE = "id {}, vector array<int>, code binary, error long, bound binary, stamp binary"


class Compressed(NamedTuple):
    """``codes`` has a row per vector; ``codebooks[part][entry]`` is an entry."""

    codes: DataFrame
    codebooks: np.ndarray


def _squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances from each row to each entry."""
    size = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * size * size * x.shape[1] < 1 << 53:
        x, entries = x.astype(float), entries.astype(float)
        return ((x**2).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries**2).sum(axis=1)).astype(np.int64)
    return np.stack([((x - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def _moves(history: list[np.ndarray]) -> np.ndarray:
    """For each past round, part and entry: how far any other entry has moved since, at most."""
    moved = np.sqrt(np.stack([((history[-1] - past).astype(float) ** 2).sum(axis=2) for past in history]))
    order = np.sort(moved, axis=2)
    second = order[:, :, -2:-1] if moved.shape[2] > 1 else np.zeros_like(moved)
    return np.where(moved == order[:, :, -1:], second, order[:, :, -1:]) if moved.shape[2] > 1 else second


def _assign(history: list[np.ndarray]):
    """Move every vector's parts to the nearest entries of the latest codebooks."""
    entries, moves, now = history[-1], _moves(history), len(history) - 1
    parts, _, width = entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], parts * width).astype(np.int64).reshape(-1, parts, width)
            shape, every = x.shape[:2], np.arange(parts)
            if "code" in batch.schema.names:
                code, stamp, bound = (
                    np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(shape).copy()
                    for name, kind in (("code", np.uint8), ("stamp", np.uint8), ("bound", np.float64))
                )
                error = ((x - entries[every, code]) ** 2).sum(axis=2)
                near = np.sqrt(error.astype(float))
                unsure = near * (1 + 1e-9) + 1e-6 >= bound - moves[stamp, every, code]
            else:
                code, stamp, bound = np.zeros(shape, np.uint8), np.zeros(shape, np.uint8), np.zeros(shape)
                error, unsure = np.zeros(shape, np.int64), np.ones(shape, bool)
            for part in every:
                rows = np.flatnonzero(unsure[:, part])
                distances = _squared(x[rows, part], entries[part])
                best = distances.argmin(axis=1)
                own = np.arange(len(rows)), best
                code[rows, part], error[rows, part], stamp[rows, part] = best, distances[own], now
                distances = distances.astype(float)
                distances[own] = np.inf
                bound[rows, part] = np.sqrt(distances.min(axis=1))
            state = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (code, bound, stamp)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], state[0], pa.array(error.sum(axis=1)), *state[1:]],
                ["id", "vector", "code", "error", "bound", "stamp"],
            )

    return assign


def _sums(shape: tuple[int, int, int]):
    """Per entry and component, the sum over the parts assigned to it, and their number."""
    parts, entries, width = shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            x = matrix(batch["vector"], parts * width).astype(np.int64).reshape(-1, parts, width)
            code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(x.shape[:2])
            entry = np.arange(parts) * entries + code
            np.add.at(total, entry, np.concatenate([x, np.ones((*x.shape[:2], 1), np.int64)], axis=2))
        entry, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(place), pa.array(total[entry, place])], ["entry", "place", "total"])

    return sums


def _renewed(codebooks: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape
    sums = assigned.select("vector", "code").mapInArrow(_sums(codebooks.shape), "entry long, place long, total long")
    total = np.zeros((parts * entries, width + 1), np.int64)
    for entry, place, value in sums.groupBy("entry", "place").agg(F.sum("total")).collect():
        total[entry, place] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)


def compress(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> Compressed:
    """Learn codebooks from all vectors and give every vector its code.

    Components are multiplied by ``scale`` and rounded down. Codebooks start
    from the vectors with the smallest ids. Returns ``id``, ``code`` (a byte
    per part: the number of its nearest entry, ties to the lower one) and
    ``error`` (the squared distances to these entries, summed).

    Rows whose vector is null or holds null or non-finite components are left
    out. ``id`` may be a struct, to carry more columns along. A vector shorter than the longest counts as followed by zeros, as do
    all if the longest can't be cut evenly. Repeated rows get the same code,
    null ids sort first, other columns are not read, and an empty table gives
    no codes. Components beyond 2^26 after scaling count as that.
    """
    scaled = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    kept = df.where(finite(vector)).select(F.col(id).alias("id"), scaled.alias("vector"))
    width = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    first = matrix(kept.orderBy("id", "vector").limit(entries).toArrow()["vector"], parts * width).astype(np.int64)
    history = [first.reshape(-1, parts, width).transpose(1, 0, 2)]
    if not len(first):
        return Compressed(kept.select("id", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), history[0])
    schema = STATE.format(kept.schema["id"].dataType.simpleString())
    state = written(kept.mapInArrow(_assign(history), schema), "vector-codes")
    for _ in range(rounds):
        history.append(_renewed(history[-1], state))
        state = written(state.mapInArrow(_assign(history), schema), "vector-codes")
    return Compressed(state.select("id", "code", "error"), history[-1])

"""Tables written once to the shared work folder and read again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import new_work_dir

#: Keys with over one in so many of all rows are joined by broadcast; there are fewer than this.
HEAVY = 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: later steps read its files, also after an executor is lost."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables in which no group of equal keys is cut; the batches come sorted by key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        begin = int(np.searchsorted(keys, keys[-1]))
        if begin or (rest and rest[-1][key][-1].as_py() != keys[0]):
            if begin:
                rest.append(batch.slice(0, begin))
            yield pa.Table.from_batches(rest)
            rest = []
        rest.append(batch.slice(begin))
    if rest:
        yield pa.Table.from_batches(rest)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def with_key_facts(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of their key's row in ``facts``, if it has one.

    ``facts`` is stored, with distinct keys and the number of rows of each in
    ``count``. A few keys may hold most rows: those are looked up where the
    rows are, and only the others are shuffled. Rows without a key stay too.
    """
    total = facts.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    heavy = F.broadcast(facts.where(F.col(count) * HEAVY > total))
    usual = rows.where(F.col(key).isNotNull()).join(heavy.select(key), key, "left_anti")
    usual = usual.join(facts.where(F.col(count) * HEAVY <= total), key, "left")
    return rows.join(heavy, key).unionByName(usual).unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists as rows of ``width`` numbers; shorter lists are followed by zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def finite(vector: str) -> Column:
    """Whether a column of lists of numbers is there and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))

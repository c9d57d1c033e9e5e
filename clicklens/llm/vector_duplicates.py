"""Link vectors that point almost the same way, by Euclidean hashing.

Vectors of length one are projected on random directions, and the projections
are cut into steps. Vectors that agree in all steps of a table share a bucket,
and near vectors do so in at least one of several tables. Within buckets, exact
cosines decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import components
from clicklens.llm.tables import finite, group_bounds, matrix, whole_groups, with_key_facts, written
from clicklens.llm.words import mix

LEAST_COSINE = 0.95
#: Share of pairs at the least cosine that meet in a bucket; nearer pairs do so more often.
RECALL = 0.95
#: Unrelated vectors in a vector's bucket, on average.
STRANGERS = 0.5
#: Width of a step of the projections.
STEP = 2.0
#: Largest bucket compared at once; larger ones are compared block by block.
BLOCK = 1024


def _agree(distance: float) -> float:
    """Chance that the projections of two points at a distance fall in the same step."""
    ratio = STEP / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def plan(count: int, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Tables, and directions per table, for so many vectors."""
    directions = max(1, math.ceil(math.log(max(count / STRANGERS, 2)) / -math.log(_agree(math.sqrt(2)))))
    near = _agree(math.sqrt(2 - 2 * least_cosine)) ** directions
    return math.ceil(math.log(1 - recall) / math.log(1 - near)), directions


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Tables:
    """Random directions of several hash tables."""

    def __init__(self, tables: int, directions: int, width: int):
        random = np.random.default_rng(29)
        self.shape = tables, directions
        self.normals = np.rint(random.normal(size=(width, tables * directions)) * (1 << 16))
        self.shifts = random.uniform(0, STEP, tables * directions)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """A bucket number per row and table. Whole numbers keep it the same in every batch."""
        steps = np.floor((np.rint(units * (1 << 20)) @ self.normals / (1 << 36) + self.shifts) / STEP)
        steps = steps.astype(np.int64).view(np.uint64).reshape(len(units), *self.shape)
        out = mix(np.broadcast_to(np.arange(1, self.shape[0] + 1, dtype=np.uint64), steps.shape[:2]))
        for direction in range(self.shape[1]):
            out = mix(out + steps[:, :, direction])
        return out.view(np.int64)


def _hashed(tables: Tables, width: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = tables.buckets(unit(matrix(batch["vector"], width)))
            number = np.repeat(batch["number"].to_numpy(), buckets.shape[1])
            table = np.tile(np.arange(buckets.shape[1], dtype=np.int32), len(buckets))
            yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel()), pa.array(table), pa.array(number)], ["bucket", "own_table", "number"])

    return hashed


def _pairs(units: np.ndarray, bounds: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the same group with at least that cosine; groups of one size are compared together."""
    sizes = np.diff(bounds)
    found = [np.zeros((2, 0), np.int64)]
    for size in np.unique(sizes[sizes > 1]):
        begins = bounds[:-1][sizes == size]
        later = np.triu(np.ones((size, size), bool), 1)
        step = max(1, (1 << 21) // int(size * size))
        for at in range(0, len(begins), step):
            begin = begins[at : at + step]
            own = units[begin[:, None] + np.arange(size)]
            group, a, b = np.nonzero((own @ own.transpose(0, 2, 1) >= least_cosine) & later)
            found.append(np.stack([begin[group] + a, begin[group] + b]))
    return tuple(np.concatenate(found, axis=1))


def _compare(tables: Tables, width: int, least_cosine: float):
    """Per row, the vectors linked to it and the smallest number that it reaches in its bucket.

    A pair counts in the first table that brings it together.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, number, own_table, block, across, copies = (
                table[c].to_numpy() for c in ("node", "number", "own_table", "block", "across", "copies")
            )
            units = unit(matrix(table["vector"], width))
            a, b = _pairs(units, group_bounds(node), least_cosine)
            new = ~across[a] | (block[a] != block[b])
            a, b = a[new], b[new]
            buckets = tables.buckets(units)
            for earlier in range(int(own_table.max())):
                new = (buckets[a, earlier] != buckets[b, earlier]) | (own_table[a] <= earlier)
                a, b = a[new], b[new]
            links = np.zeros(len(node), np.int64)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = number.copy()
            while len(a):
                before = root.copy()
                np.minimum.at(root, a, root[b])
                np.minimum.at(root, b, root[a])
                if (before == root).all():
                    break
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (number, links, root)], ["number", "links", "root"])

    return compare


def _groups(buckets: DataFrame, block: int) -> DataFrame:
    """Members of buckets with several vectors; in a large bucket, each pair of blocks is a group."""
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    members = buckets.join(sizes, "bucket").select(
        "bucket", "own_table", "number", F.pmod(F.xxhash64("number"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    )
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return members.select(F.xxhash64("bucket", low, high).alias("node"), "own_table", "number", "block", (low < high).alias("across"))


def similar_vectors(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding",
    least_cosine: float = LEAST_COSINE, recall: float = RECALL, block: int = BLOCK,
) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group them.

    Returns one row per input row: the id, ``n_links`` (other rows linked to
    it directly), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row's own). Equal vectors always link. Others
    are found with a chance of at least ``recall``.

    Rows whose vector is null, all zero, empty, or holds null or non-finite
    components link with nothing. A vector shorter than the longest counts as
    followed by zeros. Rows that repeat an id are vectors of their own. A null
    id is never the smallest; such a row is kept if nothing else is in its
    group. Other columns are not read. An empty table gives an empty result.
    """
    usable = finite("vector") & F.exists("vector", lambda x: x != 0)
    # Two hashes tell vectors apart in tables of any size.
    same = F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    rows = df.select(F.col(id).alias("id"), F.col(vector).alias("vector")).withColumn("same", F.when(usable, same))
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")
    )
    distinct = written(distinct.withColumn("number", F.monotonically_increasing_id()), "distinct-vectors")
    count, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    tables = Tables(*plan(count, least_cosine, recall), width)
    buckets = distinct.select("number", "vector").mapInArrow(_hashed(tables, width), "bucket long, own_table int, number long")
    groups = _groups(written(buckets, "buckets"), block).join(distinct.select("number", "copies", "vector"), "number")
    compared = groups.repartition("node").sortWithinPartitions("node").mapInArrow(
        _compare(tables, width, least_cosine), "number long, links long, root long"
    )
    links = written(compared, "vector-links")
    roots = components(links.select(F.col("number").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "number")
    found = distinct.select("same", "number", "least", "copies").join(roots, "number", "left")
    found = found.join(links.groupBy("number").agg(F.sum("links").alias("links")), "number", "left")
    found = written(found.withColumn("root", F.coalesce("root", "number")).drop("number"), "linked-vectors")
    smallest = written(found.groupBy("root").agg(F.min("least").alias("component"), F.count(F.lit(1)).alias("members")), "groups")
    facts = with_key_facts(found.drop("least"), smallest, "root", "members")
    facts = written(facts.select("same", "copies", "links", "component"), "vector-facts")
    component = F.coalesce("component", "id")
    return with_key_facts(rows.select("id", "same"), facts, "same", "copies").select(
        F.col("id").alias(id),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )

"""Near-duplicate groups by a chosen-path similarity join.

Texts with equal shingle sets are first folded into one representative. Each
representative then walks down several trees: at a node it follows a few of
its minwise tokens, so similar texts keep meeting in the same nodes while
others part. Small nodes are compared exhaustively on whole shingle sets.
Large nodes branch further. Where texts stay together however often they
branch (they are alike in nearly everything), all texts of the node before
are searched by their rarest shingles, so no link is given up for size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import components
from clicklens.llm.tables import group_bounds, whole_groups, with_key_facts, written
from clicklens.llm.words import hash_words, mix, parts, shingles, small_batches

#: Words per shingle and the least similarity of a link, in hundredths.
WORDS = 5
ALIKE = 75
#: Minwise tokens per text, and trees that start from one each. Two texts at
#: the least similarity miss each other in all small nodes about twice in 100,000 cases.
TOKENS = 64
TREES = 16
#: Chance of following a token; a node has 1 / 0.7 children for each text.
FOLLOW = 1 / (0.7 * TOKENS)
#: Largest node that is compared at once, and levels added at a time to larger ones.
LEAF = 256
LEVELS = 2
#: Texts of which this share stays together at each level are too alike to part.
TOGETHER = 0.6
NODES = "node long, id long, parent long, above long"
#: Slots for counting the shingles of dense groups.
SLOTS = 1 << 18

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 64, TOKENS, dtype=np.uint64) | np.uint64(1)
_SALTS = _RANDOM.integers(0, 1 << 64, TOKENS, dtype=np.uint64)


def _sets(texts: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sets = []
    for begin, end in parts(texts):
        bounds, hashes = shingles(hash_words(texts.slice(begin, end - begin)), WORDS)
        sets += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return sets


def _minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[begin : begin + 4096, None] * _FACTORS + _SALTS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        keys, tokens, sizes = [], [], []
        for hashes in _sets(batch["text"]):
            sizes.append(len(hashes))
            with np.errstate(over="ignore"):
                sums = np.array([hashes.sum(), mix(hashes).sum()], np.uint64)
            keys.append(sums.tobytes() if len(hashes) else None)
            tokens.append(_minwise(hashes).tobytes() if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.binary())],
            ["id", "n_shingles", "set_key", "tokens"],
        )


def _branch(nodes: np.ndarray, tokens: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and nodes reached from the given nodes after some levels."""
    rows = np.arange(len(nodes))
    for _ in range(levels):
        at, follow = np.nonzero(mix(nodes[:, None] ^ _SALTS) < np.uint64(FOLLOW * (1 << 63) * 2))
        nodes = mix(nodes[at] + tokens[rows[at], follow] * _FACTORS[follow])
        rows = rows[at]
    return rows, nodes


def _nodes(levels: int, first: bool):
    """A function from texts' minwise tokens to the nodes they reach."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 512):
                batch = whole.slice(begin, 512)
                tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
                own = np.arange(len(tokens))
                if first:
                    own = np.repeat(own, TREES)
                    above = mix(tokens[:, :TREES] * _FACTORS[:TREES] + _SALTS[:TREES]).ravel()
                else:
                    above = batch["node"].to_numpy().view(np.uint64)
                rows, nodes = _branch(above, tokens[own], levels)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes.view(np.int64)),
                        *(batch[c].take(pa.array(own[rows])) for c in ("id", "size")),
                        pa.array(above[rows].view(np.int64)),
                    ],
                    ["node", "id", "parent", "above"],
                )

    return reach


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it reaches over links, by exact comparison."""
    sizes = np.array([len(s) for s in sets])
    both = np.zeros((len(sets), len(sets)))
    if len(sets) == 2:
        both[0, 1] = both[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = seen[column] > 1
        row, column = row[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        width = 1 << 14
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [begin, begin + width])
            part = np.zeros((len(sets), width), np.float32)
            part[row[a:b], column[a:b] - begin] = 1
            both += part @ part.T
    links = (100 * both >= ALIKE * (sizes[:, None] + sizes - both)) & (sizes[:, None] > 0) & (sizes > 0)
    np.fill_diagonal(links, True)
    root = np.arange(len(sets))
    while (new := np.where(links, root, len(sets)).min(axis=1)).tolist() != root.tolist():
        root = new
    return root


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from texts to the smallest id that they reach within a node."""
    for table in whole_groups(batches, "node"):
        sets = _sets(table["text"])
        ids, nodes = table["id"].to_numpy(), table["node"].to_numpy()
        roots = ids.copy()
        bounds = group_bounds(nodes)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            order = a + np.argsort(ids[a:b], kind="stable")
            roots[order] = ids[order[_linked([sets[i] for i in order])]]
        linked = ids != roots
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(roots[linked])], ["a", "b"])


def _compared(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the texts of each node of ``members`` (node, id)."""
    sorted_texts = members.join(texts, "id").select("node", "id", "text").repartition("node").sortWithinPartitions("node")
    return sorted_texts.mapInArrow(_compare, "a long, b long")


def _sizes(nodes: DataFrame) -> DataFrame:
    """Nodes with several texts; of small nodes with the same texts only one.

    Large ones all stay: any single one may end without branches.
    """
    sizes = (
        nodes.groupBy("node")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.min("id").alias("leader"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
            F.max("parent").alias("parent"),
            F.max("above").alias("above"),
        )
        .where("size > 1")
    )
    large = F.when(F.col("size") > LEAF, F.col("node")).alias("large")
    once = sizes.groupBy("size", "leader", "members", large).agg(
        F.min("node").alias("node"), F.max("parent").alias("parent"), F.max("above").alias("above")
    )
    return written(once.drop("members", "large"), "node-sizes")


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's texts fall into each of a fixed number of slots."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in small_batches(batches):
        for hashes in _sets(batch["text"]):
            counts += np.bincount(_slots(hashes), minlength=SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(SLOTS)).astype(np.int64)


def _rarest(counts: np.ndarray):
    """A function from texts to so many of their rarest shingles that two linked texts share one.

    Linked texts share at least 75 % of the larger set, so in any common order
    of shingles the first quarter of both, and one more, have one in common.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, found = [], []
            for row, hashes in enumerate(_sets(batch["text"])):
                seen = counts[_slots(hashes)]
                first = np.lexsort((hashes, seen))[: len(hashes) - -(-ALIKE * len(hashes) // 100) + 1]
                found.append(hashes[first[seen[first] > 1]])
                rows.append(np.full(len(found[-1]), row))
            if rows:
                again = pa.array(np.concatenate(rows))
                nodes = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([nodes, batch["id"].take(again), batch["part"].take(again)], ["node", "id", "part"])

    return pick


def _by_rare_shingles(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of different parts (id, whole, part) that share one of their rarest shingles.

    Shingles are ordered by counts over a fixed number of slots: a small table,
    however many texts there are. Few texts share a rare shingle, and those are
    compared at once. Of the texts in longer lists, those outside their group's
    largest part are compared with all of the group, block by block.
    """
    dense = placed.join(texts, "id").select("id", "part", "text")
    counts = np.zeros(SLOTS, np.int64)
    found = dense.mapInArrow(_shingle_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    rare = written(dense.mapInArrow(_rarest(counts), "node long, id long, part long"), "rare-shingles")
    lists = (
        rare.groupBy("node")
        .agg(
            F.count(F.lit(1)).alias("size"), F.min("id").alias("leader"), F.bit_xor(F.xxhash64("id")).alias("members"),
            F.min("part").alias("low"), F.max("part").alias("high"),
        )
        .where("low != high")
        .groupBy("size", "leader", "members").agg(F.min("node").alias("node"))
    )
    lists = written(lists.select("node", "size"), "rare-lists")
    links = _compared(rare.join(lists.where(F.col("size") <= LEAF), "node").select("node", "id"), texts)
    # Long lists of a group overlap, so each of its texts counts once.
    long = rare.join(lists.where(F.col("size") > LEAF), "node").select("id").distinct().join(placed, "id")
    parts_of = long.groupBy("whole", "part").agg(F.count(F.lit(1)).alias("n"))
    half = LEAF // 2
    main = parts_of.groupBy("whole").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.ceil(F.sum("n") / half).cast("int").alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / half).cast("int").alias("outer"),
    )
    long = written(long.join(main.where("outer > 0"), "whole"), "long-lists")

    def spread(number: str, name: str):
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1)).alias(name)

    def block(number: str, name: str):
        return F.pmod(F.xxhash64("id"), number).cast("int").alias(name)

    outside = long.where("part != main").select("whole", "id", block("outer", "mine"), spread("blocks", "block"))
    inside = long.select("whole", "id", spread("outer", "mine"), block("blocks", "block"))
    pairs = outside.unionByName(inside).select(F.xxhash64("whole", "mine", "block").alias("node"), "id").distinct()
    return links.unionByName(_compared(pairs, texts))


def _in_dense_groups(alike: DataFrame, texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links among texts of large nodes (id, leader) that branching can't part.

    Such nodes overlap, so those with common texts become one group. Blocks of
    a group are compared together with its shortest text, which joins most near
    copies. What that leaves apart is searched by rare shingles.
    """
    grouped = components(alike.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    grouped = grouped.select("id", F.col("root").alias("whole"))
    grouped = grouped.unionByName(grouped.select(F.col("whole").alias("id"), "whole").distinct())
    grouped = written(grouped.join(sizes, "id"), "dense-groups")
    groups = grouped.groupBy("whole").agg(
        F.ceil(F.count(F.lit(1)) / LEAF).cast("int").alias("blocks"), F.min_by("id", F.struct("n_shingles", "id")).alias("shortest")
    )
    members = grouped.join(groups, "whole").select("whole", "id", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    members = members.unionByName(groups.select("whole", F.col("shortest").alias("id"), every)).distinct()
    first = written(_compared(members.select(F.xxhash64("whole", "block").alias("node"), "id"), texts), "first-links")
    placed = grouped.join(components(first), "id", "left").select("id", "whole", F.coalesce("root", "id").alias("part"))
    return first.unionByName(_by_rare_shingles(written(placed, "dense-parts"), texts))


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that share at least 75 % of their five-word shingles.

    Words end at white space, and A-Z count as lower case. A text of fewer
    words is one shingle. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links)
    and ``kept`` (whether that is the row's own id).

    Null, empty and blank texts have no shingles, link with nothing and are
    kept. Rows without an id are kept, with no component. Ids tell documents
    apart: of rows that repeat one, any may stand for the others.
    Other columns are not read. An empty table gives an empty result. Ids
    are whole numbers.
    """
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = written(
        texts.mapInArrow(_sketch, "id long, n_shingles long, set_key binary, tokens binary"), "sketches"
    )
    classes = sketched.where("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.any_value("tokens").alias("tokens"), F.any_value("n_shingles").alias("n_shingles"),
        F.count(F.lit(1)).alias("copies"),
    )
    texts = texts.where("id is not null")
    nodes = written(
        classes.select("id", "tokens", F.lit(0).cast("long").alias("size")).mapInArrow(_nodes(1, True), NODES), "nodes"
    )
    members, alike, crowded = [], [], None
    while True:
        sizes = _sizes(nodes)
        members.append(nodes.join(sizes.where(F.col("size") <= LEAF), "node").select("node", "id"))
        large = sizes.where(F.col("size") > LEAF)
        together = F.col("size") >= F.col("parent") * TOGETHER**LEVELS
        if crowded is not None:
            # A text may leave its like at one branch, so the whole node before counts.
            before = large.where(together).select(F.col("above").alias("node")).distinct()
            alike.append(crowded.join(before, "node").select("id", "leader"))
            large = large.where(~together)
        if large.isEmpty():
            break
        crowded = nodes.select("node", "id").join(large.select("node", "size", "leader"), "node")
        deeper = crowded.join(sketched.select("id", "tokens"), "id")
        nodes = written(deeper.select("node", "id", "tokens", "size").mapInArrow(_nodes(LEVELS, False), NODES).distinct(), "nodes")
    links = _compared(reduce(DataFrame.unionByName, members), texts)
    if alike:
        alike = written(reduce(DataFrame.unionByName, alike).distinct(), "alike")
        if not alike.isEmpty():
            links = links.unionByName(_in_dense_groups(alike, texts, classes.select("id", "n_shingles")))
    roots = components(links)
    grouped = (
        classes.join(roots, "id", "left")
        .where("copies > 1 or root is not null")
        .select("set_key", "copies", F.coalesce("root", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return with_key_facts(sketched.drop("tokens"), written(grouped, "components"), "set_key", "copies").select(
        F.col("id").alias(id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )

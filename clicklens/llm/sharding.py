"""Reproducible shuffle of rows into shards whose sizes differ by at most one.

Rows get global numbers, a Feistel permutation shuffles the numbers, and a
row's shard and slot follow from its shuffled number by arithmetic alone.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.rows import ROW, boxed, unboxed

#: Rows are numbered bucket by bucket; one row per bucket is broadcast.
BUCKETS = 1 << 14
ROUNDS = 6
#: Copies of one row are written out this many at a time.
CHUNK = 1 << 16


def number_rows(df: DataFrame) -> DataFrame:
    """Boxed rows with ``number`` (gapless from 0) and ``total``.

    Numbers depend only on the rows' values, not on files or partitions.
    Equal rows are counted before the shuffle and written out again after
    numbering, so a row repeated very often doesn't fill one task.
    """
    distinct = (
        boxed(df)
        .groupBy(ROW)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("hash", F.xxhash64(ROW))
        .withColumn("bucket", F.pmod("hash", F.lit(BUCKETS)))
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    sizes = distinct.groupBy("bucket").agg(F.sum("copies").alias("rows"))
    offsets = sizes.select(
        "bucket",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
        F.sum("rows").over(everything).alias("total"),
    )
    earlier = Window.partitionBy("bucket").orderBy("hash", ROW).rowsBetween(Window.unboundedPreceding, -1)
    first = distinct.withColumn("within", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    chunks = first.join(F.broadcast(offsets), "bucket").select(
        ROW,
        "total",
        "copies",
        (F.col("offset") + F.col("within")).alias("first"),
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(CHUNK))).alias("from"),
    )
    last = F.least(F.col("from") + CHUNK, F.col("copies")) - 1
    return chunks.select(
        ROW, "total", "first", F.explode(F.sequence(F.col("from"), last)).alias("copy")
    ).select(ROW, "total", (F.col("first") + F.col("copy")).alias("number"))


def _shuffled_once(number: Column, side: Column, seed: int) -> Column:
    """A Feistel network over the numbers below side * side."""
    halves = F.struct(F.floor(number / side).cast("long").alias("left"), F.pmod(number, side).alias("right"))

    def turn(state: Column, turn_no: Column) -> Column:
        mixed = F.pmod(F.xxhash64(F.lit(seed), turn_no, state["right"]), side)
        return F.struct(state["right"].alias("left"), F.pmod(state["left"] + mixed, side).alias("right"))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda state: state["left"] * side + state["right"]
    )


def permute(df: DataFrame, number: str, total: str, seed: int) -> DataFrame:
    """Replace ``number`` by its place in a permutation of 0 to ``total`` - 1.

    The network permutes a slightly larger square. A number that leaves the
    range goes through the network again until it is back (cycle walking).
    It passes each outside number at most once. Above 64 outside numbers
    the range has over 1,000 numbers, and the chance of a walk longer than
    64 is below 1e-70; such a walk would raise an error.
    """
    side = F.ceil(F.sqrt(F.col(total))).cast("long")
    inside = F.col("place") < F.col(total)
    steps = F.sequence(F.lit(0), F.least(F.lit(64), F.col("side") * F.col("side") - F.col(total)).cast("int"))
    walked = F.aggregate(
        steps,
        F.col("place"),
        lambda at, _: F.when(at < F.col(total), at).otherwise(_shuffled_once(at, F.col("side"), seed)),
    )
    return (
        df.withColumn("side", side)
        .withColumn("place", _shuffled_once(F.col(number), F.col("side"), seed))
        .withColumn("place", F.when(inside, F.col("place")).otherwise(walked))
        .withColumn(number, F.when(inside, F.col("place")).otherwise(F.raise_error(F.lit("cycle walk too long")).cast("long")))
        .drop("side", "place")
    )


def shard_rows(df: DataFrame, shards: int, seed: int = 20) -> DataFrame:
    """The rows of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``.

    Row counts of any two shards differ by at most one, and slots are
    gapless from 0 in each shard. The same rows, shard count and seed always
    give the same result. Nulls, empty and very long values are ordinary
    values; repeated rows each get a place of their own; an empty table gives
    an empty result. Input columns named ``shard`` or ``slot`` are replaced.
    Map columns can't be compared and are not supported.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    placed = permute(number_rows(df), "number", "total", seed)
    return unboxed(
        placed,
        df.columns,
        shard=F.pmod("number", F.lit(shards)).cast("int"),
        slot=F.floor(F.col("number") / shards).cast("long"),
    )

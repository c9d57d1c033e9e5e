"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of each ``id`` that isn't its own.

    ``links`` has columns ``a`` and ``b``, in any order and with repeats.
    Each round every id points to its smallest neighbour, its other
    neighbours are linked to that one, and pointers skip a step. Nothing but
    a flag reaches the driver. Links from an id to itself or to null don't count.
    """
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
        .distinct()
    )
    edges = written(edges, "edges")
    while True:
        smallest = written(edges.groupBy("id").agg(F.min("root").alias("root")), "smallest")
        hooked = (
            edges.withColumnRenamed("root", "other")
            .join(smallest, "id")
            .where(F.col("other") != F.col("root"))
            .select(F.col("other").alias("id"), "root", F.lit(True).alias("moved"))
        )
        above = smallest.select(F.col("id").alias("root"), F.col("root").alias("next"))
        skipped = smallest.join(above, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        step = written(skipped.unionByName(hooked).groupBy("id", "root").agg(F.max("moved").alias("moved")), "step")
        if step.where("moved").isEmpty():
            return smallest
        edges = step.drop("moved")

"""Series of pages that many visits go through in the same order.

Series grow page by page.  For each visit and series, only the earliest place
where the series is complete is kept: what follows that place is all that can
extend it.  A visit is tried for a longer series only if it holds the end of
that series too, and the end is frequent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import cut_lineage

SHORTEST = 3
# Up to so many series are broadcast.  Their number depends on how alike visits are, not on how many there are.
BROADCAST_SERIES = 50_000


def _matching(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is in a stored table of pages or series."""
    known = table.select(column)
    return rows.join(F.broadcast(known) if table.count() <= BROADCAST_SERIES else known, column, "left_semi")


def _first_after(steps: str, at: Column) -> Column:
    return F.array_min(F.filter(steps, lambda step: step > at))


def _frequent(places: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Frequent series among ``session, pages, at``, and where visits complete them."""
    places = cut_lineage(places.where("at is not null"))
    found = cut_lineage(places.groupBy("pages").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= least))
    return found, _matching(places, found, "pages")


def _extended(places: DataFrame, steps: DataFrame, length: int) -> DataFrame:
    """Series of ``length`` pages extended by a page, and where visits complete them."""
    # A visit that holds the longer series also holds it without its first page.
    ends = places.select("session", F.slice("pages", 1, length - 1).alias("end"), F.element_at("pages", -1).alias("page"))
    longer = places.withColumn("end", F.slice("pages", 2, length - 1)).join(ends, ["session", "end"])
    return longer.join(steps, ["session", "page"]).select(
        "session", F.concat("pages", F.array("page")).alias("pages"), _first_after("steps", F.col("at")).alias("at")
    )


def frequent_page_sequences(visits: DataFrame, min_support: float = 0.001, min_count: int = 2) -> DataFrame:
    """``pages, length, sessions, support`` of the series of three or more pages that enough visits hold.

    A visit holds a series if it reaches the pages in this order, with any
    others between them.  A series is left out if a longer one that holds it
    has as many visits.  At least ``min_support`` of all visits and
    ``min_count`` must hold it, so every visit is cut to its frequent pages first.
    """
    # Visits are formed once, here.
    steps = cut_lineage(
        visits.groupBy("session", "page").agg(F.sort_array(F.collect_list("step")).alias("steps"), F.count_if(F.col("step") == 1).alias("starts"))
    )
    total = steps.agg(F.sum("starts")).collect()[0][0] or 0
    least = max(float(min_count), min_support * total)
    pages = cut_lineage(steps.groupBy("page").count().where(F.col("count") >= least))
    steps = cut_lineage(_matching(steps.drop("starts"), pages, "page"))
    # Both sides have the same columns, so they share a shuffle.
    pairs = steps.alias("a").join(steps.alias("b"), "session").select(
        "session", F.array("a.page", "b.page").alias("pages"), _first_after("b.steps", F.get("a.steps", F.lit(0))).alias("at")
    )
    levels = [_frequent(pairs, least)]
    while not levels[-1][0].isEmpty():
        levels.append(_frequent(_extended(levels[-1][1], steps, len(levels) + 1), least))
    kept = []
    for (found, _), (longer, _) in zip(levels[SHORTEST - 2 : -1], levels[SHORTEST - 1 :], strict=True):
        # A longer series contains every series that lacks one of its pages.
        without = F.transform(
            F.sequence(F.lit(1), F.size("pages")), lambda i: F.concat(F.slice("pages", F.lit(1), i - 1), F.slice("pages", i + 1, F.size("pages")))
        )
        held = longer.select(F.explode(without).alias("pages"), "sessions").distinct()
        kept.append(found.join(held, ["pages", "sessions"], "left_anti"))
    if not kept:
        kept = [levels[0][0].limit(0)]
    return reduce(DataFrame.unionByName, kept).select(
        F.array_join("pages", " ").alias("pages"), F.size("pages").alias("length"), "sessions",
        (F.col("sessions") / F.lit(float(max(total, 1)))).alias("support"),
    )

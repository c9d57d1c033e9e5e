"""The page graph: moves between different pages within visits.

Both algorithms iterate joins of a node table with the edge table.  The
driver only decides when to stop, from one aggregated number per round, and
lineage is cut every few rounds by checkpointing to the shared checkpoint
folder so that a lost executor recomputes a few rounds, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import cut_lineage

DAMPING = 0.85


def edges_from_transitions(transitions: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w) between different pages."""
    return transitions.where(F.col("from_page") != F.col("to_page")).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("moves").cast("double").alias("w")
    )


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def page_rank(
    transitions: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
    max_rounds: int = 200,
    checkpoint_every: int = 3,
) -> DataFrame:
    """Weighted PageRank over the page graph.

    r(p) = (1 - d)/N + d * (sum over q->p of r(q) w(q,p)/W(q) + dangling/N),
    where dangling is the rank of pages without out-edges.  Ranks sum to 1.
    Iterates until the total absolute change is below ``tolerance``.  Each
    round reads the previous ranks twice, so the plan doubles per round
    until a checkpoint cuts it; ``checkpoint_every`` keeps it small.
    """
    edges = _cut(edges_from_transitions(transitions))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    nodes = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page"))).distinct()
    nodes = _cut(nodes.join(out_w.withColumnRenamed("src", "page"), "page", "left")
                 .select("page", F.col("out_w").isNull().alias("dangling")))
    norm = _cut(norm)
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("in_moves"))
    ranks = nodes.select("page", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = nodes.where("dangling").count() / n
    previous = None
    for i in range(max_rounds):
        base = (1 - damping) / n + damping * dangling_mass / n
        flow = norm.join(ranks.select(F.col("page").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        new = ranks.join(flow.withColumnRenamed("dst", "page"), "page", "left").select(
            "page", "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("new_rank"),
            "rank",
        )
        new = _cut(new) if (i + 1) % checkpoint_every == 0 else new.cache()
        # One pass gives both the change and the next round's dangling mass.
        stats = new.agg(
            F.sum(F.abs(F.col("new_rank") - F.col("rank"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("new_rank"))).alias("dangling_mass"),
        ).collect()[0]
        delta, dangling_mass = stats.delta, stats.dangling_mass or 0.0
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.select("page", "dangling", F.col("new_rank").alias("rank"))
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
    in_moves = edges.groupBy(F.col("dst").alias("page")).agg(F.sum("w").cast("bigint").alias("in_moves"))
    return ranks.join(in_moves, "page", "left").select(
        "page", "rank", F.coalesce("in_moves", F.lit(0)).cast("bigint").alias("in_moves")
    )


def click_depth(transitions: DataFrame, home: str = "/", home_seen: DataFrame | None = None, checkpoint_every: int = 3) -> DataFrame:
    """Fewest moves from ``home`` to every reachable page (breadth-first).

    ``home`` itself has depth 0 when it has any hit: ``home_seen`` is a
    DataFrame of pages with hits, checked for ``home``.  Each round joins
    the frontier to the edges and keeps pages not reached before.
    """
    spark = transitions.sparkSession
    edges = edges_from_transitions(transitions).select("src", "dst").distinct()
    edges = _cut(edges)
    seen_home = home_seen.where(F.col("page") == home).limit(1).count() > 0 if home_seen is not None else True
    reached = spark.createDataFrame([(home, 0)], "page STRING, depth INT")
    frontier = reached
    depth = 0
    while True:
        depth += 1
        nxt = (
            frontier.join(edges, frontier["page"] == edges["src"])
            .select(F.col("dst").alias("page")).distinct()
            .join(reached, "page", "left_anti")
            .select("page", F.lit(depth).alias("depth"))
        )
        nxt = _cut(nxt) if depth % checkpoint_every == 0 else nxt.cache()
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        if depth % checkpoint_every == 0:
            reached = _cut(reached)
        frontier = nxt
    if not seen_home:
        reached = reached.where(F.col("depth") > 0)
    return reached.select("page", F.col("depth").cast("int"))

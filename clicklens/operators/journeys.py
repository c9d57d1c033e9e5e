"""Credit of referring sites for registrations, over all visits that led there.

The visits of an address form journeys from one site to the next, each ending
when a visit converts.  Moves between sites make a Markov chain that ends in
``converted`` or lost.  A site's credit follows from how many conversions the
chain loses when every move to that site is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import urls
from clicklens.session import cut_lineage

CONVERSION_PAGE = "/member.php"
#: Sites whose removal is worked out together.
TOGETHER = 64


def sourced_sessions(visits: DataFrame, page: str = CONVERSION_PAGE) -> DataFrame:
    """``ip, session_start, source, converts`` of each visit."""
    host = urls.referer_parts(F.col("from_url"))["ref_host"]
    source = F.when(F.col("step") == 1, F.coalesce(F.lower(host), F.lit("(none)")))
    return visits.groupBy("ip", "session_start").agg(
        F.max(source).alias("source"), F.max(F.col("request_url").startswith(page)).alias("converts")
    )


def journey_moves(sessions: DataFrame) -> DataFrame:
    """``source, target, converted, moves``: how often journeys go from one site to the next.

    A null source is a journey's start; a null target its end, ``converted`` or not.
    """
    order = Window.partitionBy("ip").orderBy("session_start")
    placed = sessions.withColumns({
        "before": F.when(~F.lag("converts").over(order), F.lag("source").over(order)),
        "last": F.lead("source").over(order).isNull(),
    })
    steps = placed.select(F.col("before").alias("source"), F.col("source").alias("target"), F.lit(False).alias("converted"))
    ends = placed.where("converts or last").select("source", F.lit(None).cast("string").alias("target"), F.col("converts").alias("converted"))
    return steps.unionByName(ends).groupBy("source", "target", "converted").agg(F.count(F.lit(1)).alias("moves"))


class Chain:
    """Chances of converting, from the moves between numbered sites; site 0 is the start."""

    def __init__(self, source: np.ndarray, target: np.ndarray, moves: np.ndarray, converted: np.ndarray):
        """A target of -1 ends the journey."""
        total = np.bincount(source, moves)
        stays = source == target
        # Staying at a site changes nothing about where a journey ends.
        total = total - np.bincount(source, moves * stays, minlength=len(total))
        share = moves / np.maximum(total[source], 1)
        self.direct = np.bincount(source, share * converted, minlength=len(total))
        inner = (target >= 0) & ~stays
        order = np.flatnonzero(inner)[np.argsort(source[inner], kind="stable")]
        self.source, self.target, self.share = source[order], target[order], share[order]
        self.begins = np.flatnonzero(np.concatenate([[True], self.source[1:] != self.source[:-1]])[: len(order)])
        # A site more, which no journey visits: without it, nothing is lost.
        self.direct = np.append(self.direct, 0.0)
        self.every = self.converting(np.array([len(total)]))[0]

    def converting(self, removed: np.ndarray) -> np.ndarray:
        """For each removed site, the chance of converting from the start without it."""
        rows, chance = np.arange(len(removed)), np.tile(self.direct, (len(removed), 1))
        chance[rows, removed] = 0
        while len(self.begins):
            new = np.tile(self.direct, (len(removed), 1))
            new[:, self.source[self.begins]] += np.add.reduceat(chance[:, self.target] * self.share, self.begins, axis=1)
            new[rows, removed] = 0
            if np.abs(new - chance).max() < 1e-14:
                break
            chance = new
        return chance[:, 0]


def referer_credit(visits: DataFrame, page: str = CONVERSION_PAGE) -> DataFrame:
    """Share all conversions among the sites that referred the visits before them.

    Returns ``source, sessions, conversions, removal_effect, credit`` per site.
    Every task holds the moves between sites: a row per pair of sites that
    follow each other, however many visits there are.
    """
    sessions = cut_lineage(sourced_sessions(visits, page))
    moves = journey_moves(sessions).toArrow()
    names = moves["source"].combine_chunks().unique().drop_null()
    # Numbers from 1 on; the start has no name and becomes 0.
    source = pc.add(pc.index_in(moves["source"], names), 1).fill_null(0).to_numpy()
    target = pc.add(pc.index_in(moves["target"], names), 1).fill_null(-1).to_numpy()
    counts, converted = moves["moves"].to_numpy().astype(float), moves["converted"].to_numpy()
    numbers = {name: i + 1 for i, name in enumerate(names.to_pylist())}

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = Chain(source, target, counts, converted)
        for whole in batches:
            for begin in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(begin, TOGETHER)
                own = np.array([numbers[name] for name in batch["source"].to_pylist()])
                effect = 1 - chain.converting(own) / chain.every if chain.every else np.zeros(len(own))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(effect)], [*batch.schema.names, "effect"])

    by_source = sessions.groupBy("source").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("converts").alias("conversions"))
    effects = by_source.mapInArrow(removed, "source string, sessions bigint, conversions bigint, effect double")
    everything = Window.partitionBy()  # one row per site
    credit = F.sum("conversions").over(everything) * F.try_divide("effect", F.sum("effect").over(everything))
    return effects.select(
        "source", "sessions", "conversions", F.round("effect", 6).alias("removal_effect"), F.round(F.coalesce(credit, F.lit(0.0)), 6).alias("credit")
    )

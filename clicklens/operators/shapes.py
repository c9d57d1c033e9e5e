"""Shapes of rejected log lines: templates of lines that differ only in some words."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANY = "<*>"
#: Groups into which the lines of one reason and length are dealt before their shapes are merged.
PARTS = 64


def merged_shapes(words: list[tuple[str | None, ...]], lines: list[int]) -> list[tuple[list[str | None], int]]:
    """Shapes of equal length merged until no two could share half of their positions.

    A null word stands for any.  Each shape joins the one that it shares most
    positions with.  Shapes only ever lose fixed words, so two that are kept
    apart never come closer again, and one pass is enough.
    """
    shapes: list[tuple[list[str | None], int]] = []
    holders: dict[tuple[int, str], set[int]] = defaultdict(set)
    for own, n in sorted(zip(words, lines, strict=True), key=lambda item: (-item[1], str(item[0]))):
        fixed = [(place, word) for place, word in enumerate(own) if word is not None]
        shared = Counter(shape for item in fixed for shape in holders[item])
        best, most = min(shared.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))
        if best is None or 2 * most < len(own):
            for item in fixed:
                holders[item].add(len(shapes))
            shapes.append((list(own), n))
            continue
        shape, total = shapes[best]
        for place, word in enumerate(shape):
            if word is not None and word != own[place]:
                holders[place, word].discard(best)
                shape[place] = None
        shapes[best] = shape, total + n
    return shapes


def _merged(frame: pd.DataFrame) -> pd.DataFrame:
    shapes = merged_shapes([tuple(words) for words in frame["words"]], frame["lines"].tolist())
    return pd.DataFrame({
        "reject_reason": frame["reject_reason"].iloc[0], "words": [words for words, _ in shapes], "lines": [n for _, n in shapes]
    })


def reject_line_shapes(rejects: DataFrame) -> DataFrame:
    """``reject_reason, shape, lines``: every rejected line belongs to one shape.

    Runs of digits count as ``#``.  Lines of a shape share their reason, their
    number of words and at least half of the words; ``<*>`` stands where they
    differ.  Equal lines are counted first and shapes are formed within parts,
    so one frequent kind of damage is no burden for a single task.
    """
    masked = F.split(F.regexp_replace(F.rtrim("value"), "[0-9]+", "#"), " ")
    counted = rejects.groupBy("reject_reason", masked.alias("words")).agg(F.count(F.lit(1)).alias("lines"))
    schema = "reject_reason string, words array<string>, lines bigint"
    parts = counted.groupBy("reject_reason", F.size("words"), F.pmod(F.xxhash64("words"), F.lit(PARTS))).applyInPandas(_merged, schema)
    shapes = parts.groupBy("reject_reason", F.size("words")).applyInPandas(_merged, schema)
    shape = F.array_join(F.transform("words", lambda word: F.coalesce(word, F.lit(ANY))), " ")
    return shapes.select("reject_reason", shape.alias("shape"), "lines")

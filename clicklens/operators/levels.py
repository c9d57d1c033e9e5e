"""Lasting shifts in the level of traffic, found by cutting the hours into periods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cut_points(pvs: np.ndarray, weights: np.ndarray, penalty: float) -> list[int]:
    """First hours of the periods into which the hours are best cut.

    A period with the sum Y of pageviews and W of weights scores Y ln(Y / W);
    each cut costs ``penalty``.  Of equally good ways, the one with the fewest
    and then the earliest cuts counts.  Works backwards: the best way to cut
    the hours from i on follows from those of all later hours.
    """
    hours = len(pvs)
    views, weight = np.concatenate([[0], np.cumsum(pvs, dtype=float)]), np.concatenate([[0], np.cumsum(weights, dtype=float)])
    best, cuts, after = np.zeros(hours + 1), np.zeros(hours + 1, int), np.zeros(hours + 1, int)
    best[hours], cuts[hours] = penalty, -1
    for i in range(hours - 1, -1, -1):
        y, w = views[i + 1 :] - views[i], weight[i + 1 :] - weight[i]
        total = np.where(y > 0, y * np.log(np.maximum(y, 1) / np.where(y > 0, w, 1)), 0) + best[i + 1 :] - penalty
        equal = np.flatnonzero(total >= total.max() - 1e-9 * max(1, abs(total.max())))
        end = equal[np.argmin(cuts[i + 1 :][equal])]
        best[i], cuts[i], after[i] = total[end], cuts[i + 1 + end] + 1, i + 1 + end
    begins, i = [], 0
    while i < hours:
        begins.append(i)
        i = after[i]
    return begins


def traffic_level_shifts(hourly: DataFrame, penalty: float | None = None) -> DataFrame:
    """Periods of steady traffic, apart from the daily rhythm: one row each.

    ``hourly`` has ``hour_start`` and ``pvs`` of every hour, empty ones too.
    An hour's weight is its hour of day's share of all pageviews, so ``level``
    is the pageviews per full day.  ``penalty`` is 50 and a thousandth of all
    pageviews by default.  There is a row per hour, so one task cuts them all.
    """
    everything = Window.partitionBy()
    weighted = hourly.select(
        "hour_start", "pvs", F.sum("pvs").over(everything).alias("total"),
        F.sum("pvs").over(Window.partitionBy(F.hour("hour_start"))).alias("at_hour"),
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hours in [pd.concat(list(frames) or [pd.DataFrame({"total": []})])]:
            if not hours["total"].any():
                continue
            hours = hours.sort_values("hour_start", ignore_index=True)
            total = float(hours["total"][0])
            begins = cut_points(hours["pvs"].to_numpy(), hours["at_hour"].to_numpy() / total, 50 + total / 1000 if penalty is None else penalty)
            period = np.searchsorted(begins, hours.index, "right")
            found = hours.assign(weight=hours["at_hour"] / total).groupby(period).agg(
                start_hour=("hour_start", "min"), end_hour=("hour_start", "max"), pvs=("pvs", "sum"), weight=("weight", "sum")
            )
            level = found["pvs"] / found["weight"]
            yield found.assign(level=level, change=level.diff())[["start_hour", "end_hour", "pvs", "level", "change"]]

    schema = "start_hour timestamp_ntz, end_hour timestamp_ntz, pvs bigint, level double, change double"
    rows = weighted.repartition(1).mapInPandas(cut, schema)
    return rows.withColumn("change", F.when(~F.isnan("change"), F.col("change")))

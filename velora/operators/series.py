"""Days on which a model's daily revenue moved to a new level.

A model's days form one short series, so each model is a group of its own and
its best segmentation is found exactly, by dynamic programming over the days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Days of the series in the shortest segment.
SHORTEST = 7


def segment_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First positions of the segments that divide ``values`` at the lowest cost.

    The cost is the squared distance of all values from their segment's mean, plus
    ``3 v ln(n)`` a segment, where ``v`` is half the mean squared step between
    neighbours. Among equal costs the fewest segments win, then the earliest
    starts. A series too short for two segments, or one whose squares exceed a
    double, stays whole.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    with np.errstate(over="ignore", invalid="ignore"):
        centred = values - values[0]
        sums, squares = (np.r_[0.0, np.cumsum(x)] for x in (centred, centred**2))
        penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    if not (np.isfinite(penalty) and np.isfinite(squares[-1])):
        return [0]
    # cost, number of segments and next start of the best division of each tail
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):
        stops = np.arange(start + shortest, n + 1)
        spread = squares[stops] - squares[start] - (sums[stops] - sums[start]) ** 2 / (stops - start)
        totals = spread + penalty + cost[stops]
        equal = stops[totals <= totals.min() + 1e-12 * squares[-1]]
        stop = equal[np.argmin(count[equal])]
        cost[start], count[start], following[start] = totals[stop - start - shortest], count[stop] + 1, stop
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def revenue_segments(daily: DataFrame) -> DataFrame:
    """Consecutive stretches of each model's days with one level of revenue.

    ``daily`` has one row per ``model_name`` and ``sale_date`` with its
    ``total_revenue``; days without sales are absent.
    """

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("sale_date", ignore_index=True)
        revenue = days["total_revenue"].to_numpy()
        starts = segment_starts(revenue)
        stops = [*starts[1:], len(days)]
        return pd.DataFrame(
            {
                "model_name": days["model_name"].iloc[0],
                "segment_start": [days["sale_date"][a] for a in starts],
                "segment_end": [days["sale_date"][b - 1] for b in stops],
                "mean_revenue": [revenue[a:b].mean() for a, b in zip(starts, stops)],
            }
        )

    return (
        daily.select("model_name", "sale_date", "total_revenue")
        .groupBy("model_name")
        .applyInPandas(divide, "model_name string, segment_start date, segment_end date, mean_revenue double")
    )

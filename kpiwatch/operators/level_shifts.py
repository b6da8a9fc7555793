"""Dates from which a daily KPI runs at a lastingly different level.

Each series is cut into segments of at least four weeks so that the points
differ little from their segment's mean, with a price on every cut.  The points
enter by rank, so a single spike weighs no more than any other high day and
can't pay for a cut.  A series has one point a day, however many facts there
are, so each is cut as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHIFTS = "kpi_type string, shift_date date, level_before double, level_after double"


def cuts(values: np.ndarray, min_points: int, penalty: float) -> list[int]:
    """Where the cheapest segmentation starts a new segment."""
    n = len(values)
    if n < 2 * min_points:
        return []
    ranks = pd.Series(values).rank().to_numpy()
    spread = ranks.std()
    if not spread:
        return []
    scaled = (ranks - ranks.mean()) / spread
    total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (scaled, scaled ** 2))
    price = penalty * np.log(n)
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price
    for end in range(min_points, n + 1):
        begin = np.arange(end - min_points + 1)
        cost = best[begin] + price + squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    found, end = [], n
    while start[end]:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def detect_level_shifts(daily: DataFrame, min_points: int = 28, penalty: float = 3.0) -> DataFrame:
    """One row per shift: its first date, and the median levels of the segments before and from it on.

    ``daily`` is the long daily KPI series.  Days whose value is null are no points.  A higher
    ``penalty`` finds fewer shifts.
    """
    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.dropna(subset=["value"]).sort_values("metric_date")
        values = series["value"].to_numpy(float)
        found = cuts(values, min_points, penalty)
        levels = [float(np.median(part)) for part in np.split(values, found)] if len(values) else []
        return pd.DataFrame({"kpi_type": series["kpi_type"].iloc[found], "shift_date": series["metric_date"].iloc[found],
                             "level_before": levels[:-1], "level_after": levels[1:]})

    return daily.select("kpi_type", "metric_date", daily["value"].cast("double").alias("value")).groupBy(
        "kpi_type").applyInPandas(shifts, SHIFTS)

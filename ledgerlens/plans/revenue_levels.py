"""Months in which a revenue series moved to a new lasting level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.trends import fill_month_gaps
from ledgerlens.plans.sales_analyses import SERIES, monthly_revenue_calendar

# Sums this close to each other, relatively, are a tie.
TIE = 1e-9


def level_starts(values: np.ndarray, min_months: int) -> list[int]:
    """First places of the runs that ``values`` are best split into.

    The best split has the least sum of squared distances from each run's mean
    plus a penalty per change: ln(n) times the mean squared step between
    neighbours. ``least[r][i]`` is the least sum for the values from i on in r
    runs. On a tie, fewer runs win, then the earliest changes.
    """
    n = len(values)
    if n < 2 * min_months:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))

    def costs(start: int, ends: np.ndarray) -> np.ndarray:
        return np.maximum(squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start), 0)

    penalty = math.log(n) * np.mean(np.diff(values) ** 2)
    least = [np.full(n + 1, np.inf)]
    least[0][n] = 0.0
    for _ in range(n // min_months):
        after = np.full(n + 1, np.inf)
        for start in range(n - min_months + 1):
            ends = np.arange(start + min_months, n + 1)
            after[start] = (costs(start, ends) + least[-1][ends]).min()
        least.append(after)
    totals = np.array([x[0] + penalty * (runs - 1) for runs, x in enumerate(least[1:], 1)])
    limit = totals.min() * (1 + TIE)
    runs = int(np.flatnonzero(totals <= limit)[0]) + 1
    starts, spent = [0], penalty * (runs - 1)
    while len(starts) < runs:
        ends = np.arange(starts[-1] + min_months, n + 1)
        cost = costs(starts[-1], ends)
        pick = int(np.flatnonzero(spent + cost + least[runs - len(starts)][ends] <= limit)[0])
        spent += cost[pick]
        starts.append(int(ends[pick]))
    return starts


def revenue_change_points(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Months in which a warehouse's revenue from a product line changed its level.

    Each series of monthly revenue, empty months as 0.00 and NULL ones left out,
    is split into runs of at least ``min_months`` months (:func:`level_starts`).
    Returns ``warehouse``, ``product_line``, ``month_start``, ``level_before``
    and ``level_after`` for every run after a series' first. Revenue is
    aggregated by month before a series meets in one task.
    """
    monthly = fill_month_gaps(monthly_revenue_calendar(sales), SERIES, "month_start", "net_revenue").where("net_revenue IS NOT NULL")

    def changes(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month_start")
        values = series["net_revenue"].to_numpy()
        starts = level_starts(values, min_months)
        levels = [float(run.mean()) for run in np.split(values, starts[1:])]
        found = series.iloc[starts[1:]][[*SERIES, "month_start"]]
        return found.assign(level_before=levels[:-1], level_after=levels[1:])

    rows = monthly.select(*SERIES, "month_start", F.col("net_revenue").cast("double").alias("net_revenue"))
    return rows.groupBy(*SERIES).applyInPandas(changes, "warehouse string, product_line string, month_start date, level_before double, level_after double")

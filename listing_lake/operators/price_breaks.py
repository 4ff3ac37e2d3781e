"""Days on which the asking-price level of a district shifted for a week or longer."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.quantiles import exact_percentiles, percentile_column_name
from listing_lake.operators.curate import curated_projection

# Executors get these functions inside the pickled task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_DAYS = 7
# What a cut costs, in half the mean squared step between successive levels and the logarithm of the days.
CUT_COST = 4.0


def best_cuts(levels: np.ndarray, least_days: int = LEAST_DAYS) -> list[int]:
    """Where to cut ``levels`` into segments of at least ``least_days``, so that squared distances
    to the segments' means, plus a cost for every cut, are least.

    The best cuts up to each day follow from the best ones up to earlier days.  Ties go to
    fewer, then to earlier cuts.
    """
    n = len(levels)
    if n < 2 * least_days:
        return []
    levels = levels - levels[0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (levels, levels ** 2))
    cost = CUT_COST * math.log(n) * float(np.mean(np.diff(levels) ** 2)) / 2
    slack = 1e-12 * (1 + squares[-1])
    best, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    best[0] = -cost
    for end in range(least_days, n + 1):
        start = np.arange(end - least_days + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        totals = best[start] + spread + cost
        best[end] = totals.min()
        options = [(*cuts[at], at) if at else () for at in np.flatnonzero(totals <= best[end] + slack).tolist()]
        cuts[end] = min(options, key=lambda option: (len(option), option))
    return list(cuts[n])


def _breaks(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    levels = days["level"].to_numpy()
    cuts = best_cuts(levels)
    means = [part.mean() for part in np.split(levels, cuts)]
    return pd.DataFrame({"district": days["district"].iloc[cuts], "date": days["date"].iloc[cuts],
                         "change": np.exp(np.diff(means)) - 1})


def district_price_breaks(raw: DataFrame) -> DataFrame:
    """Per district, the first day of every new price level and how much dearer it is (0.1: 10 %).

    A day's level is the median price per m² of its listings, the lowest of each.  Only one
    row per district and day goes to Python, where the days of a district are cut together.
    """
    unit = (curated_projection(raw).where("area > 0 and price > 0")
            .groupBy("district", "date", "url").agg(F.min(F.col("price") / F.col("area")).alias("unit")))
    medians = exact_percentiles(unit, ["district", "date"], "unit", [0.5], materialize=True)
    levels = medians.select("district", "date", F.log(percentile_column_name("p", 0.5)).alias("level"))
    return levels.groupBy("district").applyInPandas(_breaks, "district string, date string, change double")

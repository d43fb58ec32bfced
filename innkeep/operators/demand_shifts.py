"""When the level of a hotel's demand shifted."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import as_date, date


def level_periods(demand: np.ndarray) -> list[int]:
    """Where the periods of even level start that explain ``demand`` best.

    The best split has the least sum of squared differences from the periods' means, plus a price per period: the mean
    squared difference of neighbours times the logarithm of the length. Of equally good splits the one with the fewest periods
    wins, then the one with the earliest starts. The best split up to each place is built from those before it.
    """
    n = len(demand)
    price = math.log(n) * float(np.mean(np.diff(demand) ** 2)) if n > 1 else 0.0
    sums, squares = (np.append(0.0, np.cumsum(demand.astype(float) ** k)) for k in (1, 2))
    slack = 1e-9 * (1 + squares[-1])
    best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        cost = np.array([b[0] for b in best]) + np.maximum(spread, 0) + price
        equal = np.flatnonzero(cost <= cost.min() + slack)
        periods, starts = min((best[i][1] + 1, (*best[i][2], int(i))) for i in equal)
        best.append((float(cost.min()), periods, starts))
    return list(best[n][2])


def occupancy_breaks(reservations: DataFrame, first_week, last_week) -> DataFrame:
    """Periods of even demand per booked hotel, from the Monday ``first_week`` to the week of the Monday ``last_week``.

    Demand is the number of booked nights per week. Spark sums it, so a hotel is one row per week however many bookings it has.
    """
    first_day, last_day = as_date(first_week), as_date(last_week)
    weeks = (last_day - first_day).days // 7 + 1
    first, end = date(first_day), date(first_day + dt.timedelta(days=7 * weeks))
    inside = reservations.select("hotel_id", F.greatest("check_in_plan", first).alias("start"), F.least("check_out_plan", end).alias("stop")).where("stop > start")
    week_of = lambda day: F.floor(F.datediff(day, first) / 7).cast("int")
    spread = inside.withColumn("week", F.explode(F.sequence(week_of("start"), week_of(F.date_sub("stop", 1)))))
    nights = F.least(F.datediff("stop", first), 7 * F.col("week") + 7) - F.greatest(F.datediff("start", first), 7 * F.col("week"))
    demand = spread.groupBy("hotel_id", "week").agg(F.sum(nights).alias("nights"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        level = np.zeros(weeks, np.int64)
        level[rows["week"]] = rows["nights"]
        starts = level_periods(level)
        stops = [*starts[1:], weeks]
        return pd.DataFrame({
            "hotel_id": rows["hotel_id"].iloc[0], "from_week": [first_day + dt.timedelta(days=7 * a) for a in starts],
            "weeks": [b - a for a, b in zip(starts, stops)], "mean_nights": [float(level[a:b].mean()) for a, b in zip(starts, stops)]})

    return demand.groupBy("hotel_id").applyInPandas(split, "hotel_id bigint, from_week date, weeks int, mean_nights double")

"""How long bookings stand, how many turn up, and how many rooms a hotel can sell twice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.exprs import as_datetime, date, days_between, ts
from innkeep.operators.cancellations import all_bookings


def cancellation_curve(reservations: DataFrame, cancelled: DataFrame, as_of) -> DataFrame:
    """The share of a hotel's bookings that still stand after a number of days, for every number on which one was cancelled.

    A product-limit estimate: each booking counts among those at risk for as long as it was observed, that is until it was
    cancelled, until arrival, or until ``as_of``. Rows with a NULL time or negative days drop out.
    """
    ended = F.when(F.col("kept"), F.least(F.col("check_in_plan"), date(as_of))).otherwise(F.to_date("cancelled_at"))
    seen = all_bookings(reservations, cancelled).select("hotel_id", "kept", days_between(ended, "reservation_date").alias("days")).where("days >= 0")
    per_day = seen.groupBy("hotel_id", "days").agg(F.count(F.lit(1)).alias("ended"), F.count(F.when(~F.col("kept"), 1)).alias("cancelled"))
    longest_first = Window.partitionBy("hotel_id").orderBy(F.col("days").desc())
    risks = per_day.withColumn("at_risk", F.sum("ended").over(longest_first)).where("cancelled > 0")
    so_far = Window.partitionBy("hotel_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return risks.select("hotel_id", "days", "at_risk", "cancelled", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far).alias("standing"))


def arrival_chances(bookings: DataFrame, check_info: DataFrame, cutoff, most_days: int) -> DataFrame:
    """``(hotel_id, ahead, chance)``: of past bookings that stood ``ahead`` days before arrival, the share that turned up.

    A booking stood on an unbroken range of days, so it enters by the range's two ends, and a running sum over days gives the rest.
    """
    came = check_info.where(F.col("check_in_fact") < ts(cutoff)).select("reservation_id", F.lit(1).alias("came")).distinct()
    past = bookings.where((F.col("check_in_plan") < date(cutoff)) & F.col("reservation_date").isNotNull() & (F.col("kept") | F.col("cancelled_at").isNotNull()))
    before = lambda c: F.ceil((F.unix_micros(F.col("check_in_plan").cast("timestamp")) - F.unix_micros(F.col(c).cast("timestamp"))) / F.lit(86_400_000_000))
    ends = past.join(came, "reservation_id", "left").select(
        "hotel_id", F.coalesce("came", F.lit(0)).alias("came"), (before("reservation_date")).alias("end"),
        F.greatest(F.when(F.col("kept"), 0).otherwise(before("cancelled_at")), F.lit(0)).alias("start")).where("end > start")
    moves = ends.select("hotel_id", F.explode(F.array(
        F.struct(F.col("start").alias("ahead"), F.lit(1).alias("n"), F.col("came").alias("came")),
        F.struct(F.col("end").alias("ahead"), F.lit(-1).alias("n"), (-F.col("came")).alias("came")))).alias("m")).select("hotel_id", "m.*")
    days = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(most_days).cast("bigint")))
    every_day = bookings.select("hotel_id").distinct().select("hotel_id", days.alias("ahead"), F.lit(0).alias("n"), F.lit(0).alias("came"))
    per_day = moves.where(F.col("ahead") <= most_days).union(every_day).groupBy("hotel_id", "ahead").agg(F.sum("n").alias("n"), F.sum("came").alias("came"))
    so_far = Window.partitionBy("hotel_id").orderBy("ahead")
    n, came = F.sum("n").over(so_far), F.sum("came").over(so_far)
    return per_day.select("hotel_id", F.col("ahead").cast("int").alias("ahead"), F.when(n > 0, came / n).otherwise(1.0).alias("chance"))


def spare_rooms(chances: np.ndarray, counts: np.ndarray, certainty: float) -> tuple[int, float]:
    """The most bookings that stay away with probability ``certainty``, and the probability that no more do.

    ``counts[i]`` bookings turn up with chance ``chances[i]`` each, independently.
    """
    away = np.ones(1)
    for chance, count in zip(chances, counts):
        one, power = np.array([chance, 1 - chance]), int(count)
        while power:  # The distribution of a sum of equals, by repeated squaring.
            if power & 1:
                away = np.convolve(away, one)
            power >>= 1
            one = np.convolve(one, one) if power else one
    at_least = np.cumsum(away[::-1])[::-1]
    n = int(np.flatnonzero(at_least >= certainty - 1e-9)[-1])
    return n, float(min(away[: n + 1].sum(), 1.0))


def overbooking_limit(reservations: DataFrame, cancelled: DataFrame, check_info: DataFrame, cutoff, end, certainty: float = 0.9) -> DataFrame:
    """How many rooms each hotel can sell twice per night from ``cutoff`` to the day before ``end``.

    Each booking on the books at ``cutoff`` turns up with the share that past bookings of its hotel had as many days ahead.
    ``oversell`` bookings or more stay away with probability ``certainty``; ``next_risk`` is the probability that no more than these do.
    """
    cutoff = as_datetime(cutoff)
    first, last = date(cutoff), F.date_sub(date(end), 1)
    bookings = all_bookings(reservations, cancelled)
    standing = (F.col("reservation_date") < ts(cutoff)) & (F.col("kept") | (F.col("cancelled_at") >= ts(cutoff)))
    due = bookings.where(standing & (F.col("check_in_plan") >= first) & (F.col("check_in_plan") <= last) & (F.col("check_out_plan") > F.col("check_in_plan")))
    nights = due.select("hotel_id", F.datediff("check_in_plan", first).alias("ahead"),
                        F.explode(F.sequence("check_in_plan", F.least(F.date_sub("check_out_plan", 1), last))).alias("night"))
    alike = nights.groupBy("hotel_id", "night", "ahead").agg(F.count(F.lit(1)).alias("n"))
    chances = arrival_chances(bookings, check_info, cutoff, (as_datetime(end) - cutoff).days)
    per_night = alike.join(chances, ["hotel_id", "ahead"]).groupBy("hotel_id", "night").agg(
        F.sum("n").alias("booked"), F.sort_array(F.collect_list(F.struct("ahead", "chance", "n"))).alias("parts"))

    def limits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [(np.array([p["chance"] for p in parts]), np.array([p["n"] for p in parts])) for parts in rows.pop("parts")]
            rows["expected_arrivals"] = [float(chance @ n) for chance, n in parts]
            spare = [spare_rooms(chance, n, certainty) for chance, n in parts]
            rows["oversell"], rows["next_risk"] = [s[0] for s in spare], [s[1] for s in spare]
            yield rows

    return per_night.mapInPandas(limits, "hotel_id bigint, night date, booked bigint, expected_arrivals double, oversell bigint, next_risk double")


CANCELLATION_CURVE_SQL = """
WITH seen AS (
  SELECT hotel_id, least(check_in_plan, DATE '2026-01-31') - reservation_date::DATE AS days, 0 AS gone FROM reservations
  UNION ALL SELECT hotel_id, cancelled_at::DATE - reservation_date::DATE, 1 FROM cancelled_reservations),
per AS (SELECT hotel_id, days, count(*) AS ended, sum(gone) AS cancelled FROM seen WHERE days >= 0 GROUP BY ALL),
risk AS (SELECT *, sum(ended) OVER (PARTITION BY hotel_id ORDER BY days DESC) AS at_risk FROM per)
SELECT hotel_id, days::INT AS days, at_risk::BIGINT AS at_risk, cancelled::BIGINT AS cancelled,
  product(1 - cancelled / at_risk) OVER (PARTITION BY hotel_id ORDER BY days) AS standing
FROM risk WHERE cancelled > 0
"""

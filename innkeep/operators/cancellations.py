"""Bookings that were called off, and the pace at which coming months fill.

A cancelled booking leaves ``reservations`` for ``cancelled_reservations``, so
what was on the books at some time is put together from both tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import as_datetime, exact_ratio, money, month_start, ts
from innkeep.operators.facts import nights_by_month

BOOKING_COLUMNS = ("reservation_id", "hotel_id", "room_id", "guest_id", "check_in_plan", "check_out_plan", "reservation_date")


def all_bookings(reservations: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Kept and cancelled bookings in one table; ``cancelled_at`` is NULL and ``kept`` true for kept ones."""
    kept = reservations.select(
        *BOOKING_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("cancelled_at"), F.lit(True).alias("kept"))
    return kept.unionByName(cancelled.select(*BOOKING_COLUMNS, "cancelled_at", F.lit(False).alias("kept")))


def on_books(moment: dt.datetime) -> Column:
    """Whether a row of :func:`all_bookings` was entered by ``moment`` and not yet cancelled; NULL times never were."""
    at = ts(moment)
    return F.coalesce((F.col("reservation_date") <= at) & (F.col("kept") | (F.col("cancelled_at") > at)), F.lit(False))


def booking_pace(reservations: DataFrame, cancelled: DataFrame, as_of) -> DataFrame:
    """Nights on the books per hotel and month after ``as_of``, beside the same point a year earlier.

    ``final_year_ago`` is how the month a year earlier ended: all nights kept,
    whenever they were booked.
    """
    as_of = as_datetime(as_of)
    year_ago = as_of.replace(year=as_of.year - 1, day=28 if (as_of.month, as_of.day) == (2, 29) else as_of.day)
    this_month = F.lit(as_of.date().replace(day=1))
    months = nights_by_month(all_bookings(reservations, cancelled).where(
        F.col("check_out_plan") > F.lit(year_ago.date())), "check_in_plan", "check_out_plan")

    def nights(counted: Column) -> Column:
        return F.sum(F.when(counted, F.col("nights")).otherwise(0))

    per_month = months.groupBy("hotel_id", "month").agg(
        nights(on_books(as_of)).alias("now"), nights(on_books(year_ago)).alias("then"), nights(F.col("kept")).alias("final"))
    # A month counts for itself and for the same month a year later.
    none = F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("month").alias("stay_month"), F.col("now").alias("now"), none.alias("then"), none.alias("final")),
        F.struct(F.add_months("month", 12).alias("stay_month"), none.alias("now"), F.col("then").alias("then"),
                 F.col("final").alias("final")))
    rows = per_month.select("hotel_id", F.explode(roles).alias("r")).select("hotel_id", "r.*").where(
        F.col("stay_month") > this_month)
    rows = rows.groupBy("hotel_id", "stay_month").agg(
        F.sum("now").alias("nights_now"), F.sum("then").alias("nights_year_ago"), F.sum("final").alias("final_year_ago"))
    return rows.where("nights_now > 0 OR nights_year_ago > 0").withColumn(
        "pace_pct", exact_ratio("nights_now", "nights_year_ago", factor=100, num_scale=0, den_scale=0).cast(DecimalType(10, 2)))


BOOKING_PACE_SQL = """
WITH b AS (
  SELECT hotel_id, check_in_plan AS a, check_out_plan AS z, reservation_date AS made, TIMESTAMP '9999-01-01' AS gone, TRUE AS kept
  FROM reservations
  UNION ALL SELECT hotel_id, check_in_plan, check_out_plan, reservation_date, cancelled_at, FALSE FROM cancelled_reservations),
n AS (SELECT *, date_trunc('month', unnest(range(a, z, INTERVAL 1 DAY)))::DATE AS month FROM b WHERE z > a),
now AS (SELECT hotel_id, month AS stay_month, count(*) AS n FROM n
  WHERE made <= TIMESTAMP '2026-01-31 12:00:00' AND gone > TIMESTAMP '2026-01-31 12:00:00' GROUP BY 1, 2),
past AS (SELECT hotel_id, (month + INTERVAL 1 YEAR)::DATE AS stay_month, count(*) FILTER (WHERE kept) AS final,
  count(*) FILTER (WHERE made <= TIMESTAMP '2025-01-31 12:00:00' AND gone > TIMESTAMP '2025-01-31 12:00:00') AS n
  FROM n GROUP BY 1, 2),
j AS (SELECT hotel_id, stay_month, coalesce(now.n, 0) AS c, coalesce(past.n, 0) AS y, coalesce(final, 0) AS f
  FROM now FULL JOIN past USING (hotel_id, stay_month) WHERE stay_month > DATE '2026-01-01')
SELECT hotel_id, stay_month, c::BIGINT AS nights_now, y::BIGINT AS nights_year_ago, f::BIGINT AS final_year_ago,
  CASE WHEN y > 0 THEN ((2 * c * 10000 + y) // (2 * y))::DECIMAL(38,0) / 100 END::DECIMAL(10,2) AS pace_pct
FROM j WHERE c > 0 OR y > 0
"""


def cancellation_report(reservations: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per hotel and planned arrival month with cancellations: their share, nights lost and resold, deposits kept.

    A lost night is resold if the same room has a booking for it that was made
    after the cancellation. For that only the latest booking of each room and
    night matters, so every lost night meets one row at most.
    """
    def every_night(rows: DataFrame) -> DataFrame:
        nights = F.sequence(F.col("check_in_plan"), F.date_sub("check_out_plan", 1))
        return rows.where(F.col("check_out_plan") > F.col("check_in_plan")).withColumn("night", F.explode(nights))

    month = month_start("check_in_plan").alias("arrival_month")
    bookings = reservations.groupBy("hotel_id", month).agg(F.count(F.lit(1)).alias("kept"))
    calls = cancelled.groupBy("hotel_id", month).agg(
        F.count(F.lit(1)).alias("cancelled"),
        F.sum(F.greatest(F.datediff("check_out_plan", "check_in_plan"), F.lit(0))).alias("lost_nights"),
        F.sum(F.coalesce("deposit", F.lit(0)) - F.coalesce("refund", F.lit(0))).alias("kept_deposits"))
    latest = every_night(reservations.where(F.col("reservation_date").isNotNull())).groupBy("room_id", "night").agg(
        F.max("reservation_date").alias("latest"))
    resold = every_night(cancelled).join(latest, ["room_id", "night"]).where("latest > cancelled_at").groupBy(
        "hotel_id", month).agg(F.count(F.lit(1)).alias("resold_nights"))
    key = ["hotel_id", "arrival_month"]
    rows = calls.join(bookings, key, "left").join(resold, key, "left")
    share = exact_ratio("cancelled", F.col("cancelled") + F.coalesce("kept", F.lit(0)), factor=100, num_scale=0, den_scale=0)
    return rows.select(
        *key, "cancelled", share.cast(DecimalType(10, 2)).alias("cancelled_pct"), "lost_nights",
        F.coalesce("resold_nights", F.lit(0)).alias("resold_nights"), money("kept_deposits").alias("kept_deposits"))


CANCELLATION_REPORT_SQL = """
WITH c AS (SELECT *, date_trunc('month', check_in_plan)::DATE AS m FROM cancelled_reservations),
k AS (SELECT hotel_id, date_trunc('month', check_in_plan)::DATE AS m, count(*) AS n FROM reservations GROUP BY 1, 2),
l AS (SELECT hotel_id, m, room_id, cancelled_at, unnest(range(check_in_plan, check_out_plan, INTERVAL 1 DAY))::DATE AS night
  FROM c WHERE check_out_plan > check_in_plan),
s AS (SELECT hotel_id, m, count(*) AS n FROM l WHERE EXISTS (SELECT 1 FROM reservations r WHERE r.room_id = l.room_id
  AND r.reservation_date > l.cancelled_at AND r.check_in_plan <= l.night AND r.check_out_plan > l.night) GROUP BY 1, 2),
g AS (SELECT hotel_id, m, count(*) AS n, sum(greatest(check_out_plan - check_in_plan, 0)) AS lost,
  sum(coalesce(deposit, 0) - coalesce(refund, 0)) AS held FROM c GROUP BY 1, 2)
SELECT g.hotel_id, g.m AS arrival_month, g.n::BIGINT AS cancelled,
  (((2 * g.n * 10000 + g.n + coalesce(k.n, 0)) // (2 * (g.n + coalesce(k.n, 0))))::DECIMAL(38,0) / 100)::DECIMAL(10,2) AS cancelled_pct,
  lost::BIGINT AS lost_nights, coalesce(s.n, 0)::BIGINT AS resold_nights, held::DECIMAL(38,2) AS kept_deposits
FROM g LEFT JOIN k USING (hotel_id, m) LEFT JOIN s USING (hotel_id, m)
"""

"""Rooms as stock: how many were needed at once, and when each is free to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.exprs import date


def peak_room_demand(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """The most rooms that bookings of a hotel and room type needed on one night, and when, beside the rooms there are.

    Arrivals and departures are summed per day first, so the running level of a hotel and type goes over its days, not its bookings.
    A booking counts for its booked hotel; those of unknown rooms, or without a night, drop out.
    """
    stays = reservations.where("check_out_plan > check_in_plan").join(rooms.select("room_id", "room_type_id"), "room_id")
    moves = F.explode(F.array(F.struct(F.col("check_in_plan").alias("day"), F.lit(1).alias("n")), F.struct(F.col("check_out_plan").alias("day"), F.lit(-1).alias("n"))))
    key = ["hotel_id", "room_type_id"]
    days = stays.select(*key, moves.alias("move")).groupBy(*key, "move.day").agg(F.sum("move.n").alias("n"))
    by_day = Window.partitionBy(*key).orderBy("day")
    levels = days.select(*key, "day", F.sum("n").over(by_day).alias("level"), F.datediff(F.lead("day").over(by_day), "day").alias("nights"))
    levels = levels.groupBy(*key, "level").agg(F.min("day").alias("first_peak"), F.sum("nights").alias("peak_nights"))
    peaks = levels.groupBy(*key).agg(F.max(F.struct("level", "first_peak", "peak_nights")).alias("peak"))
    stock = rooms.groupBy(*key).agg(F.count(F.lit(1)).alias("rooms"))
    return peaks.join(stock, key, "left").select(
        *key, F.col("peak.level").alias("peak_rooms"), "peak.first_peak", "peak.peak_nights", F.coalesce("rooms", F.lit(0)).cast("bigint").alias("rooms"))


def room_availability(rooms: DataFrame, reservations: DataFrame, first_night, end) -> DataFrame:
    """Unbroken runs of free nights of every room, from ``first_night`` to the day before ``end``.

    Only the planned nights of bookings count, overlapping ones once. A room without bookings is free throughout, a full one has no row.
    """
    first, end = date(first_night), date(end)
    taken = reservations.where((F.col("check_out_plan") > F.col("check_in_plan")) & (F.col("check_out_plan") > first) & (F.col("check_in_plan") < end))
    # The end of the period closes the last run of each room.
    stretches = taken.select("room_id", "check_in_plan", "check_out_plan").union(rooms.select("room_id", end, end))
    earlier = Window.partitionBy("room_id").orderBy("check_in_plan", "check_out_plan").rowsBetween(Window.unboundedPreceding, -1)
    free = stretches.select("room_id", F.greatest(first, F.max("check_out_plan").over(earlier)).alias("free_from"), F.col("check_in_plan").alias("free_until"))
    return free.where("free_until > free_from").join(rooms.select("room_id", "hotel_id", "room_type_id"), "room_id").select(
        "room_id", "hotel_id", "room_type_id", "free_from", "free_until", F.datediff("free_until", "free_from").alias("nights"))


PEAK_ROOM_DEMAND_SQL = """
WITH night AS (
  SELECT r.hotel_id, m.room_type_id, unnest(generate_series(r.check_in_plan, r.check_out_plan - 1, INTERVAL 1 DAY))::DATE AS day
  FROM reservations r JOIN rooms m USING (room_id) WHERE r.check_out_plan > r.check_in_plan),
needed AS (SELECT hotel_id, room_type_id, day, count(*) AS n FROM night GROUP BY ALL),
peak AS (SELECT hotel_id, room_type_id, max(n) AS n FROM needed GROUP BY ALL)
SELECT hotel_id, room_type_id, n AS peak_rooms, min(day) AS first_peak, count(*) AS peak_nights,
  (SELECT count(*) FROM rooms m WHERE m.hotel_id = p.hotel_id AND m.room_type_id = p.room_type_id) AS rooms
FROM peak p JOIN needed USING (hotel_id, room_type_id, n) GROUP BY hotel_id, room_type_id, n
"""

ROOM_AVAILABILITY_SQL = """
WITH day AS (SELECT unnest(generate_series(DATE '2026-02-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS night),
free AS (
  SELECT m.*, night, night - row_number() OVER (PARTITION BY room_id ORDER BY night)::INT AS run FROM rooms m, day
  WHERE NOT EXISTS (SELECT 1 FROM reservations r WHERE r.room_id = m.room_id AND night >= r.check_in_plan AND night < r.check_out_plan))
SELECT room_id, hotel_id, room_type_id, min(night) AS free_from, max(night) + 1 AS free_until, count(*)::INT AS nights
FROM free GROUP BY room_id, hotel_id, room_type_id, run
"""

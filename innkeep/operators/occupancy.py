"""Stays, no-shows and room occupancy over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import as_datetime, days_between, exact_ratio, line_amount, money, month_start, ts
from innkeep.operators.facts import line_totals_by_stay, payment_totals
from innkeep.sources.tables import Tables


def table_row_counts(t: Tables) -> DataFrame:
    """Row counts of the hotels, rooms, guests, reservations and payments tables; 0 for an empty one."""
    frames = [
        getattr(t, name).agg(F.count(F.lit(1)).alias("count")).withColumn("table_name", F.lit(name))
        for name in ("hotels", "rooms", "guests", "reservations", "payments")
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", F.col("count").cast("long").alias("row_count"))


def hotel_locations(t: Tables) -> DataFrame:
    """Each hotel's coordinates read from its stored location point."""
    return t.hotels.select(
        "hotel_id", F.col("location.lat").alias("latitude"), F.col("location.lon").alias("longitude")
    )


def open_stays(t: Tables, as_of) -> DataFrame:
    """Stays without check-out at ``as_of``: days open and whether the plan says they should have left."""
    as_of = as_datetime(as_of)
    stays = t.check_info.where(F.col("check_out_fact").isNull() & (F.col("check_in_fact") <= ts(as_of)))
    rows = stays.join(t.reservations.select("reservation_id", "check_out_plan"), "reservation_id", "left")
    return rows.select(
        "check_in_id", "reservation_id", "check_in_fact", "check_out_plan",
        days_between(ts(as_of), "check_in_fact").alias("days_open"),
        (F.col("check_out_plan") < F.lit(as_of.date())).alias("overdue"),
    )


def no_show_report(t: Tables, as_of) -> DataFrame:
    """Past bookings never checked in, per booked hotel and month of planned arrival."""
    as_of = as_datetime(as_of)
    past = t.reservations.where(F.col("check_in_plan") < F.lit(as_of.date()))
    stays = t.check_info.select("reservation_id").where(F.col("reservation_id").isNotNull()).distinct()
    missed = past.join(stays, "reservation_id", "left_anti")
    return missed.groupBy("hotel_id", month_start("check_in_plan").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("no_shows"),
        F.sum(F.datediff("check_out_plan", "check_in_plan")).cast("long").alias("lost_nights"),
    )


def stay_deviation_summary(t: Tables) -> DataFrame:
    """Late arrivals, early departures, overstays and open stays per booked hotel and arrival month."""
    rows = t.check_info.join(
        t.reservations.select("reservation_id", "hotel_id", "check_in_plan", "check_out_plan"), "reservation_id"
    )
    out_day = F.to_date("check_out_fact")

    def flag(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return rows.groupBy("hotel_id", month_start("check_in_plan").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("stays"),
        flag(F.to_date("check_in_fact") > F.col("check_in_plan")).alias("late_arrivals"),
        flag(F.col("check_out_fact").isNotNull() & (out_day < F.col("check_out_plan"))).alias("early_departures"),
        flag(F.col("check_out_fact").isNotNull() & (out_day > F.col("check_out_plan"))).alias("overstays"),
        flag(F.col("check_out_fact").isNull()).alias("open_stays"),
    )


def _stay_rooms(t: Tables, as_of) -> DataFrame:
    """Stays with their room's hotel and type and the half-open range of nights they occupy."""
    as_of = as_datetime(as_of)
    return (
        t.check_info.select("reservation_id", "check_in_fact", "check_out_fact")
        .join(t.reservations.select("reservation_id", "room_id"), "reservation_id")
        .join(t.rooms.select("room_id", "hotel_id", "room_type_id"), "room_id")
        .select(
            "room_id", "hotel_id", "room_type_id",
            F.to_date("check_in_fact").alias("first_night"),
            F.to_date(F.coalesce(F.col("check_out_fact"), ts(as_of))).alias("end_day"),
        )
        .where(F.col("end_day") > F.col("first_night"))
    )


def daily_occupancy(t: Tables, as_of) -> DataFrame:
    """Rooms occupied per hotel and night from actual stays, against counted rooms.

    Each stay expands to its nights; (room, night) pairs are deduplicated
    before counting, and only nights with an occupied room appear.
    """
    nights = _stay_rooms(t, as_of).select(
        "hotel_id", "room_id",
        F.explode(F.sequence("first_night", F.date_sub("end_day", 1))).alias("night"),
    )
    occupied = nights.distinct().groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("occupied_rooms"))
    rooms = t.rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    return occupied.join(rooms, "hotel_id").select(
        "hotel_id", "night", "occupied_rooms", "rooms",
        exact_ratio("occupied_rooms", "rooms", factor=100, num_scale=0, den_scale=0)
        .cast(DecimalType(10, 2)).alias("occupancy_pct"),
    )


DAILY_OCCUPANCY_SQL = """
WITH s AS (SELECT ro.hotel_id, ro.room_id, c.check_in_fact::DATE AS a,
    coalesce(c.check_out_fact, TIMESTAMP '2026-01-31 12:00:00')::DATE AS b
  FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id JOIN rooms ro ON ro.room_id = r.room_id),
n AS (SELECT DISTINCT hotel_id, room_id, unnest(range(a, b, INTERVAL 1 DAY))::DATE AS night FROM s WHERE b > a),
o AS (SELECT hotel_id, night, count(*) AS occupied_rooms FROM n GROUP BY 1, 2),
k AS (SELECT hotel_id, count(*) AS rooms FROM rooms GROUP BY 1)
SELECT o.hotel_id, night, occupied_rooms::BIGINT AS occupied_rooms, rooms::BIGINT AS rooms,
  (((2 * occupied_rooms * 10000 + rooms) // (2 * rooms))::DECIMAL(38,0) / 100)::DECIMAL(10,2) AS occupancy_pct
FROM o JOIN k ON k.hotel_id = o.hotel_id
"""


def monthly_occupancy_by_type(t: Tables, as_of) -> DataFrame:
    """Occupied room nights per room's hotel, type and month, against counted room capacity.

    Each stay expands to the months it touches (not to single nights) and
    contributes the nights falling in each month.
    """
    stays = _stay_rooms(t, as_of)
    months = stays.select(
        "hotel_id", "room_type_id", "first_night", "end_day",
        F.explode(
            F.sequence(F.trunc("first_night", "month"), F.trunc(F.date_sub("end_day", 1), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    in_month = F.datediff(
        F.least(F.col("end_day"), F.add_months("month", 1)), F.greatest(F.col("first_night"), F.col("month"))
    )
    nights = months.groupBy("hotel_id", "room_type_id", "month").agg(F.sum(in_month).cast("long").alias("nights"))
    rooms = t.rooms.groupBy("hotel_id", "room_type_id").agg(F.count(F.lit(1)).alias("rooms"))
    rows = nights.where(F.col("nights") > 0).join(rooms, ["hotel_id", "room_type_id"]).withColumn(
        "capacity", (F.col("rooms") * F.dayofmonth(F.last_day("month"))).cast("long")
    )
    return rows.select(
        "hotel_id", "room_type_id", "month", "nights", "capacity",
        exact_ratio("nights", "capacity", factor=100, num_scale=0, den_scale=0).cast(DecimalType(10, 2)).alias("occupancy_pct"),
    )


MONTHLY_OCCUPANCY_BY_TYPE_SQL = """
WITH s AS (SELECT ro.hotel_id, ro.room_type_id, c.check_in_fact::DATE AS a,
    coalesce(c.check_out_fact, TIMESTAMP '2026-01-31 12:00:00')::DATE AS b
  FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id JOIN rooms ro ON ro.room_id = r.room_id),
n AS (SELECT hotel_id, room_type_id, date_trunc('month', unnest(range(a, b, INTERVAL 1 DAY)))::DATE AS month
  FROM s WHERE b > a),
g AS (SELECT hotel_id, room_type_id, month, count(*) AS nights FROM n GROUP BY 1, 2, 3),
k AS (SELECT hotel_id, room_type_id, count(*) AS rooms FROM rooms GROUP BY 1, 2),
j AS (SELECT g.*, (k.rooms * day(last_day(g.month)))::BIGINT AS capacity FROM g JOIN k USING (hotel_id, room_type_id))
SELECT hotel_id, room_type_id, month, nights::BIGINT AS nights, capacity,
  (((2 * nights * 10000 + capacity) // (2 * capacity))::DECIMAL(38,0) / 100)::DECIMAL(10,2) AS occupancy_pct
FROM j
"""


def room_utilisation(t: Tables) -> DataFrame:
    """Per room: bookings, planned nights and actual nights over all time, rooms never booked included."""
    planned = t.reservations.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.datediff("check_out_plan", "check_in_plan")).alias("planned_nights"),
    )
    actual = (
        t.check_info.where(F.col("check_out_fact").isNotNull())
        .groupBy("reservation_id")
        .agg(F.sum(days_between("check_out_fact", "check_in_fact")).alias("nights"))
        .join(t.reservations.select("reservation_id", "room_id"), "reservation_id")
        .groupBy("room_id")
        .agg(F.sum("nights").alias("actual_nights"))
    )
    return (
        t.rooms.select("room_id", "hotel_id", "room_number")
        .join(planned, "room_id", "left")
        .join(actual, "room_id", "left")
        .select(
            "room_id", "hotel_id", "room_number",
            F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
            F.coalesce("planned_nights", F.lit(0)).cast("long").alias("planned_nights"),
            F.coalesce("actual_nights", F.lit(0)).cast("long").alias("actual_nights"),
        )
    )


ROOM_UTILISATION_SQL = """
WITH p AS (SELECT room_id, count(*) AS b, sum(check_out_plan - check_in_plan) AS pn FROM reservations GROUP BY 1),
a AS (SELECT r.room_id, sum(c.check_out_fact::DATE - c.check_in_fact::DATE) AS an
  FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id
  WHERE c.check_out_fact IS NOT NULL GROUP BY 1)
SELECT ro.room_id, ro.hotel_id, ro.room_number, coalesce(b, 0)::BIGINT AS bookings,
  coalesce(pn, 0)::BIGINT AS planned_nights, coalesce(an, 0)::BIGINT AS actual_nights
FROM rooms ro LEFT JOIN p ON p.room_id = ro.room_id LEFT JOIN a ON a.room_id = ro.room_id
"""


def guest_profile(t: Tables, as_of) -> DataFrame:
    """One profile row per guest: bookings, stays, no-shows, payments, service spend, last visit."""
    as_of = as_datetime(as_of)
    stays = t.check_info.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("stays"), F.max("check_in_fact").alias("last_check_in")
    )
    spend = (
        line_totals_by_stay(t)
        .join(t.check_info.select("check_in_id", "reservation_id"), "check_in_id")
        .groupBy("reservation_id")
        .agg(F.sum("service_cost").alias("service_spend"))
    )
    per_booking = (
        t.reservations.select("reservation_id", "guest_id", "check_in_plan")
        .join(stays, "reservation_id", "left")
        .join(payment_totals(t), "reservation_id", "left")
        .join(spend, "reservation_id", "left")
    )
    no_show = F.when(F.col("stays").isNull() & (F.col("check_in_plan") < F.lit(as_of.date())), 1).otherwise(0)
    per_guest = per_booking.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.coalesce("stays", F.lit(0))).alias("stays"),
        F.sum(no_show).alias("no_shows"),
        F.sum("total_paid").alias("paid"),
        F.sum("service_spend").alias("service_spend"),
        F.max("last_check_in").alias("last_check_in"),
    )
    return (
        t.guests.select("guest_id")
        .join(per_guest, "guest_id", "left")
        .select(
            "guest_id",
            F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
            F.coalesce("stays", F.lit(0)).cast("long").alias("stays"),
            F.coalesce("no_shows", F.lit(0)).cast("long").alias("no_shows"),
            money(F.coalesce("paid", F.lit(0))).alias("paid"),
            money(F.coalesce("service_spend", F.lit(0))).alias("service_spend"),
            "last_check_in",
        )
    )


GUEST_PROFILE_SQL = """
WITH b AS (SELECT guest_id, count(*) AS n FROM reservations GROUP BY 1),
s AS (SELECT r.guest_id, count(*) AS n, max(c.check_in_fact) AS last FROM check_info c
  JOIN reservations r ON r.reservation_id = c.reservation_id GROUP BY 1),
ns AS (SELECT guest_id, count(*) AS n FROM reservations r WHERE check_in_plan < DATE '2026-01-31'
  AND NOT EXISTS (SELECT 1 FROM check_info c WHERE c.reservation_id = r.reservation_id) GROUP BY 1),
p AS (SELECT r.guest_id, sum(p.amount) AS paid FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id GROUP BY 1),
sv AS (SELECT r.guest_id, sum(g.quantity * s.service_price) AS spend FROM guest_services g
  JOIN services s ON s.service_id = g.service_id JOIN check_info c ON c.check_in_id = g.check_in_id
  JOIN reservations r ON r.reservation_id = c.reservation_id GROUP BY 1)
SELECT g.guest_id, coalesce(b.n, 0)::BIGINT AS bookings, coalesce(s.n, 0)::BIGINT AS stays,
  coalesce(ns.n, 0)::BIGINT AS no_shows, coalesce(p.paid, 0)::DECIMAL(38,2) AS paid,
  coalesce(sv.spend, 0)::DECIMAL(38,2) AS service_spend, s.last AS last_check_in
FROM guests g LEFT JOIN b USING (guest_id) LEFT JOIN s USING (guest_id) LEFT JOIN ns USING (guest_id)
LEFT JOIN p USING (guest_id) LEFT JOIN sv USING (guest_id)
"""


OPEN_STAYS_SQL = """
SELECT c.check_in_id, c.reservation_id, c.check_in_fact, r.check_out_plan,
  (DATE '2026-01-31' - c.check_in_fact::DATE)::INTEGER AS days_open, r.check_out_plan < DATE '2026-01-31' AS overdue
FROM check_info c LEFT JOIN reservations r ON r.reservation_id = c.reservation_id
WHERE c.check_out_fact IS NULL AND c.check_in_fact <= TIMESTAMP '2026-01-31 12:00:00'
"""

NO_SHOW_REPORT_SQL = """
SELECT hotel_id, date_trunc('month', check_in_plan)::DATE AS arrival_month, count(*)::BIGINT AS no_shows,
  sum(check_out_plan - check_in_plan)::BIGINT AS lost_nights
FROM reservations r WHERE check_in_plan < DATE '2026-01-31'
  AND NOT EXISTS (SELECT 1 FROM check_info c WHERE c.reservation_id = r.reservation_id)
GROUP BY 1, 2
"""

STAY_DEVIATION_SUMMARY_SQL = """
SELECT r.hotel_id, date_trunc('month', r.check_in_plan)::DATE AS arrival_month, count(*)::BIGINT AS stays,
  count(*) FILTER (WHERE c.check_in_fact::DATE > r.check_in_plan)::BIGINT AS late_arrivals,
  count(*) FILTER (WHERE c.check_out_fact::DATE < r.check_out_plan)::BIGINT AS early_departures,
  count(*) FILTER (WHERE c.check_out_fact::DATE > r.check_out_plan)::BIGINT AS overstays,
  count(*) FILTER (WHERE c.check_out_fact IS NULL)::BIGINT AS open_stays
FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id GROUP BY 1, 2
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'hotels' AS table_name, count(*)::BIGINT AS row_count FROM hotels
UNION ALL SELECT 'rooms', count(*) FROM rooms
UNION ALL SELECT 'guests', count(*) FROM guests
UNION ALL SELECT 'reservations', count(*) FROM reservations
UNION ALL SELECT 'payments', count(*) FROM payments
"""

HOTEL_LOCATIONS_SQL = """
SELECT hotel_id, location.lat AS latitude, location.lon AS longitude FROM hotels
"""

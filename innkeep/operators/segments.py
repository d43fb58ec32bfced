"""Guest, service and occupancy segmentations.

Rules are tested in order and the first match wins; thresholds are keyword
arguments. Boundaries are compared exactly (decimal or integer
cross-multiplication), never through a rounded percentage.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import as_datetime, days_between, exact_ratio, money, ts
from innkeep.operators.facts import payment_totals, stay_totals
from innkeep.sources.tables import Tables


def _dec(x) -> F.Column:
    return F.lit(Decimal(str(x)))


def guest_tiers(t: Tables, vip_stays: int = 3, vip_spend=100000, loyal_stays: int = 1,
                loyal_low=50000, loyal_high=100000) -> DataFrame:
    """vip / loyal / newcomer per paying guest, counting payment rows as stays.

    A booking paid in three rows counts three times, as the joined rows do;
    so a guest with 2-3 rows and spend above the vip limit is a newcomer.
    """
    per_guest = (
        payment_totals(t)
        .join(t.reservations.select("reservation_id", "guest_id"), "reservation_id")
        .groupBy("guest_id")
        .agg(F.sum("payment_rows").alias("stays"), F.sum("total_paid").alias("total_spent"))
        .join(t.guests.select("guest_id", "last_name", "first_name"), "guest_id")
    )
    spent = F.col("total_spent")
    segment = (
        F.when((F.col("stays") > vip_stays) & (spent > _dec(vip_spend)), "vip")
        .when((F.col("stays") > loyal_stays) & spent.between(_dec(loyal_low), _dec(loyal_high)), "loyal")
        .otherwise("newcomer")
    )
    return per_guest.select(
        "guest_id", "last_name", "first_name", F.col("stays").cast("long"),
        money("total_spent").alias("total_spent"), segment.alias("segment"),
    ).orderBy(F.col("stays").desc())


GUEST_TIERS_SQL = """
WITH a AS (SELECT g.guest_id, g.last_name, g.first_name, count(*)::BIGINT AS stays,
    sum(p.amount)::DECIMAL(38,2) AS total_spent
  FROM guests g JOIN reservations r ON r.guest_id = g.guest_id JOIN payments p ON p.reservation_id = r.reservation_id
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN stays > 3 AND total_spent > 100000 THEN 'vip'
  WHEN stays > 1 AND total_spent BETWEEN 50000 AND 100000 THEN 'loyal' ELSE 'newcomer' END AS segment
FROM a
"""


def guest_rfm(t: Tables, as_of, recent_days: int = 30, lapsed_days: int = 30, dormant_days: int = 180,
              dormant_frequency: int = 3, high_value=40000) -> DataFrame:
    """Recency, frequency and money per guest over bookings with both a stay and a payment.

    Frequency counts joined rows (stays x payments per booking) and money
    sums payments over them, so a payment counts once per stay row.
    """
    as_of = as_datetime(as_of)
    per_booking = (
        stay_totals(t)
        .join(payment_totals(t), "reservation_id")
        .join(t.reservations.select("reservation_id", "guest_id"), "reservation_id")
    )
    per_guest = (
        per_booking.groupBy("guest_id")
        .agg(
            F.max("last_check_in").alias("last_check_in"),
            F.sum(F.col("stay_rows") * F.col("payment_rows")).alias("frequency"),
            F.sum(F.col("total_paid") * F.col("stay_rows").cast(DecimalType(20, 0))).alias("monetary"),
        )
        .join(t.guests.select("guest_id", "last_name", "first_name"), "guest_id")
    )
    r = days_between(ts(as_of), "last_check_in")
    f, m = F.col("frequency"), F.col("monetary")
    segment = (
        F.when((f >= 2) & (F.col("recency_days") <= recent_days), "active_loyal")
        .when((f == 1) & (F.col("recency_days") > lapsed_days), "one_time_lapsed")
        .when((f >= dormant_frequency) & (F.col("recency_days") > dormant_days), "dormant_vip")
        .when((m > _dec(high_value)) & (F.col("recency_days") <= recent_days), "high_value")
        .otherwise("other")
    )
    return per_guest.select(
        "guest_id", "last_name", "first_name", r.alias("recency_days"), f.cast("long").alias("frequency"),
        money(m).alias("monetary"),
    ).withColumn("segment", segment).orderBy("recency_days")


GUEST_RFM_SQL = """
WITH a AS (SELECT g.guest_id, g.last_name, g.first_name,
    (DATE '2026-01-31' - max(c.check_in_fact)::DATE)::INTEGER AS recency_days,
    count(*)::BIGINT AS frequency, sum(p.amount)::DECIMAL(38,2) AS monetary
  FROM guests g JOIN reservations r ON r.guest_id = g.guest_id
  JOIN check_info c ON c.reservation_id = r.reservation_id JOIN payments p ON p.reservation_id = r.reservation_id
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN frequency >= 2 AND recency_days <= 30 THEN 'active_loyal'
  WHEN frequency = 1 AND recency_days > 30 THEN 'one_time_lapsed'
  WHEN frequency >= 3 AND recency_days > 180 THEN 'dormant_vip'
  WHEN monetary > 40000 AND recency_days <= 30 THEN 'high_value' ELSE 'other' END AS segment
FROM a
"""


def service_pareto(t: Tables, share=Decimal("0.2")) -> DataFrame:
    """key_asset when a catalogue service's revenue is strictly above ``share`` of all
    service revenue, else secondary; unsold services are kept with NULL measures.

    The grand total is a window over the catalogue rows, which are few.
    """
    per_service = t.guest_services.groupBy("service_id").agg(F.sum("quantity").alias("quantity"))
    rows = t.services.select("service_id", "service_name", "service_price").join(per_service, "service_id", "left")
    revenue = money(F.col("quantity").cast(DecimalType(20, 0)) * F.col("service_price"))
    rows = rows.select("service_id", "service_name", F.col("quantity").cast("long"), revenue.alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    category = F.when(F.col("revenue") > F.col("_total") * _dec(share), "key_asset").otherwise("secondary")
    return rows.withColumn("_total", total).select(
        "service_id", "service_name", "quantity", "revenue", category.alias("category")
    )


SERVICE_PARETO_SQL = """
WITH a AS (SELECT s.service_id, s.service_name, sum(g.quantity)::BIGINT AS quantity,
    sum(g.quantity * s.service_price)::DECIMAL(38,2) AS revenue
  FROM services s LEFT JOIN guest_services g ON g.service_id = s.service_id GROUP BY 1, 2),
tot AS (SELECT sum(g.quantity * s.service_price) AS total FROM guest_services g JOIN services s
  ON s.service_id = g.service_id)
SELECT service_id, service_name, quantity, revenue,
  CASE WHEN revenue > total * 0.2 THEN 'key_asset' ELSE 'secondary' END AS category
FROM a, tot
"""


def occupancy_segments(t: Tables, as_of, high=35, optimal_low=30, underused_low=10,
                       underused_high=29) -> DataFrame:
    """Occupancy per hotel and room type over the last month of nights from priced stays.

    D = days in the month of ``as_of``; capacity = counted rooms x D; nights
    of stays that began at or after ``as_of`` - D days, open stays counted to
    ``as_of``, attributed to the booked hotel and the room's type. Bands are
    tested on the unrounded percentage, so 29 < p < 30 is critical_idle.
    """
    as_of = as_datetime(as_of)
    days = calendar.monthrange(as_of.year, as_of.month)[1]
    since = as_of - dt.timedelta(days=days)
    groups = (
        t.rooms.select("hotel_id", "room_type_id")
        .join(t.hotels.select("hotel_id", "hotel_name"), "hotel_id")
        .join(t.room_types.select("room_type_id", "type_name"), "room_type_id")
        .groupBy("hotel_id", "room_type_id", "hotel_name", "type_name")
        .agg(F.count(F.lit(1)).alias("rooms"))
    )
    nights = days_between(F.coalesce(F.col("check_out_fact"), ts(as_of)), "check_in_fact")
    sold = (
        t.check_info.where(F.col("check_in_fact") >= ts(since))
        .join(t.reservations.select("reservation_id", "hotel_id", "room_id"), "reservation_id")
        .join(t.rooms.select("room_id", "room_type_id"), "room_id")
        .join(t.hotel_room_prices.select("hotel_id", "room_type_id"), ["hotel_id", "room_type_id"], "left_semi")
        .groupBy("hotel_id", "room_type_id")
        .agg(F.sum(nights).alias("nights_sold"))
    )
    rows = groups.join(sold, ["hotel_id", "room_type_id"], "left").select(
        "hotel_id", "room_type_id", "hotel_name", "type_name", "rooms",
        F.coalesce("nights_sold", F.lit(0)).cast("long").alias("nights_sold"),
        (F.col("rooms") * days).cast("long").alias("capacity_nights"),
    )
    sold100, cap = F.col("nights_sold") * 100, F.col("capacity_nights")
    strategy = (
        F.when(sold100 > cap * high, "high_demand")
        .when((sold100 >= cap * optimal_low) & (sold100 <= cap * high), "optimal")
        .when((sold100 >= cap * underused_low) & (sold100 <= cap * underused_high), "underused")
        .otherwise("critical_idle")
    )
    return rows.select(
        "hotel_id", "room_type_id", "hotel_name", "type_name", "rooms", "nights_sold", "capacity_nights",
        exact_ratio("nights_sold", "capacity_nights", factor=100, num_scale=0, den_scale=0)
        .cast(DecimalType(10, 2)).alias("occupancy_pct"),
        strategy.alias("strategy"),
    ).orderBy(F.col("occupancy_pct").desc())


OCCUPANCY_SEGMENTS_SQL = """
WITH g AS (SELECT ro.hotel_id, ro.room_type_id, h.hotel_name, rt.type_name, count(*) AS rooms
  FROM rooms ro JOIN hotels h ON h.hotel_id = ro.hotel_id JOIN room_types rt ON rt.room_type_id = ro.room_type_id
  GROUP BY 1, 2, 3, 4),
s AS (SELECT r.hotel_id, ro.room_type_id,
    sum(coalesce(c.check_out_fact, TIMESTAMP '2026-01-31 12:00:00')::DATE - c.check_in_fact::DATE) AS n
  FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id
  JOIN rooms ro ON ro.room_id = r.room_id
  WHERE c.check_in_fact >= TIMESTAMP '2025-12-31 12:00:00'
    AND EXISTS (SELECT 1 FROM hotel_room_prices hp WHERE hp.hotel_id = r.hotel_id AND hp.room_type_id = ro.room_type_id)
  GROUP BY 1, 2),
j AS (SELECT g.*, coalesce(s.n, 0)::BIGINT AS nights_sold, (g.rooms * 31)::BIGINT AS capacity_nights
  FROM g LEFT JOIN s ON s.hotel_id = g.hotel_id AND s.room_type_id = g.room_type_id)
SELECT hotel_id, room_type_id, hotel_name, type_name, rooms::BIGINT AS rooms, nights_sold, capacity_nights,
  ((sign(nights_sold) * ((2 * abs(nights_sold) * 10000 + capacity_nights) // (2 * capacity_nights)))::DECIMAL(38,0)
    / 100)::DECIMAL(10,2) AS occupancy_pct,
  CASE WHEN nights_sold * 100 > capacity_nights * 35 THEN 'high_demand'
    WHEN nights_sold * 100 >= capacity_nights * 30 AND nights_sold * 100 <= capacity_nights * 35 THEN 'optimal'
    WHEN nights_sold * 100 >= capacity_nights * 10 AND nights_sold * 100 <= capacity_nights * 29 THEN 'underused'
    ELSE 'critical_idle' END AS strategy
FROM j
"""


def guest_segment_mix(t: Tables, as_of) -> DataFrame:
    """Number of guests per (tier, RFM segment); guests without an RFM row get NULL."""
    tiers = guest_tiers(t).select("guest_id", F.col("segment").alias("tier"))
    rfm = guest_rfm(t, as_of).select("guest_id", F.col("segment").alias("rfm_segment"))
    return tiers.join(rfm, "guest_id", "left").groupBy("tier", "rfm_segment").agg(
        F.count(F.lit(1)).alias("guests")
    )


GUEST_SEGMENT_MIX_SQL = "WITH t AS (" + GUEST_TIERS_SQL + "), f AS (" + GUEST_RFM_SQL + """)
SELECT t.segment AS tier, f.segment AS rfm_segment, count(*)::BIGINT AS guests
FROM t LEFT JOIN f ON f.guest_id = t.guest_id GROUP BY 1, 2
"""

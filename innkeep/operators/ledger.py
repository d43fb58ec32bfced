"""The hotels' monthly ledger: what was earned, what was paid, and what is open."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import as_datetime, line_amount, money, month_start
from innkeep.operators.facts import nights_by_month
from innkeep.sources.tables import Tables

PARTS = ("room_earned", "service_earned", "received")


def earned_revenue_ledger(t: Tables, as_of) -> DataFrame:
    """Per booked hotel and month: nights and services earned, payments received, and the running balance.

    A booking earns its price for every planned night before the day of
    ``as_of``, whether the guest came or not; bookings without a price earn
    nothing. A positive balance is owed by guests, a negative one held in
    advance. Replayed payments count once.
    """
    today = F.lit(as_datetime(as_of).date())
    bookings = t.reservations.select("reservation_id", "hotel_id")
    past = t.reservations.select(
        "hotel_id", "room_id", "check_in_plan", F.least(F.col("check_out_plan"), today).alias("end"))
    nights = (
        nights_by_month(past, "check_in_plan", "end")
        .join(t.rooms.select("room_id", "room_type_id"), "room_id")
        .groupBy("hotel_id", "room_type_id", "month").agg(F.sum("nights").alias("nights"))
        .join(t.hotel_room_prices.where(F.col("price").isNotNull()).distinct(), ["hotel_id", "room_type_id"])
        .select("hotel_id", "month", (F.col("price") * F.col("nights").cast(DecimalType(18, 0))).alias("room_earned"))
    )
    services = (
        t.guest_services.join(t.services.select("service_id", "service_price"), "service_id")
        .groupBy("check_in_id", month_start("service_date").alias("month")).agg(F.sum(line_amount()).alias("service_earned"))
        .where(F.col("month").isNotNull() & F.col("service_earned").isNotNull())
        .join(t.check_info.select("check_in_id", "reservation_id"), "check_in_id")
        .join(bookings, "reservation_id")
    )
    payments = (
        t.payments.where(F.col("payment_date").isNotNull() & F.col("amount").isNotNull())
        .dropDuplicates(["payment_id"])
        .groupBy("reservation_id", month_start("payment_date").alias("month")).agg(F.sum("amount").alias("received"))
        .join(bookings, "reservation_id")
    )

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("hotel_id", "month", *[(money(p) if p == name else money(F.lit(0))).alias(p) for p in PARTS])

    entries = reduce(DataFrame.unionByName, map(part, (nights, services, payments), PARTS))
    months = entries.groupBy("hotel_id", "month").agg(*[money(F.sum(p)).alias(p) for p in PARTS])
    so_far = Window.partitionBy("hotel_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("room_earned") + F.col("service_earned") - F.col("received")
    return months.withColumn("balance", money(F.sum(change).over(so_far)))


EARNED_REVENUE_LEDGER_SQL = """
WITH n AS (SELECT r.hotel_id, ro.room_type_id,
    unnest(range(check_in_plan, least(check_out_plan, DATE '2026-01-31'), INTERVAL 1 DAY))::DATE AS night
  FROM reservations r JOIN rooms ro ON ro.room_id = r.room_id),
e AS (
  SELECT n.hotel_id, date_trunc('month', night)::DATE AS month, price AS room, 0 AS service, 0 AS paid
  FROM n JOIN (SELECT DISTINCT * FROM hotel_room_prices) p ON p.hotel_id = n.hotel_id AND p.room_type_id = n.room_type_id
  WHERE price IS NOT NULL
  UNION ALL
  SELECT r.hotel_id, date_trunc('month', service_date)::DATE, 0, quantity * service_price, 0
  FROM guest_services g JOIN services s ON s.service_id = g.service_id JOIN check_info c ON c.check_in_id = g.check_in_id
  JOIN reservations r ON r.reservation_id = c.reservation_id
  WHERE service_date IS NOT NULL AND quantity * service_price IS NOT NULL
  UNION ALL
  SELECT r.hotel_id, date_trunc('month', payment_date)::DATE, 0, 0, amount
  FROM (SELECT DISTINCT payment_id, reservation_id, payment_date, amount FROM payments) p
  JOIN reservations r ON r.reservation_id = p.reservation_id WHERE payment_date IS NOT NULL AND amount IS NOT NULL),
g AS (SELECT hotel_id, month, sum(room) AS a, sum(service) AS b, sum(paid) AS c FROM e GROUP BY 1, 2)
SELECT hotel_id, month, a::DECIMAL(38,2) AS room_earned, b::DECIMAL(38,2) AS service_earned, c::DECIMAL(38,2) AS received,
  (sum(a + b - c) OVER (PARTITION BY hotel_id ORDER BY month))::DECIMAL(38,2) AS balance FROM g
"""

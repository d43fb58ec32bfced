"""Which payment settled which charge of a booking, first in, first out.

Charges and payments of a booking are laid end to end, each as a stretch of one
money line. Where a charge's stretch and a payment's overlap, the payment
settles the charge. All ends of both are swept in one order, so the work grows
with their number and never with their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.exprs import line_amount, money
from innkeep.sources.tables import Tables


def booking_charges(t: Tables) -> DataFrame:
    """``(reservation_id, day, night, guest_service_id, amount)``: every planned night and service line with a positive amount."""
    priced = t.reservations.join(t.rooms.select("room_id", "room_type_id"), "room_id").join(
        t.hotel_room_prices.where("price > 0"), ["hotel_id", "room_type_id"])
    nights = priced.where("check_out_plan > check_in_plan").select(
        "reservation_id", F.explode(F.sequence("check_in_plan", F.date_sub("check_out_plan", 1))).alias("night"), F.col("price").alias("amount"))
    stays = t.check_info.select("check_in_id", "reservation_id").join(t.reservations.select("reservation_id"), "reservation_id")
    lines = t.guest_services.join(t.services.select("service_id", "service_price"), "service_id").join(stays, "check_in_id")
    none = F.lit(None)
    return nights.select("reservation_id", F.col("night").alias("day"), "night", none.cast("bigint").alias("guest_service_id"), money("amount").alias("amount")).union(
        lines.select("reservation_id", F.to_date("service_date"), none.cast("date"), "guest_service_id", money(line_amount())).where(line_amount() > 0))


def payment_allocation(t: Tables) -> DataFrame:
    """``(reservation_id, payment_id, night, guest_service_id, settled)``: each part of a charge that a payment covers.

    Charges go by day, a day's night before its service lines; payments by date, undated ones last. A replayed payment counts once.
    Amounts that are NULL, 0 or negative, and those of unknown bookings, drop out; so do unpaid charges and money left over.
    """
    charges = booking_charges(t).select(
        "reservation_id", F.lit(0).alias("kind"), F.col("day").cast("timestamp_ntz").alias("at"), F.coalesce("guest_service_id", F.lit(-1 << 62)).alias("place"),
        "amount", F.struct("night", "guest_service_id").alias("charge"), F.lit(None).cast("bigint").alias("payment_id"))
    paid = t.payments.where("amount > 0").dropDuplicates(["payment_id"]).join(t.reservations.select("reservation_id"), "reservation_id", "left_semi")
    paid = paid.select("reservation_id", F.lit(1), F.col("payment_date"), F.col("payment_id"), money("amount"),
                       F.lit(None).cast("struct<night: date, guest_service_id: bigint>"), "payment_id")
    of_kind = Window.partitionBy("reservation_id", "kind").orderBy(F.col("at").asc_nulls_last(), "place").rowsBetween(Window.unboundedPreceding, 0)
    ends = charges.union(paid).repartition("reservation_id").withColumn("end", money(F.sum("amount").over(of_kind)))
    # Read from the far end, the last charge and payment met are those that the stretch below belongs to.
    from_far = Window.partitionBy("reservation_id").orderBy(F.col("end").desc())
    parts = ends.select("reservation_id", F.last("charge", True).over(from_far).alias("charge"), F.last("payment_id", True).over(from_far).alias("payment_id"),
                        money(F.col("end") - F.lead("end", 1, 0).over(from_far)).alias("settled"))
    return parts.where("settled > 0 AND charge IS NOT NULL AND payment_id IS NOT NULL").select(
        "reservation_id", "payment_id", "charge.night", "charge.guest_service_id", "settled")


PAYMENT_ALLOCATION_SQL = """
WITH charge AS (
  SELECT reservation_id, night AS day, night, NULL::BIGINT AS guest_service_id, price AS amount
  FROM (SELECT r.reservation_id, p.price, unnest(generate_series(r.check_in_plan, r.check_out_plan - 1, INTERVAL 1 DAY))::DATE AS night
        FROM reservations r JOIN rooms m USING (room_id)
        JOIN hotel_room_prices p ON p.hotel_id = r.hotel_id AND p.room_type_id = m.room_type_id WHERE r.check_out_plan > r.check_in_plan)
  UNION ALL
  SELECT r.reservation_id, g.service_date::DATE, NULL, g.guest_service_id, g.quantity * s.service_price
  FROM guest_services g JOIN services s USING (service_id) JOIN check_info c USING (check_in_id) JOIN reservations r USING (reservation_id)),
c AS (SELECT *, sum(amount) OVER (PARTITION BY reservation_id ORDER BY day NULLS LAST, night IS NULL, guest_service_id ROWS UNBOUNDED PRECEDING) AS hi
      FROM charge WHERE amount > 0),
once AS (SELECT DISTINCT reservation_id, payment_id, payment_date, amount FROM payments WHERE amount > 0),
p AS (SELECT *, sum(amount) OVER (PARTITION BY reservation_id ORDER BY payment_date NULLS LAST, payment_id ROWS UNBOUNDED PRECEDING) AS hi FROM once)
SELECT reservation_id, payment_id, night, guest_service_id,
  (least(c.hi, p.hi) - greatest(c.hi - c.amount, p.hi - p.amount))::DECIMAL(38,2) AS settled
FROM c JOIN p USING (reservation_id) WHERE least(c.hi, p.hi) > greatest(c.hi - c.amount, p.hi - p.amount)
"""

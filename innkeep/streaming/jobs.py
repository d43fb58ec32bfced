"""Streaming jobs: running revenue and sales, double-booking alerts, balances and room status."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import line_amount, money
from innkeep.operators.bookings import conflict_pairs
from innkeep.plans.intervals import overlapping_pairs
from innkeep.sources.schema import SCHEMAS
from innkeep.sources.tables import Tables
from innkeep.streaming.common import (
    latest_batch,
    read_batches,
    run_until_caught_up,
    write_batch,
)


def hotel_revenue_stream(payments: DataFrame, reservations: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Running payment revenue per booked hotel, each payment_id counted once.

    Replayed payment ids are dropped with streaming deduplication (state kept
    in the checkpoint); the per-hotel aggregate is emitted in full each batch.
    Returns the latest result.
    """
    spark = payments.sparkSession
    once = payments.dropDuplicates(["payment_id"])
    per_hotel = (
        once.join(reservations.select("reservation_id", "hotel_id"), "reservation_id")
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"),
             F.max("payment_date").alias("last_payment_date"))
    )
    writer = per_hotel.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: write_batch(df, target, batch_id)
    )
    run_until_caught_up(writer, checkpoint)
    return latest_batch(spark, target).select(
        "hotel_id", "payments", money("revenue").alias("revenue"), "last_payment_date"
    )


def service_sales_by_day_stream(lines: DataFrame, t: Tables, target: str, checkpoint: str) -> DataFrame:
    """Service sales per booked hotel and day; late lines update their own past day.

    No watermark is set, so no line is ever dropped for lateness.
    """
    spark = lines.sparkSession
    enriched = (
        lines.where(F.col("service_date").isNotNull())
        .join(t.check_info.select("check_in_id", "reservation_id"), "check_in_id")
        .join(t.reservations.select("reservation_id", "hotel_id"), "reservation_id")
        .join(t.services.select("service_id", "service_price"), "service_id")
    )
    per_day = enriched.groupBy("hotel_id", F.to_date("service_date").alias("service_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount")
    )
    writer = per_day.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: write_batch(df, target, batch_id)
    )
    run_until_caught_up(writer, checkpoint)
    return latest_batch(spark, target).select("hotel_id", "service_day", "lines", money("amount").alias("amount"))


_PLAN_SCHEMA = "reservation_id bigint, room_id bigint, check_in_plan date, check_out_plan date"
_ALERT_SCHEMA = "room_id bigint, first_id bigint, second_id bigint"


def double_booking_alerts_stream(bookings: DataFrame, target: str, checkpoint: str,
                                 bucket_days: int = 7) -> DataFrame:
    """Alert every clashing pair of one room once, when its second booking arrives.

    Bookings seen so far are kept as an append-only table of batches; each
    new batch is checked against earlier batches and against itself.
    """
    spark = bookings.sparkSession
    seen_root, alerts_root = os.path.join(target, "seen"), os.path.join(target, "alerts")
    cols = ["reservation_id", "room_id", "check_in_plan", "check_out_plan"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*cols).dropDuplicates(["reservation_id"])
        seen = read_batches(spark, seen_root, _PLAN_SCHEMA, before=batch_id).select(*cols)
        seen = seen.join(new.select("room_id").distinct(), "room_id", "left_semi")
        seen = seen.join(new.select("reservation_id"), "reservation_id", "left_anti")
        with_old = overlapping_pairs(new, seen, bucket_days=bucket_days)
        inside = overlapping_pairs(new, new, bucket_days=bucket_days).where(
            F.col("reservation_id") < F.col("other_reservation_id")
        )
        alerts = with_old.unionByName(inside).select(
            "room_id",
            F.least("reservation_id", "other_reservation_id").alias("first_id"),
            F.greatest("reservation_id", "other_reservation_id").alias("second_id"),
        )
        write_batch(alerts, alerts_root, batch_id)
        write_batch(new, seen_root, batch_id)

    run_until_caught_up(bookings.writeStream.foreachBatch(handle), checkpoint)
    return read_batches(spark, alerts_root, _ALERT_SCHEMA).select("room_id", "first_id", "second_id")


_BALANCE_SCHEMA = "reservation_id bigint, payments bigint, total_paid decimal(38,2), last_payment_date timestamp_ntz"


def balance_upsert_stream(payments: DataFrame, reservations: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep a per-booking balance table current by merging each payment batch by reservation_id.

    Replayed payment ids are dropped (streaming deduplication); payments of
    unknown bookings go to ``<target>/quarantine``. Each batch writes a new
    balance version built from the previous one, so a replayed batch
    rebuilds the same version.
    """
    spark = payments.sparkSession
    balances_root = os.path.join(target, "balances")
    quarantine_root = os.path.join(target, "quarantine")
    known = reservations.select("reservation_id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.join(known, "reservation_id", "left_anti"), quarantine_root, batch_id)
        delta = batch.join(known, "reservation_id", "left_semi").groupBy("reservation_id").agg(
            F.count(F.lit(1)).alias("d_payments"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("d_paid"),
            F.max("payment_date").alias("d_last"),
        )
        older = read_batches(spark, balances_root, _BALANCE_SCHEMA, before=batch_id)
        last = older.agg(F.max("batch")).first()[0]
        previous = older.where(F.col("batch") == last).drop("batch") if last is not None else older.drop("batch")
        merged = previous.join(delta, "reservation_id", "full").select(
            "reservation_id",
            (F.coalesce("payments", F.lit(0)) + F.coalesce("d_payments", F.lit(0))).cast("long").alias("payments"),
            money(F.coalesce("total_paid", F.lit(0)) + F.coalesce("d_paid", F.lit(0))).alias("total_paid"),
            F.greatest("last_payment_date", "d_last").alias("last_payment_date"),
        )
        write_batch(merged, balances_root, batch_id)

    once = payments.dropDuplicates(["payment_id"])
    run_until_caught_up(once.writeStream.foreachBatch(handle), checkpoint)
    return latest_batch(spark, balances_root)


def room_status_stream(check_ins: DataFrame, reservations: DataFrame, rooms: DataFrame, target: str,
                       checkpoint: str) -> DataFrame:
    """Mark the room of every checked-in booking occupied, writing a rooms snapshot per batch.

    Marked room ids accumulate per batch; each snapshot applies all marks up
    to its batch to the base rooms table, so order, batch split and replays
    do not change the result.
    """
    spark = check_ins.sparkSession
    marks_root, snaps_root = os.path.join(target, "marked"), os.path.join(target, "rooms")

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = batch.select("reservation_id").join(
            reservations.select("reservation_id", "room_id"), "reservation_id"
        ).select("room_id").distinct()
        write_batch(marked, marks_root, batch_id)
        upto = read_batches(spark, marks_root, "room_id bigint", before=batch_id + 1)
        snapshot = _apply_marks(rooms, upto)
        write_batch(snapshot, snaps_root, batch_id)

    run_until_caught_up(check_ins.writeStream.foreachBatch(handle), checkpoint)
    return latest_batch(spark, snaps_root)


def _apply_marks(rooms: DataFrame, marks: DataFrame) -> DataFrame:
    flagged = marks.select("room_id").distinct().withColumn("_marked", F.lit(True))
    return rooms.join(flagged, "room_id", "left").select(
        "room_id", "hotel_id", "room_type_id", "room_number", "floor",
        F.when(F.col("_marked"), F.lit(2).cast("long")).otherwise(F.col("status_id")).alias("status_id"),
    )


_VERDICT_SCHEMA = "batch_id bigint, batch_rows bigint, conflict_pairs bigint, admitted boolean"


def booking_admission_stream(bookings: DataFrame, stored: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Admit or reject each arriving batch of bookings all or nothing.

    The table a batch is checked against is ``stored`` plus every batch
    admitted before it; admitted batches go to ``<target>/admitted``,
    rejected ones to ``<target>/rejected``, and one verdict row per batch to
    ``<target>/verdicts``. Returns the verdicts.
    """
    spark = bookings.sparkSession
    admitted_root = os.path.join(target, "admitted")
    rejected_root = os.path.join(target, "rejected")
    verdict_root = os.path.join(target, "verdicts")
    schema = SCHEMAS["reservations"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*schema.fieldNames()).persist()
        earlier = read_batches(spark, admitted_root, schema, before=batch_id).drop("batch")
        table = stored.select(*schema.fieldNames()).unionByName(earlier)
        n = rows.count()
        conflicts = conflict_pairs(table, rows).count()
        ok = conflicts == 0
        write_batch(rows, admitted_root if ok else rejected_root, batch_id)
        verdict = spark.createDataFrame([(batch_id, n, conflicts, ok)], _VERDICT_SCHEMA)
        write_batch(verdict, verdict_root, batch_id)
        rows.unpersist()

    run_until_caught_up(bookings.writeStream.foreachBatch(handle), checkpoint)
    return read_batches(spark, verdict_root, _VERDICT_SCHEMA).drop("batch")


HOTEL_REVENUE_STREAM_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT r.hotel_id, count(*)::BIGINT AS payments, sum(p.amount)::DECIMAL(38,2) AS revenue,
  max(p.payment_date) AS last_payment_date
FROM p JOIN reservations r ON r.reservation_id = p.reservation_id GROUP BY 1
"""

SERVICE_SALES_BY_DAY_STREAM_SQL = """
SELECT r.hotel_id, g.service_date::DATE AS service_day, count(*)::BIGINT AS lines,
  sum(g.quantity * s.service_price)::DECIMAL(38,2) AS amount
FROM guest_services g JOIN check_info c ON c.check_in_id = g.check_in_id
JOIN reservations r ON r.reservation_id = c.reservation_id JOIN services s ON s.service_id = g.service_id
WHERE g.service_date IS NOT NULL GROUP BY 1, 2
"""

DOUBLE_BOOKING_ALERTS_SQL = """
SELECT a.room_id, a.reservation_id AS first_id, b.reservation_id AS second_id
FROM reservations a JOIN reservations b ON a.room_id = b.room_id AND a.reservation_id < b.reservation_id
  AND a.check_in_plan < b.check_out_plan AND b.check_in_plan < a.check_out_plan
"""

BALANCE_UPSERT_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE reservation_id IN (SELECT reservation_id FROM reservations))
SELECT reservation_id, count(*)::BIGINT AS payments, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_paid,
  max(payment_date) AS last_payment_date
FROM p GROUP BY 1
"""

ROOM_STATUS_STREAM_SQL = """
SELECT ro.room_id, ro.hotel_id, ro.room_type_id, ro.room_number, ro.floor,
  CASE WHEN EXISTS (SELECT 1 FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id
    WHERE r.room_id = ro.room_id) THEN 2::BIGINT ELSE ro.status_id END AS status_id
FROM rooms ro
"""

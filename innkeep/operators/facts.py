"""Per-booking and per-stay rollups shared by the reports.

Facts are reduced on their own keys before they meet: a booking can have
several payments and a stay several service lines, so joining both first
would multiply rows. Each rollup is a partial (map-side) aggregation followed
by one shuffle on the key it will be joined on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import lenient_name, line_amount
from innkeep.sources.tables import Tables


def payment_totals(t: Tables, payments: DataFrame | None = None) -> DataFrame:
    """Per reservation_id: payment rows, non-NULL amounts and their sum (replays counted)."""
    p = t.payments if payments is None else payments
    return p.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_paid"),
    )


def priced_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Service lines of known services with their amount (quantity x current price)."""
    g = t.guest_services if lines is None else lines
    s = t.services.select("service_id", "service_name", "service_price")
    return g.join(s, "service_id").withColumn("line_amount", line_amount())


def line_totals_by_stay(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Per check_in_id: summed quantity and amount over lines of known services."""
    return priced_lines(t, lines).groupBy("check_in_id").agg(
        F.sum("quantity").alias("service_qty"),
        F.sum("line_amount").alias("service_cost"),
        F.count(F.lit(1)).alias("service_lines"),
    )


def line_totals_by_booking(t: Tables) -> DataFrame:
    """Per reservation_id: quantity and amount over lines of every stay naming it."""
    stays = t.check_info.select("check_in_id", "reservation_id")
    return (
        line_totals_by_stay(t)
        .join(stays, "check_in_id")
        .groupBy("reservation_id")
        .agg(
            F.sum("service_qty").alias("service_qty"),
            F.sum("service_cost").alias("service_cost"),
            F.sum("service_lines").alias("service_lines"),
        )
    )


def stay_totals(t: Tables) -> DataFrame:
    """Per reservation_id: number of stay rows and the latest check-in."""
    return t.check_info.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("stay_rows"),
        F.max("check_in_fact").alias("last_check_in"),
    )


def nights_by_month(rows: DataFrame, start: str, end: str) -> DataFrame:
    """``rows`` once per calendar month they touch, with ``month`` (first day) and the ``nights`` in it.

    Nights run from ``start`` to the day before ``end``; rows without any drop out.
    """
    months = F.sequence(F.trunc(start, "month"), F.trunc(F.date_sub(end, 1), "month"), F.expr("INTERVAL 1 MONTH"))
    in_month = F.datediff(F.least(F.col(end), F.add_months("month", 1)), F.greatest(F.col(start), F.col("month")))
    return rows.where(F.col(end) > F.col(start)).withColumn("month", F.explode(months)).withColumn(
        "nights", in_month.cast("long"))


def stay_context(t: Tables, with_guest: bool = True, per_guest: DataFrame | None = None) -> DataFrame:
    """Per stay: its booking's hotel and guest (and the guest's display name).

    Built at stay level, so the service lines, the largest table, are
    shuffled only once when they meet it on ``check_in_id``. ``per_guest`` may
    add columns per ``guest_id`` and ``hotel_id``. Names come last, so that
    the joins before them shuffle ids only.
    """
    stays = t.check_info.select("check_in_id", "reservation_id").join(
        t.reservations.select("reservation_id", "hotel_id", "guest_id"), "reservation_id"
    )
    if per_guest is not None:
        # In the same order as without them, so that one query can use a shuffle of stays for both.
        added = [c for c in per_guest.columns if c not in ("guest_id", "hotel_id")]
        stays = stays.join(per_guest, ["guest_id", "hotel_id"], "left").select(*stays.columns, *added)
    if with_guest:
        stays = stays.join(t.guests.select("guest_id", lenient_name().alias("guest_name")), "guest_id")
    return stays.join(t.hotels.select("hotel_id", "hotel_name"), "hotel_id")


def service_line_base(t: Tables, with_guest: bool = True, context: DataFrame | None = None) -> DataFrame:
    """Each service line joined to its stay, booking, hotel, guest and service.

    A line missing any of them drops out. Adds ``guest_name`` (NULL parts read
    as empty text) and ``total_amount``. ``context`` may carry extra
    stay-level columns (it defaults to :func:`stay_context`). The catalogue
    comes last, so that lines are shuffled without its names and prices.
    """
    stays = stay_context(t, with_guest) if context is None else context
    lines = t.guest_services.select("guest_service_id", "check_in_id", "service_id", "service_date", "quantity")
    base = lines.join(stays, "check_in_id").join(
        t.services.select("service_id", "service_name", "service_price"), "service_id"
    )
    return base.withColumn("total_amount", line_amount())

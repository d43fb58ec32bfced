"""The six reporting views: enriched service lines, service spend summaries and geo KPIs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import as_datetime, exact_ratio, money
from innkeep.operators.facts import (
    line_totals_by_stay,
    payment_totals,
    service_line_base,
    stay_context,
    stay_totals,
)
from innkeep.sources.tables import Tables


def service_lines(t: Tables) -> DataFrame:
    """One enriched row per service line with hotel, guest, service, price and amount."""
    return service_line_base(t).select(
        "guest_service_id", "hotel_id", "hotel_name", "guest_id", "guest_name", "service_name",
        "service_date", "quantity", "service_price", money("total_amount").alias("total_amount"),
    )


SERVICE_LINE_BASE_SQL = """
WITH base AS (
  SELECT g.guest_service_id, r.hotel_id, h.hotel_name, r.guest_id,
    coalesce(gu.last_name, '') || ' ' || coalesce(gu.first_name, '') AS guest_name,
    s.service_name, g.service_date, g.quantity, s.service_price,
    (g.quantity * s.service_price)::DECIMAL(38,2) AS total_amount
  FROM guest_services g JOIN check_info c ON c.check_in_id = g.check_in_id
  JOIN reservations r ON r.reservation_id = c.reservation_id
  JOIN hotels h ON h.hotel_id = r.hotel_id JOIN guests gu ON gu.guest_id = r.guest_id
  JOIN services s ON s.service_id = g.service_id)
"""

SERVICE_LINES_SQL = SERVICE_LINE_BASE_SQL + "SELECT * FROM base"


def guest_service_summary(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Service spend per hotel name, guest name and service name (namesakes merge).

    ``lines`` may be an already materialised :func:`service_lines` table.
    """
    return (
        (service_line_base(t) if lines is None else lines)
        .groupBy("hotel_name", "guest_name", "service_name")
        .agg(money(F.sum("total_amount")).alias("total_service_amount"))
    )


GUEST_SERVICE_SUMMARY_SQL = SERVICE_LINE_BASE_SQL + """
SELECT hotel_name, guest_name, service_name, sum(total_amount)::DECIMAL(38,2) AS total_service_amount
FROM base GROUP BY 1, 2, 3"""


def guest_service_share(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Each service line's percentage of its guest's total service spend at that hotel.

    The per-(guest, hotel) totals are grouped aggregates, not a window, so no
    task sorts a heavy guest's history. From the tables they come from
    per-stay line totals attached at stay level, so the lines are shuffled
    once; from a materialised ``lines`` table they are joined back.
    """
    if lines is None:
        totals = (
            line_totals_by_stay(t)
            .join(stay_context(t).select("check_in_id", "guest_id", "hotel_id"), "check_in_id")
            .groupBy("guest_id", "hotel_id")
            .agg(F.sum("service_cost").alias("total_guest_services"))
        )
        base = service_line_base(t, context=stay_context(t, per_guest=totals))
    else:
        totals = lines.groupBy("guest_id", "hotel_id").agg(F.sum("total_amount").alias("total_guest_services"))
        base = lines.join(totals, ["guest_id", "hotel_id"])
    pct = exact_ratio("total_amount", "total_guest_services", factor=100)
    return base.select(
        "guest_service_id",
        "hotel_name",
        "guest_name",
        "service_name",
        money("total_amount").alias("service_amount"),
        money("total_guest_services").alias("total_guest_services"),
        F.when(F.abs(pct) <= F.lit(999.99), pct).cast(DecimalType(5, 2)).alias("service_share_percent"),
    )


GUEST_SERVICE_SHARE_SQL = SERVICE_LINE_BASE_SQL + """,
t AS (SELECT *, sum(total_amount) OVER (PARTITION BY guest_id, hotel_id) AS tot FROM base),
q AS (SELECT *, CASE WHEN tot <> 0 THEN
  sign(total_amount * tot) * ((2 * abs(total_amount * 100)::HUGEINT * 10000 + abs(tot * 100)::HUGEINT)
    // (2 * abs(tot * 100)::HUGEINT)) END AS w FROM t)
SELECT guest_service_id, hotel_name, guest_name, service_name, total_amount AS service_amount,
  tot::DECIMAL(38,2) AS total_guest_services,
  CASE WHEN abs(w) <= 99999 THEN (w::DECIMAL(38,0) / 100)::DECIMAL(5,2) END AS service_share_percent
FROM q"""


def top_services_by_hotel(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue service names per hotel, ties kept (rank, not row number).

    The window runs over (hotel, service name) aggregates, which the catalogue bounds per hotel.
    """
    per_name = (
        service_line_base(t, with_guest=False)
        .groupBy("hotel_id", "hotel_name", "service_name")
        .agg(money(F.sum("total_amount")).alias("revenue"))
    )
    w = Window.partitionBy("hotel_id").orderBy(F.col("revenue").desc_nulls_last())
    return per_name.withColumn("service_rank", F.rank().over(w)).where(F.col("service_rank") <= n)


TOP_SERVICES_BY_HOTEL_SQL = """
WITH per AS (
  SELECT r.hotel_id, h.hotel_name, s.service_name, sum(g.quantity * s.service_price)::DECIMAL(38,2) AS revenue
  FROM guest_services g JOIN check_info c ON c.check_in_id = g.check_in_id
  JOIN reservations r ON r.reservation_id = c.reservation_id
  JOIN hotels h ON h.hotel_id = r.hotel_id JOIN services s ON s.service_id = g.service_id
  GROUP BY 1, 2, 3),
rk AS (SELECT *, (rank() OVER (PARTITION BY hotel_id ORDER BY revenue DESC NULLS LAST))::INTEGER AS service_rank
  FROM per)
SELECT * FROM rk WHERE service_rank <= 3
"""


def avg_service_spend(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Mean per-guest service spend per hotel name, over guests who bought something (6 places).

    ``lines`` may be an already materialised :func:`service_lines` table.
    """
    per_guest = (
        (service_line_base(t) if lines is None else lines)
        .groupBy("hotel_name", "guest_id")
        .agg(F.sum("total_amount").alias("guest_total"))
    )
    per_hotel = per_guest.groupBy("hotel_name").agg(
        F.sum("guest_total").alias("_sum"), F.count("guest_total").alias("_n")
    )
    return per_hotel.select(
        "hotel_name",
        exact_ratio("_sum", "_n", places=6, den_scale=0).cast(DecimalType(38, 6)).alias("avg_service_check"),
    )


AVG_SERVICE_SPEND_SQL = SERVICE_LINE_BASE_SQL + """,
pg AS (SELECT hotel_name, guest_id, sum(total_amount) AS tot FROM base GROUP BY 1, 2)
SELECT hotel_name, CASE WHEN count(tot) > 0 THEN
  (((2 * sum(tot * 100)::HUGEINT * 10000 + count(tot)) // (2 * count(tot)))::DECIMAL(38,0) / 1000000)
  END::DECIMAL(38,6) AS avg_service_check
FROM pg GROUP BY 1"""


def recent_booking_start(as_of: dt.datetime) -> dt.date:
    """First plan date at or after ``as_of`` minus one calendar month."""
    as_of = as_datetime(as_of)
    year, month = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    last_day = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    bound = as_of.replace(year=year, month=month, day=min(as_of.day, last_day))
    day = bound.date()
    return day if bound.time() == dt.time(0) else day + dt.timedelta(days=1)


def hotel_geo_kpis(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Per hotel with recent bookings: coordinates, declared rooms, revenue and occupancy.

    Recent means planned to start at or after ``as_of`` minus one month. A
    payment counts once per stay row of its booking; occupancy is stay count x
    100 / (total_rooms x 30), the declared 30-day month.
    """
    since = recent_booking_start(as_of)
    bookings = t.reservations.where(F.col("check_in_plan") >= F.lit(since)).select("reservation_id", "hotel_id")
    # Stays and payments of other bookings leave before they are summed.
    recent = t.replace(**{name: getattr(t, name).join(bookings, "reservation_id", "left_semi") for name in ("check_info", "payments")})
    per_booking = (
        bookings.join(stay_totals(recent), "reservation_id", "left")
        .join(payment_totals(recent), "reservation_id", "left")
        .select(
            "hotel_id",
            F.coalesce("stay_rows", F.lit(0)).alias("stays"),
            (F.col("total_paid") * F.greatest(F.coalesce("stay_rows", F.lit(0)), F.lit(1)).cast(DecimalType(20, 0)))
            .alias("revenue"),
        )
    )
    per_hotel = per_booking.groupBy("hotel_id").agg(
        F.sum("stays").alias("stays"), F.sum("revenue").alias("total_revenue")
    )
    hotels = t.hotels.select(
        "hotel_id", "hotel_name", F.col("location.lat").alias("latitude"),
        F.col("location.lon").alias("longitude"), "total_rooms",
    )
    return hotels.join(per_hotel, "hotel_id").select(
        "hotel_id", "hotel_name", "latitude", "longitude", "total_rooms",
        money("total_revenue").alias("total_revenue"),
        exact_ratio("stays", F.col("total_rooms").cast("long") * 30, factor=100, num_scale=0, den_scale=0)
        .cast(DecimalType(10, 2)).alias("occupancy_rate"),
    )


HOTEL_GEO_KPIS_SQL = """
WITH j AS (
  SELECT h.hotel_id, h.hotel_name, h.location.lat AS latitude, h.location.lon AS longitude, h.total_rooms,
    c.check_in_id, p.amount
  FROM hotels h JOIN reservations r ON r.hotel_id = h.hotel_id
  LEFT JOIN check_info c ON c.reservation_id = r.reservation_id
  LEFT JOIN payments p ON p.reservation_id = r.reservation_id
  WHERE r.check_in_plan >= DATE '2026-01-01'),
a AS (SELECT hotel_id, hotel_name, latitude, longitude, total_rooms,
  sum(amount)::DECIMAL(38,2) AS total_revenue, count(DISTINCT check_in_id) AS n FROM j GROUP BY 1, 2, 3, 4, 5)
SELECT hotel_id, hotel_name, latitude, longitude, total_rooms, total_revenue,
  CASE WHEN total_rooms > 0 THEN
    ((2 * n * 10000 + total_rooms * 30) // (2 * total_rooms * 30))::DECIMAL(38,0) / 100 END::DECIMAL(10,2)
    AS occupancy_rate
FROM a
"""

VIEW_NAMES = (
    "service_lines", "guest_service_summary", "guest_service_share",
    "top_services_by_hotel", "avg_service_spend", "hotel_geo_kpis",
)


def build_views(t: Tables, as_of: dt.datetime, lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six views by name; pass a materialised ``service_lines`` table to reuse it."""
    return {
        "service_lines": service_lines(t) if lines is None else lines,
        "guest_service_summary": guest_service_summary(t, lines),
        "guest_service_share": guest_service_share(t, lines),
        "top_services_by_hotel": top_services_by_hotel(t),
        "avg_service_spend": avg_service_spend(t, lines),
        "hotel_geo_kpis": hotel_geo_kpis(t, as_of),
    }


def register_views(spark: SparkSession, t: Tables, as_of: dt.datetime) -> DataFrame:
    """Register the six views as temporary views and report each one's row count."""
    for name, df in build_views(t, as_of).items():
        df.createOrReplaceTempView(name)
    return spark.createDataFrame(view_row_counts(spark).collect(), "view_name string, row_count bigint")


def view_row_counts(spark: SparkSession) -> DataFrame:
    """Rows of each registered view, counted in one query, which shuffles once what several views share."""
    counts = [spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
              for name in VIEW_NAMES]
    return reduce(DataFrame.union, counts)


REGISTER_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
    for name, sql in (
        ("service_lines", SERVICE_LINES_SQL),
        ("guest_service_summary", GUEST_SERVICE_SUMMARY_SQL),
        ("guest_service_share", GUEST_SERVICE_SHARE_SQL),
        ("top_services_by_hotel", TOP_SERVICES_BY_HOTEL_SQL),
        ("avg_service_spend", AVG_SERVICE_SPEND_SQL),
        ("hotel_geo_kpis", HOTEL_GEO_KPIS_SQL),
    )
)

"""Revenue, demand and debt analyses over the booking facts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import days_between, exact_ratio, money, month_start, strict_name
from innkeep.operators.facts import (
    line_totals_by_booking,
    line_totals_by_stay,
    payment_totals,
    priced_lines,
)
from innkeep.plans.ranking import global_dense_rank
from innkeep.sources.tables import Tables


def hotel_revenue(t: Tables) -> DataFrame:
    """Per hotel name: bookings counted after joining payments, revenue and mean payment.

    A booking paid in three rows counts three times, an unpaid one once.
    Namesake hotels merge. Payments are rolled up per booking first.
    """
    paid = payment_totals(t)
    rows = (
        t.reservations.select("reservation_id", "hotel_id")
        .join(t.hotels.select("hotel_id", "hotel_name"), "hotel_id")
        .join(paid, "reservation_id", "left")
    )
    agg = rows.groupBy("hotel_name").agg(
        F.sum(F.greatest(F.coalesce("payment_rows", F.lit(0)), F.lit(1))).alias("bookings"),
        F.sum("total_paid").alias("revenue"),
        F.sum("amount_count").alias("amounts"),
    )
    return agg.select(
        "hotel_name",
        F.col("bookings").cast("long"),
        money("revenue").alias("revenue"),
        exact_ratio("revenue", "amounts", den_scale=0).cast(DecimalType(38, 2)).alias("avg_payment"),
    ).orderBy(F.col("revenue").desc())


HOTEL_REVENUE_SQL = """
WITH rows AS (
  SELECT h.hotel_name, p.amount
  FROM reservations r JOIN hotels h ON h.hotel_id = r.hotel_id
  LEFT JOIN payments p ON p.reservation_id = r.reservation_id)
SELECT hotel_name, count(*)::BIGINT AS bookings, sum(amount)::DECIMAL(38,2) AS revenue,
  CASE WHEN count(amount) > 0 THEN
    ((2 * sum(amount * 100)::HUGEINT + count(amount)) // (2 * count(amount)))::DECIMAL(38,0) / 100
  END::DECIMAL(38,2) AS avg_payment
FROM rows GROUP BY hotel_name
"""


def service_popularity(t: Tables, min_revenue: int | Decimal = 1000) -> DataFrame:
    """Units and revenue per service id, keeping revenue strictly above ``min_revenue``.

    Lines are summed per service before the catalogue join; since the price
    is per service, revenue is price times the summed quantity.
    """
    per_service = t.guest_services.groupBy("service_id").agg(F.sum("quantity").alias("quantity"))
    joined = per_service.join(t.services.select("service_id", "service_name", "service_price"), "service_id")
    revenue = (F.col("quantity").cast(DecimalType(20, 0)) * F.col("service_price"))
    return (
        joined.select(
            "service_id", "service_name", F.col("quantity").cast("long"), money(revenue).alias("revenue")
        )
        .where(F.col("revenue") > F.lit(Decimal(str(min_revenue))))
        .orderBy(F.col("quantity").desc())
    )


SERVICE_POPULARITY_SQL = """
SELECT s.service_id, s.service_name, sum(g.quantity)::BIGINT AS quantity,
  sum(g.quantity * s.service_price)::DECIMAL(38,2) AS revenue
FROM guest_services g JOIN services s ON s.service_id = g.service_id
GROUP BY s.service_id, s.service_name
HAVING sum(g.quantity * s.service_price) > 1000
"""


def guest_spend_rank(t: Tables) -> DataFrame:
    """Guests ranked by total payments across hotels, dense from the top; NULL totals last."""
    per_guest = (
        payment_totals(t)
        .join(t.reservations.select("reservation_id", "guest_id"), "reservation_id")
        .groupBy("guest_id")
        .agg(F.sum("total_paid").alias("total_spent"))
        .join(t.guests.select("guest_id", "first_name", "last_name"), "guest_id")
        .select("guest_id", "first_name", "last_name", money("total_spent").alias("total_spent"))
    )
    return global_dense_rank(per_guest, "total_spent", "spend_rank").orderBy("spend_rank", "guest_id")


GUEST_SPEND_RANK_SQL = """
WITH totals AS (
  SELECT g.guest_id, g.first_name, g.last_name, sum(p.amount)::DECIMAL(38,2) AS total_spent
  FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
  JOIN guests g ON g.guest_id = r.guest_id
  GROUP BY g.guest_id, g.first_name, g.last_name)
SELECT guest_id, first_name, last_name, total_spent,
  (dense_rank() OVER (ORDER BY total_spent DESC NULLS LAST))::INTEGER AS spend_rank
FROM totals
"""


def stay_deviations(t: Tables) -> DataFrame:
    """Finished stays whose departure date differs from the planned one."""
    stays = t.check_info.where(F.col("check_out_fact").isNotNull())
    rows = stays.join(
        t.reservations.select("reservation_id", "guest_id", "check_in_plan", "check_out_plan"),
        "reservation_id",
    ).join(t.guests.select("guest_id", "first_name", "last_name"), "guest_id")
    diff = F.datediff(F.to_date("check_out_fact"), F.col("check_out_plan"))
    out = rows.select(
        "check_in_id",
        strict_name().alias("guest_name"),
        "check_in_plan",
        "check_out_plan",
        "check_in_fact",
        "check_out_fact",
        F.datediff("check_out_plan", "check_in_plan").alias("planned_days"),
        days_between("check_out_fact", "check_in_fact").alias("actual_days"),
        diff.alias("diff_days"),
    ).where(F.col("diff_days") != 0)
    return out.withColumn(
        "status",
        F.when(
            F.col("diff_days") > 0, F.concat(F.lit("overstayed by "), F.col("diff_days").cast("string"), F.lit(" d"))
        ).otherwise(F.concat(F.lit("left early by "), F.abs("diff_days").cast("string"), F.lit(" d"))),
    )


STAY_DEVIATIONS_SQL = """
SELECT c.check_in_id, g.last_name || ' ' || g.first_name AS guest_name,
  r.check_in_plan, r.check_out_plan, c.check_in_fact, c.check_out_fact,
  (r.check_out_plan - r.check_in_plan)::INTEGER AS planned_days,
  (c.check_out_fact::DATE - c.check_in_fact::DATE)::INTEGER AS actual_days,
  (c.check_out_fact::DATE - r.check_out_plan)::INTEGER AS diff_days,
  CASE WHEN c.check_out_fact::DATE > r.check_out_plan
    THEN 'overstayed by ' || (c.check_out_fact::DATE - r.check_out_plan)::VARCHAR || ' d'
    ELSE 'left early by ' || abs(c.check_out_fact::DATE - r.check_out_plan)::VARCHAR || ' d' END AS status
FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id
JOIN guests g ON g.guest_id = r.guest_id
WHERE c.check_out_fact IS NOT NULL AND c.check_out_fact::DATE <> r.check_out_plan
"""


def room_type_demand(t: Tables) -> DataFrame:
    """Bookings per room's hotel and room-type name, as a share of bookings naming that hotel.

    Counted by the room's hotel but divided by bookings whose own hotel_id is
    that hotel, so one hotel's shares need not total 100.
    """
    by_type = (
        t.reservations.select("room_id")
        .join(t.rooms.select("room_id", "hotel_id", "room_type_id"), "room_id")
        .join(t.hotels.select("hotel_id", "hotel_name"), "hotel_id")
        .join(t.room_types.select("room_type_id", "type_name"), "room_type_id")
        .groupBy("hotel_id", "hotel_name", "type_name")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    per_hotel = t.reservations.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("hotel_bookings"))
    return (
        by_type.join(per_hotel, "hotel_id", "left")
        .select(
            "hotel_id",
            "hotel_name",
            "type_name",
            "bookings",
            F.coalesce("hotel_bookings", F.lit(0)).alias("hotel_bookings"),
        )
        .withColumn(
            "share_pct",
            exact_ratio("bookings", "hotel_bookings", factor=100, num_scale=0, den_scale=0).cast(
                DecimalType(10, 2)
            ),
        )
        .orderBy("hotel_name", F.col("bookings").desc())
    )


ROOM_TYPE_DEMAND_SQL = """
WITH by_type AS (
  SELECT h.hotel_id, h.hotel_name, rt.type_name, count(*) AS bookings
  FROM reservations r JOIN rooms ro ON ro.room_id = r.room_id
  JOIN hotels h ON h.hotel_id = ro.hotel_id JOIN room_types rt ON rt.room_type_id = ro.room_type_id
  GROUP BY 1, 2, 3),
per_hotel AS (SELECT hotel_id, count(*) AS n FROM reservations GROUP BY 1)
SELECT b.hotel_id, b.hotel_name, b.type_name, b.bookings::BIGINT AS bookings,
  coalesce(p.n, 0)::BIGINT AS hotel_bookings,
  CASE WHEN coalesce(p.n, 0) > 0 THEN
    ((2 * b.bookings * 10000 + p.n) // (2 * p.n))::DECIMAL(38,0) / 100 END::DECIMAL(10,2) AS share_pct
FROM by_type b LEFT JOIN per_hotel p ON p.hotel_id = b.hotel_id
"""


def _balances(t: Tables) -> DataFrame:
    """Debt parts per priced booking of a known guest and room, before the debt filter."""
    bookings = (
        t.reservations.select("reservation_id", "hotel_id", "room_id", "guest_id", "check_in_plan", "check_out_plan")
        .join(t.guests.select("guest_id", "first_name", "last_name"), "guest_id")
        .join(t.rooms.select("room_id", "room_type_id"), "room_id")
        .join(t.hotel_room_prices.select("hotel_id", "room_type_id", "price"), ["hotel_id", "room_type_id"])
    )
    nights = F.datediff("check_out_plan", "check_in_plan")
    rows = (
        bookings.join(line_totals_by_booking(t), "reservation_id", "left")
        .join(payment_totals(t), "reservation_id", "left")
        .select(
            "reservation_id",
            "hotel_id",
            "guest_id",
            strict_name().alias("guest_name"),
            "price",
            nights.alias("planned_nights"),
            money(F.col("price") * nights.cast(DecimalType(10, 0))).alias("room_cost"),
            F.col("service_qty").cast("long").alias("service_qty"),
            money(F.coalesce("service_cost", F.lit(0))).alias("service_cost"),
            money(F.coalesce("total_paid", F.lit(0))).alias("total_paid"),
        )
    )
    return rows.withColumn(
        "debt", money(F.col("room_cost") + F.col("service_cost") - F.col("total_paid"))
    ).where(F.col("debt") > 0)


_BALANCE_COLUMNS = [
    "reservation_id", "guest_id", "guest_name", "price", "planned_nights", "room_cost",
    "service_qty", "service_cost", "total_paid", "debt",
]


def outstanding_balances(t: Tables) -> DataFrame:
    """Bookings whose planned room cost plus services exceeds what was paid.

    debt = price x planned nights + line amounts - payments, missing totals
    read as 0; no-shows are billed, bookings without a price row drop out.
    """
    return (
        _balances(t)
        .withColumn("service_qty", F.coalesce("service_qty", F.lit(0)).cast("long"))
        .select(*_BALANCE_COLUMNS)
        .orderBy(F.col("debt").desc())
    )


def outstanding_balances_grouped(t: Tables) -> DataFrame:
    """The grouped form of :func:`outstanding_balances`: same rows, unordered, with
    ``service_qty`` NULL when the booking has no service line with a quantity."""
    return _balances(t).select(*_BALANCE_COLUMNS)


_BALANCES_SQL = """
WITH svc AS (
  SELECT c.reservation_id, sum(g.quantity) AS qty, sum(g.quantity * s.service_price) AS cost
  FROM guest_services g JOIN services s ON s.service_id = g.service_id
  JOIN check_info c ON c.check_in_id = g.check_in_id GROUP BY 1),
pay AS (SELECT reservation_id, sum(amount) AS paid FROM payments GROUP BY 1),
b AS (
  SELECT r.reservation_id, r.guest_id, gu.last_name || ' ' || gu.first_name AS guest_name, hp.price,
    (r.check_out_plan - r.check_in_plan)::INTEGER AS planned_nights,
    (hp.price * (r.check_out_plan - r.check_in_plan))::DECIMAL(38,2) AS room_cost,
    svc.qty, coalesce(svc.cost, 0)::DECIMAL(38,2) AS service_cost,
    coalesce(pay.paid, 0)::DECIMAL(38,2) AS total_paid
  FROM reservations r JOIN guests gu ON gu.guest_id = r.guest_id
  JOIN rooms ro ON ro.room_id = r.room_id
  JOIN hotel_room_prices hp ON hp.hotel_id = r.hotel_id AND hp.room_type_id = ro.room_type_id
  LEFT JOIN svc ON svc.reservation_id = r.reservation_id
  LEFT JOIN pay ON pay.reservation_id = r.reservation_id)
SELECT reservation_id, guest_id, guest_name, price, planned_nights, room_cost,
  {qty}::BIGINT AS service_qty, service_cost, total_paid,
  (room_cost + service_cost - total_paid)::DECIMAL(38,2) AS debt
FROM b WHERE room_cost + service_cost - total_paid > 0
"""

OUTSTANDING_BALANCES_SQL = _BALANCES_SQL.format(qty="coalesce(qty, 0)")
OUTSTANDING_BALANCES_GROUPED_SQL = _BALANCES_SQL.format(qty="qty")


def hotel_debt_summary(t: Tables) -> DataFrame:
    """Outstanding debt per booked hotel: debtor bookings, total and largest debt."""
    return (
        _balances(t)
        .groupBy("hotel_id")
        .agg(
            F.count(F.lit(1)).alias("debtor_bookings"),
            money(F.sum("debt")).alias("total_debt"),
            money(F.max("debt")).alias("max_debt"),
        )
        .join(t.hotels.select("hotel_id", "hotel_name"), "hotel_id", "left")
        .select("hotel_id", "hotel_name", "debtor_bookings", "total_debt", "max_debt")
    )


def service_abc(t: Tables, a: int = 80, b: int = 95) -> DataFrame:
    """ABC classes of services by revenue per service name.

    The cumulative share of a name covers every name with revenue at least
    as large (ties together). Classes use the exact ratio; the share shown is
    rounded to 2 places. The window runs over the aggregated names only,
    which the catalogue bounds.
    """
    per_service = t.guest_services.groupBy("service_id").agg(F.sum("quantity").alias("qty"))
    by_name = (
        per_service.join(t.services.select("service_id", "service_name", "service_price"), "service_id")
        .groupBy("service_name")
        .agg(money(F.sum(F.col("qty").cast(DecimalType(20, 0)) * F.col("service_price"))).alias("revenue"))
    )
    ordered = Window.orderBy(F.col("revenue").desc_nulls_last())
    everything = Window.partitionBy()
    with_cum = by_name.withColumn("_cum", F.sum("revenue").over(ordered)).withColumn(
        "_total", F.sum("revenue").over(everything)
    )
    cum = F.when(F.col("revenue").isNull(), F.col("_total")).otherwise(F.col("_cum"))
    return with_cum.select(
        "service_name",
        "revenue",
        exact_ratio(cum, "_total", factor=100).cast(DecimalType(10, 2)).alias("cumulative_pct"),
        F.when(cum * 100 <= F.col("_total") * a, "A")
        .when(cum * 100 <= F.col("_total") * b, "B")
        .otherwise("C")
        .alias("abc_category"),
    ).orderBy(F.col("revenue").desc_nulls_last())


SERVICE_ABC_SQL = """
WITH by_name AS (
  SELECT s.service_name, sum(g.quantity * s.service_price)::DECIMAL(38,2) AS revenue
  FROM guest_services g JOIN services s ON s.service_id = g.service_id GROUP BY 1),
c AS (
  SELECT service_name, revenue,
    CASE WHEN revenue IS NULL THEN sum(revenue) OVER ()
      ELSE sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum,
    sum(revenue) OVER () AS total
  FROM by_name)
SELECT service_name, revenue,
  (((2 * (cum * 100)::HUGEINT * 10000 + (total * 100)::HUGEINT) // (2 * (total * 100)::HUGEINT))::DECIMAL(38,0)
    / 100)::DECIMAL(10,2) AS cumulative_pct,
  CASE WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END
    AS abc_category
FROM c
"""


def monthly_hotel_revenue(t: Tables) -> DataFrame:
    """Payments and service-line amounts per booked hotel and calendar month."""
    bookings = t.reservations.select("reservation_id", "hotel_id")
    rooms = (
        t.payments.where(F.col("payment_date").isNotNull())
        .groupBy("reservation_id", month_start("payment_date").alias("month"))
        .agg(F.sum("amount").alias("room_revenue"))
        .join(bookings, "reservation_id")
        .groupBy("hotel_id", "month")
        .agg(F.sum("room_revenue").alias("room_revenue"))
    )
    lines = t.guest_services.where(F.col("service_date").isNotNull()).withColumn(
        "month", month_start("service_date")
    )
    per_stay = (
        lines.groupBy("check_in_id", "month", "service_id")
        .agg(F.sum("quantity").alias("qty"))
        .join(t.services.select("service_id", "service_price"), "service_id")
        .groupBy("check_in_id", "month")
        .agg(F.sum(F.col("qty").cast(DecimalType(20, 0)) * F.col("service_price")).alias("service_revenue"))
    )
    services = (
        per_stay.join(t.check_info.select("check_in_id", "reservation_id"), "check_in_id")
        .join(bookings, "reservation_id")
        .groupBy("hotel_id", "month")
        .agg(F.sum("service_revenue").alias("service_revenue"))
    )
    return rooms.join(services, ["hotel_id", "month"], "full").select(
        "hotel_id",
        "month",
        money(F.coalesce("room_revenue", F.lit(0))).alias("room_revenue"),
        money(F.coalesce("service_revenue", F.lit(0))).alias("service_revenue"),
    )


MONTHLY_HOTEL_REVENUE_SQL = """
WITH rooms AS (
  SELECT r.hotel_id, date_trunc('month', p.payment_date)::DATE AS month, sum(p.amount) AS room_revenue
  FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
  WHERE p.payment_date IS NOT NULL GROUP BY 1, 2),
svc AS (
  SELECT r.hotel_id, date_trunc('month', g.service_date)::DATE AS month,
    sum(g.quantity * s.service_price) AS service_revenue
  FROM guest_services g JOIN services s ON s.service_id = g.service_id
  JOIN check_info c ON c.check_in_id = g.check_in_id
  JOIN reservations r ON r.reservation_id = c.reservation_id
  WHERE g.service_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(rooms.hotel_id, svc.hotel_id) AS hotel_id, coalesce(rooms.month, svc.month) AS month,
  coalesce(room_revenue, 0)::DECIMAL(38,2) AS room_revenue,
  coalesce(service_revenue, 0)::DECIMAL(38,2) AS service_revenue
FROM rooms FULL JOIN svc ON rooms.hotel_id = svc.hotel_id AND rooms.month = svc.month
"""


HOTEL_DEBT_SUMMARY_SQL = "WITH d AS (" + _BALANCES_SQL.format(qty="qty") + """)
SELECT r.hotel_id, h.hotel_name, count(*)::BIGINT AS debtor_bookings, sum(d.debt)::DECIMAL(38,2) AS total_debt,
  max(d.debt)::DECIMAL(38,2) AS max_debt
FROM d JOIN reservations r ON r.reservation_id = d.reservation_id LEFT JOIN hotels h ON h.hotel_id = r.hotel_id
GROUP BY 1, 2
"""

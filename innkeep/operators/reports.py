"""Period KPI reports, the arrival report and the dashboard datasets behind them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import (
    as_date,
    as_datetime,
    date,
    days_between,
    exact_ratio,
    lenient_name,
    money,
    strict_name,
    ts,
)
from innkeep.operators.facts import payment_totals, service_line_base
from innkeep.operators.views import HOTEL_GEO_KPIS_SQL, SERVICE_LINE_BASE_SQL, hotel_geo_kpis
from innkeep.plans.ranking import exact_median
from innkeep.plans.storage import cut_lineage
from innkeep.sources.tables import Tables


def _period(start, end) -> tuple[dt.datetime, dt.datetime]:
    s, e = as_datetime(as_date(start)), as_datetime(as_date(end))
    if e < s:
        raise ValueError(f"period end {e:%Y-%m-%d} is before its start {s:%Y-%m-%d}")
    return s, e


def report_period(start=None, end=None, as_of=None) -> tuple[dt.date, dt.date]:
    """The period of a report; an omitted bound is the first or last day of the year of ``as_of`` (now)."""
    year = (as_datetime(as_of) if as_of is not None else dt.datetime.now()).year
    return (as_date(start) if start is not None else dt.date(year, 1, 1),
            as_date(end) if end is not None else dt.date(year, 12, 31))


def _inside(c: str, start, end):
    """A recorded time inside the period: from start 00:00 up to end 00:00, both included."""
    s, e = _period(start, end)
    return (F.col(c) >= ts(s)) & (F.col(c) <= ts(e))


def period_room_revenue(t: Tables, start, end) -> DataFrame:
    """All payments dated in the period, per booked hotel (replays counted)."""
    paid = t.payments.where(_inside("payment_date", start, end))
    return (
        payment_totals(t, paid)
        .join(t.reservations.select("reservation_id", "hotel_id"), "reservation_id")
        .groupBy("hotel_id")
        .agg(money(F.sum("total_paid")).alias("room_revenue"))
    )


PERIOD_ROOM_REVENUE_SQL = """
SELECT r.hotel_id, sum(p.amount)::DECIMAL(38,2) AS room_revenue
FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
WHERE p.payment_date >= TIMESTAMP '2025-01-01 00:00:00' AND p.payment_date <= TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1
"""


def period_service_revenue(t: Tables, start, end) -> DataFrame:
    """Service-line amounts dated in the period, per booked hotel."""
    lines = t.guest_services.where(_inside("service_date", start, end))
    per_stay = (
        lines.groupBy("check_in_id", "service_id")
        .agg(F.sum("quantity").alias("qty"))
        .join(t.services.select("service_id", "service_price"), "service_id")
        .groupBy("check_in_id")
        .agg(F.sum(F.col("qty").cast(DecimalType(20, 0)) * F.col("service_price")).alias("amount"))
    )
    return (
        per_stay.join(t.check_info.select("check_in_id", "reservation_id"), "check_in_id")
        .join(t.reservations.select("reservation_id", "hotel_id"), "reservation_id")
        .groupBy("hotel_id")
        .agg(money(F.sum("amount")).alias("service_revenue"))
    )


PERIOD_SERVICE_REVENUE_SQL = """
SELECT r.hotel_id, sum(g.quantity * s.service_price)::DECIMAL(38,2) AS service_revenue
FROM guest_services g JOIN services s ON s.service_id = g.service_id
JOIN check_info c ON c.check_in_id = g.check_in_id JOIN reservations r ON r.reservation_id = c.reservation_id
WHERE g.service_date >= TIMESTAMP '2025-01-01 00:00:00' AND g.service_date <= TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1
"""


def period_nights_sold(t: Tables, start, end) -> DataFrame:
    """Stays lying wholly inside the period per booked hotel: count and actual nights."""
    s, e = _period(start, end)
    stays = t.check_info.where((F.col("check_in_fact") >= ts(s)) & (F.col("check_out_fact") <= ts(e)))
    return (
        stays.join(t.reservations.select("reservation_id", "hotel_id"), "reservation_id")
        .groupBy("hotel_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum(days_between("check_out_fact", "check_in_fact")).cast("long").alias("nights"),
        )
    )


PERIOD_NIGHTS_SOLD_SQL = """
SELECT r.hotel_id, count(*)::BIGINT AS stays,
  sum(c.check_out_fact::DATE - c.check_in_fact::DATE)::BIGINT AS nights
FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id
WHERE c.check_in_fact >= TIMESTAMP '2025-01-01 00:00:00' AND c.check_out_fact <= TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1
"""


def _top_per_group(df: DataFrame, group: str, measure: str, member: str) -> DataFrame:
    """The member with the largest measure per group, ties to the lowest member id.

    A max over a struct is a partial aggregate, so a huge group never sits in one task.
    """
    best = F.max(F.struct(F.col(measure).alias("m"), (-F.col(member)).alias("neg")))
    return df.where(F.col(measure).isNotNull()).groupBy(group).agg(best.alias("_best")).select(
        group, (-F.col("_best.neg")).alias(member), F.col("_best.m").alias(measure)
    )


def most_loyal_guest(t: Tables) -> DataFrame:
    """The guest with the most bookings at each hotel over all time; ties to the lowest id."""
    counts = (
        t.reservations.groupBy("hotel_id", "guest_id")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .join(t.guests.select("guest_id"), "guest_id", "left_semi")
    )
    top = _top_per_group(counts, "hotel_id", "bookings", "guest_id")
    return top.join(t.guests.select("guest_id", "first_name", "last_name"), "guest_id").select(
        "hotel_id", "guest_id", strict_name().alias("loyal_guest"), "bookings"
    )


MOST_LOYAL_GUEST_SQL = """
WITH c AS (SELECT r.hotel_id, g.guest_id, g.last_name || ' ' || g.first_name AS loyal_guest, count(*) AS bookings
  FROM reservations r JOIN guests g ON g.guest_id = r.guest_id GROUP BY 1, 2, 3)
SELECT hotel_id, guest_id, loyal_guest, bookings::BIGINT AS bookings FROM (
  SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY bookings DESC, guest_id) AS rn FROM c) WHERE rn = 1
"""


def top_spender_by_hotel(t: Tables) -> DataFrame:
    """The guest who paid most at each hotel over all time; ties to the lowest guest id."""
    totals = (
        payment_totals(t)
        .join(t.reservations.select("reservation_id", "hotel_id", "guest_id"), "reservation_id")
        .join(t.guests.select("guest_id"), "guest_id")
        .groupBy("hotel_id", "guest_id")
        .agg(F.sum("total_paid").alias("total_spent"))
    )
    top = _top_per_group(totals, "hotel_id", "total_spent", "guest_id")
    return top.join(t.guests.select("guest_id", "first_name", "last_name"), "guest_id").select(
        "hotel_id", "guest_id", strict_name().alias("guest_name"), money("total_spent").alias("total_spent")
    )


TOP_SPENDER_BY_HOTEL_SQL = """
WITH c AS (SELECT r.hotel_id, g.guest_id, g.last_name || ' ' || g.first_name AS guest_name,
    sum(p.amount)::DECIMAL(38,2) AS total_spent
  FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
  JOIN guests g ON g.guest_id = r.guest_id GROUP BY 1, 2, 3)
SELECT hotel_id, guest_id, guest_name, total_spent FROM (
  SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY total_spent DESC, guest_id) AS rn
  FROM c WHERE total_spent IS NOT NULL) WHERE rn = 1
"""


def hotel_performance(t: Tables, start=None, end=None, hotel_id: int | None = None, as_of=None) -> DataFrame:
    """Per hotel KPI table for a period: stays, nights, revenue, ADR, RevPAR, loyal guest.

    Either bound may be left out; see :func:`report_period`.

    Room revenue is every payment dated in the period, so paid services count
    in both revenues. ADR = room revenue / nights (0 without nights); RevPAR =
    room revenue / (declared rooms x days of the period, both ends counted).
    """
    s, e = _period(*report_period(start, end, as_of))
    days = (e - s).days + 1
    hotels = t.hotels.select("hotel_id", "hotel_name", "stars", "total_rooms")
    if hotel_id is not None:
        hotels = hotels.where(F.col("hotel_id") == hotel_id)
    room = F.coalesce("room_revenue", F.lit(0)).cast(DecimalType(38, 2))
    svc = F.coalesce("service_revenue", F.lit(0)).cast(DecimalType(38, 2))
    rows = (
        hotels.join(period_room_revenue(t, s, e), "hotel_id", "left")
        .join(period_service_revenue(t, s, e), "hotel_id", "left")
        .join(period_nights_sold(t, s, e), "hotel_id", "left")
        .join(most_loyal_guest(t).select("hotel_id", "loyal_guest"), "hotel_id", "left")
        .select("hotel_id", "hotel_name", "stars", "total_rooms", "stays", "nights",
                room.alias("room_revenue"), svc.alias("service_revenue"), "loyal_guest")
    )
    return rows.select(
        "hotel_id", "hotel_name", "stars", "stays", "nights", "room_revenue", "service_revenue",
        money(F.col("room_revenue") + F.col("service_revenue")).alias("total_revenue"),
        F.when(F.col("nights") > 0, exact_ratio("room_revenue", "nights", den_scale=0))
        .otherwise(F.lit(0)).cast(DecimalType(10, 2)).alias("adr"),
        exact_ratio("room_revenue", F.col("total_rooms").cast("long") * days, den_scale=0)
        .cast(DecimalType(10, 2)).alias("revpar"),
        "loyal_guest",
    ).orderBy(F.col("total_revenue").desc())


HOTEL_PERFORMANCE_REPORT_SQL = """
WITH rr AS (""" + PERIOD_ROOM_REVENUE_SQL + """), sr AS (""" + PERIOD_SERVICE_REVENUE_SQL + """),
ns AS (""" + PERIOD_NIGHTS_SOLD_SQL + """), lg AS (""" + MOST_LOYAL_GUEST_SQL + """),
b AS (SELECT h.hotel_id, h.hotel_name, h.stars, h.total_rooms, ns.stays, ns.nights,
  coalesce(rr.room_revenue, 0)::DECIMAL(38,2) AS room_revenue,
  coalesce(sr.service_revenue, 0)::DECIMAL(38,2) AS service_revenue, lg.loyal_guest
  FROM hotels h LEFT JOIN rr ON rr.hotel_id = h.hotel_id LEFT JOIN sr ON sr.hotel_id = h.hotel_id
  LEFT JOIN ns ON ns.hotel_id = h.hotel_id LEFT JOIN lg ON lg.hotel_id = h.hotel_id)
SELECT hotel_id, hotel_name, stars, stays, nights, room_revenue, service_revenue,
  (room_revenue + service_revenue)::DECIMAL(38,2) AS total_revenue,
  (CASE WHEN nights > 0 THEN sign(room_revenue) *
    ((2 * abs(room_revenue * 100)::HUGEINT + nights) // (2 * nights))::DECIMAL(38,0) / 100
   ELSE 0 END)::DECIMAL(10,2) AS adr,
  (CASE WHEN total_rooms > 0 THEN sign(room_revenue) *
    ((2 * abs(room_revenue * 100)::HUGEINT + total_rooms * 365) // (2 * total_rooms * 365))::DECIMAL(38,0) / 100
   END)::DECIMAL(10,2) AS revpar,
  loyal_guest
FROM b
"""


def _id_list(ids: str | Sequence[int] | None) -> list[int] | None:
    if ids is None:
        return None
    if isinstance(ids, str):
        return [int(x) for x in ids.split(",") if x.strip()]
    return [int(x) for x in ids]


def arrival_report(t: Tables, target_date, hotel_ids: str | Sequence[int] | None = None,
                   room_type_ids: str | Sequence[int] | None = None) -> DataFrame:
    """Priced bookings whose planned range contains ``target_date`` (both ends included).

    ``hotel_ids`` and ``room_type_ids`` accept a comma-separated string or a
    sequence; ``None`` means every hotel or type. The room must belong to the
    booked hotel. Status, first match: no stay -> not_arrived; checked in
    after the planned date -> late_arrival; planned for the date ->
    expected_today; else future_reservation.
    """
    return arrivals(t, target_date, hotel_ids, room_type_ids).drop("hotel_id").orderBy("type_name", "room_number")


def arrivals(t: Tables, target_date, hotel_ids: str | Sequence[int] | None = None,
             room_type_ids: str | Sequence[int] | None = None) -> DataFrame:
    """The rows of :func:`arrival_report` with the booked hotel's id, unsorted."""
    day = date(target_date)
    bookings = t.reservations.where((F.col("check_in_plan") <= day) & (F.col("check_out_plan") >= day))
    hotels, types = _id_list(hotel_ids), _id_list(room_type_ids)
    if hotels is not None:
        bookings = bookings.where(F.col("hotel_id").isin(hotels))
    rooms = t.rooms.select("room_id", "hotel_id", "room_type_id", "room_number")
    if types is not None:
        rooms = rooms.where(F.col("room_type_id").isin(types))
    # Only one day's bookings are left here, which Spark can broadcast to the stays; these never need a shuffle as a whole.
    stays = t.check_info.select("check_in_id", "reservation_id", "check_in_fact", "check_out_fact").join(
        bookings.select("reservation_id"), "reservation_id", "left_semi")
    rows = (
        bookings.select("reservation_id", "hotel_id", "room_id", "guest_id", "check_in_plan", "check_out_plan")
        .join(rooms, ["room_id", "hotel_id"])
        .join(t.hotels.select("hotel_id", "hotel_name"), "hotel_id")
        .join(t.room_types.select("room_type_id", "type_name"), "room_type_id")
        .join(t.guests.select("guest_id", "first_name", "last_name", F.col("phone").alias("guest_phone")), "guest_id")
        .join(t.hotel_room_prices.select("hotel_id", "room_type_id", F.col("price").alias("daily_price")),
              ["hotel_id", "room_type_id"])
        .join(stays, "reservation_id", "left")
    )
    nights = F.datediff("check_out_plan", "check_in_plan")
    status = (
        F.when(F.col("check_in_id").isNull(), "not_arrived")
        .when(F.to_date("check_in_fact") > F.col("check_in_plan"), "late_arrival")
        .when(F.col("check_in_plan") == day, "expected_today")
        .otherwise("future_reservation")
    )
    return rows.select(
        "reservation_id", "hotel_name", "room_number", "type_name", strict_name().alias("guest_name"),
        "guest_phone", "check_in_plan", "check_out_plan", "check_in_fact", "check_out_fact", "daily_price",
        nights.alias("nights"), money(F.col("daily_price") * nights.cast(DecimalType(10, 0))).alias("stay_amount"),
        status.alias("arrival_status"), "hotel_id",
    )


ARRIVAL_REPORT_SQL = """
SELECT r.reservation_id, h.hotel_name, ro.room_number, rt.type_name, g.last_name || ' ' || g.first_name AS guest_name,
  g.phone AS guest_phone, r.check_in_plan, r.check_out_plan, c.check_in_fact, c.check_out_fact,
  hp.price AS daily_price, (r.check_out_plan - r.check_in_plan)::INTEGER AS nights,
  (hp.price * (r.check_out_plan - r.check_in_plan))::DECIMAL(38,2) AS stay_amount,
  CASE WHEN c.check_in_id IS NULL THEN 'not_arrived'
    WHEN c.check_in_fact::DATE > r.check_in_plan THEN 'late_arrival'
    WHEN r.check_in_plan = DATE '2026-01-20' THEN 'expected_today' ELSE 'future_reservation' END AS arrival_status
FROM reservations r JOIN rooms ro ON ro.room_id = r.room_id AND ro.hotel_id = r.hotel_id
JOIN hotels h ON h.hotel_id = r.hotel_id JOIN room_types rt ON rt.room_type_id = ro.room_type_id
JOIN guests g ON g.guest_id = r.guest_id
JOIN hotel_room_prices hp ON hp.hotel_id = r.hotel_id AND hp.room_type_id = ro.room_type_id
LEFT JOIN check_info c ON c.reservation_id = r.reservation_id
WHERE r.check_in_plan <= DATE '2026-01-20' AND r.check_out_plan >= DATE '2026-01-20'
"""


def arrival_summary(t: Tables, target_date, hotel_ids=None, room_type_ids=None) -> DataFrame:
    """The arrival report rolled up by hotel, room type and guest with subtotals."""
    return summarise_arrivals(arrivals(t, target_date, hotel_ids, room_type_ids))


def summarise_arrivals(rows: DataFrame) -> DataFrame:
    rolled = rows.rollup("hotel_name", "type_name", "guest_name").agg(
        F.sum("nights").cast("long").alias("nights"),
        money(F.sum("stay_amount")).alias("stay_amount"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "guest").when(F.col("_g") == 1, "type")
        .when(F.col("_g") == 3, "hotel").otherwise("total")
    )
    return rolled.select(level.alias("level"), "hotel_name", "type_name", "guest_name", "nights", "stay_amount")


ARRIVAL_SUMMARY_SQL = "WITH a AS (" + ARRIVAL_REPORT_SQL + """)
SELECT CASE grouping(hotel_name, type_name, guest_name) WHEN 0 THEN 'guest' WHEN 1 THEN 'type'
  WHEN 3 THEN 'hotel' ELSE 'total' END AS level, hotel_name, type_name, guest_name,
  sum(nights)::BIGINT AS nights, sum(stay_amount)::DECIMAL(38,2) AS stay_amount
FROM a GROUP BY ROLLUP (hotel_name, type_name, guest_name)
"""


def profitability(t: Tables, start=None, end=None, as_of=None) -> DataFrame:
    """Per hotel the KPIs of the period, what was planned for it, and the best-paying guest of all time."""
    start, end = report_period(start, end, as_of)
    plan = plan_vs_actual(t, start, end).select("hotel_id", "planned_arrivals", "planned_nights")
    best = top_spender_by_hotel(t).select(
        "hotel_id", F.col("guest_id").alias("best_guest_id"), F.col("guest_name").alias("best_guest"),
        F.col("total_spent").alias("best_guest_spent"))
    return hotel_performance(t, start, end).drop("loyal_guest").join(plan, "hotel_id", "left").join(best, "hotel_id", "left")


def plan_vs_actual(t: Tables, start, end) -> DataFrame:
    """Planned arrivals and nights (bookings planned wholly inside the period) beside nights sold."""
    s, e = _period(start, end)
    planned = (
        t.reservations.where((F.col("check_in_plan") >= F.lit(s.date())) & (F.col("check_out_plan") <= F.lit(e.date())))
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("planned_arrivals"),
             F.sum(F.datediff("check_out_plan", "check_in_plan")).cast("long").alias("planned_nights"))
    )
    sold = period_nights_sold(t, s, e).select("hotel_id", F.col("nights").alias("nights_sold"))
    return (
        t.hotels.select("hotel_id")
        .join(planned, "hotel_id", "left")
        .join(sold, "hotel_id", "left")
        .select(
            "hotel_id",
            F.coalesce("planned_arrivals", F.lit(0)).cast("long").alias("planned_arrivals"),
            F.coalesce("planned_nights", F.lit(0)).cast("long").alias("planned_nights"),
            F.coalesce("nights_sold", F.lit(0)).cast("long").alias("nights_sold"),
        )
    )


PLAN_VS_ACTUAL_SQL = """
WITH p AS (SELECT hotel_id, count(*) AS n, sum(check_out_plan - check_in_plan) AS nights FROM reservations
  WHERE check_in_plan >= DATE '2025-01-01' AND check_out_plan <= DATE '2025-12-31' GROUP BY 1),
s AS (""" + PERIOD_NIGHTS_SOLD_SQL + """)
SELECT h.hotel_id, coalesce(p.n, 0)::BIGINT AS planned_arrivals, coalesce(p.nights, 0)::BIGINT AS planned_nights,
  coalesce(s.nights, 0)::BIGINT AS nights_sold
FROM hotels h LEFT JOIN p ON p.hotel_id = h.hotel_id LEFT JOIN s ON s.hotel_id = h.hotel_id
"""


def _filtered_lines(t: Tables, hotel_ids=None, guest_ids=None, service_names=None,
                    lines: DataFrame | None = None) -> DataFrame:
    base = service_line_base(t) if lines is None else lines
    if hotel_ids is not None:
        base = base.where(F.col("hotel_id").isin(_id_list(hotel_ids)))
    if guest_ids is not None:
        base = base.where(F.col("guest_id").isin(_id_list(guest_ids)))
    if service_names is not None:
        base = base.where(F.col("service_name").isin(list(service_names)))
    return base


def service_sales_by_hotel(t: Tables, hotel_ids=None, guest_ids=None, service_names=None,
                              lines: DataFrame | None = None) -> DataFrame:
    """Service sales per booked hotel under optional hotel, guest and service-name filters."""
    return (
        _filtered_lines(t, hotel_ids, guest_ids, service_names, lines)
        .groupBy("hotel_id", "hotel_name")
        .agg(money(F.sum("total_amount")).alias("amount"))
    )


def service_sales_by_date(t: Tables, hotel_ids=None, guest_ids=None, service_names=None,
                             lines: DataFrame | None = None) -> DataFrame:
    """Service sales per calendar day of the service date (NULL dates form one row)."""
    return (
        _filtered_lines(t, hotel_ids, guest_ids, service_names, lines)
        .groupBy(F.to_date("service_date").alias("service_day"))
        .agg(money(F.sum("total_amount")).alias("amount"))
    )


def service_sales_mix(t: Tables, hotel_ids=None, guest_ids=None, service_names=None,
                         lines: DataFrame | None = None) -> DataFrame:
    """Service sales per service name with each name's share of all sales.

    The grand total is a window over the per-name rows, which the catalogue bounds.
    """
    from pyspark.sql import Window

    per_name = (
        _filtered_lines(t, hotel_ids, guest_ids, service_names, lines)
        .groupBy("service_name")
        .agg(money(F.sum("total_amount")).alias("amount"))
    )
    total = F.sum("amount").over(Window.partitionBy())
    return per_name.withColumn("_total", total).select(
        "service_name", "amount",
        exact_ratio("amount", "_total", factor=100).cast(DecimalType(10, 2)).alias("share_pct"),
    )


def hotel_geo_anomalies(t: Tables, as_of) -> DataFrame:
    """Flag geo-KPI hotels whose revenue and occupancy disagree around their medians.

    underfilled: revenue above its median, occupancy below; underpriced: the
    reverse; else none. Medians ignore NULLs and average the two middle values.
    """
    # One row per hotel, computed once in the shared checkpoint folder and reused by
    # both medians and the flags.
    kpis = cut_lineage(hotel_geo_kpis(t, as_of))
    # Exact medians: only the one or two middle values of each measure reach the driver.
    rev_median = exact_median(kpis, "total_revenue")
    occ_median = exact_median(kpis, "occupancy_rate")
    rev, occ = F.col("total_revenue"), F.col("occupancy_rate")
    rev_mid = F.lit(None) if rev_median is None else F.lit(rev_median)
    occ_mid = F.lit(None) if occ_median is None else F.lit(occ_median)
    flag = (
        F.when((rev > rev_mid) & (occ < occ_mid), "underfilled")
        .when((rev < rev_mid) & (occ > occ_mid), "underpriced")
        .otherwise("none")
    )
    return kpis.select(*kpis.columns, flag.alias("anomaly"))


HOTEL_GEO_ANOMALIES_SQL = "WITH k AS (" + HOTEL_GEO_KPIS_SQL + """),
m AS (SELECT median(total_revenue) AS mr, median(occupancy_rate) AS mo FROM k)
SELECT k.*, CASE WHEN total_revenue > mr AND occupancy_rate < mo THEN 'underfilled'
  WHEN total_revenue < mr AND occupancy_rate > mo THEN 'underpriced' ELSE 'none' END AS anomaly
FROM k, m
"""


SERVICE_SALES_BY_HOTEL_SQL = SERVICE_LINE_BASE_SQL + """
SELECT hotel_id, hotel_name, sum(total_amount)::DECIMAL(38,2) AS amount FROM base GROUP BY 1, 2"""

SERVICE_SALES_BY_DATE_SQL = SERVICE_LINE_BASE_SQL + """
SELECT service_date::DATE AS service_day, sum(total_amount)::DECIMAL(38,2) AS amount FROM base GROUP BY 1"""

SERVICE_SALES_MIX_SQL = SERVICE_LINE_BASE_SQL + """,
m AS (SELECT service_name, sum(total_amount)::DECIMAL(38,2) AS amount FROM base GROUP BY 1),
t AS (SELECT sum(amount) AS total FROM m)
SELECT service_name, amount, CASE WHEN total <> 0 THEN
  (sign(amount * total) * ((2 * abs(amount * 100)::HUGEINT * 10000 + abs(total * 100)::HUGEINT)
    // (2 * abs(total * 100)::HUGEINT)))::DECIMAL(38,0) / 100 END::DECIMAL(10,2) AS share_pct
FROM m, t"""


def monthly_hotel_kpis(t: Tables, as_of) -> DataFrame:
    """Per booked hotel and calendar month: nights sold, room revenue, ADR, RevPAR and occupancy.

    Nights are actual stay nights split into the months they fall in (open
    stays run to ``as_of``); room revenue is the month's payments. ADR =
    revenue / nights (0 without nights); RevPAR = revenue / (declared rooms x
    days in the month); occupancy = nights x 100 / (declared rooms x days).
    Each stay expands to the months it touches, not to single nights.
    """
    as_of = as_datetime(as_of)
    stays = (
        t.check_info.join(t.reservations.select("reservation_id", "hotel_id"), "reservation_id")
        .select("hotel_id", F.to_date("check_in_fact").alias("_a"),
                F.to_date(F.coalesce(F.col("check_out_fact"), ts(as_of))).alias("_b"))
        .where(F.col("_b") > F.col("_a"))
    )
    months = stays.select(
        "hotel_id", "_a", "_b",
        F.explode(F.sequence(F.trunc("_a", "month"), F.trunc(F.date_sub("_b", 1), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    in_month = F.datediff(F.least(F.col("_b"), F.add_months("month", 1)), F.greatest(F.col("_a"), F.col("month")))
    nights = months.groupBy("hotel_id", "month").agg(F.sum(in_month).cast("long").alias("nights_sold"))
    paid = (
        t.payments.where(F.col("payment_date").isNotNull())
        .groupBy("reservation_id", F.trunc(F.to_date("payment_date"), "month").alias("month"))
        .agg(F.sum("amount").alias("paid"))
        .join(t.reservations.select("reservation_id", "hotel_id"), "reservation_id")
        .groupBy("hotel_id", "month")
        .agg(F.sum("paid").alias("room_revenue"))
    )
    rows = nights.join(paid, ["hotel_id", "month"], "full").join(
        t.hotels.select("hotel_id", "total_rooms"), "hotel_id", "left"
    )
    capacity = F.col("total_rooms").cast("long") * F.dayofmonth(F.last_day("month"))
    revenue = F.coalesce("room_revenue", F.lit(0)).cast(DecimalType(38, 2))
    nights_sold = F.coalesce("nights_sold", F.lit(0))
    out = rows.select("hotel_id", "month", nights_sold.alias("nights_sold"), revenue.alias("room_revenue"),
                      capacity.alias("_capacity"))
    return out.select(
        "hotel_id", "month", "nights_sold", "room_revenue",
        F.when(F.col("nights_sold") > 0, exact_ratio("room_revenue", "nights_sold", den_scale=0))
        .otherwise(F.lit(0)).cast(DecimalType(10, 2)).alias("adr"),
        exact_ratio("room_revenue", "_capacity", den_scale=0).cast(DecimalType(10, 2)).alias("revpar"),
        exact_ratio("nights_sold", "_capacity", factor=100, num_scale=0, den_scale=0)
        .cast(DecimalType(10, 2)).alias("occupancy_pct"),
    )


MONTHLY_HOTEL_KPIS_SQL = """
WITH s AS (SELECT r.hotel_id, c.check_in_fact::DATE AS a,
    coalesce(c.check_out_fact, TIMESTAMP '2026-01-31 12:00:00')::DATE AS b
  FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id),
n AS (SELECT hotel_id, date_trunc('month', unnest(range(a, b, INTERVAL 1 DAY)))::DATE AS month FROM s WHERE b > a),
nights AS (SELECT hotel_id, month, count(*) AS nights_sold FROM n GROUP BY 1, 2),
paid AS (SELECT r.hotel_id, date_trunc('month', p.payment_date)::DATE AS month, sum(p.amount) AS rev
  FROM payments p JOIN reservations r ON r.reservation_id = p.reservation_id
  WHERE p.payment_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(nights.hotel_id, paid.hotel_id) AS hotel_id, coalesce(nights.month, paid.month) AS month,
    coalesce(nights_sold, 0)::BIGINT AS nights_sold, coalesce(rev, 0)::DECIMAL(38,2) AS room_revenue
  FROM nights FULL JOIN paid ON nights.hotel_id = paid.hotel_id AND nights.month = paid.month),
k AS (SELECT j.*, h.total_rooms::BIGINT * day(last_day(j.month)) AS cap FROM j LEFT JOIN hotels h USING (hotel_id))
SELECT hotel_id, month, nights_sold, room_revenue,
  (CASE WHEN nights_sold > 0 THEN sign(room_revenue) *
    ((2 * abs(room_revenue * 100)::HUGEINT + nights_sold) // (2 * nights_sold))::DECIMAL(38,0) / 100
   ELSE 0 END)::DECIMAL(10,2) AS adr,
  (CASE WHEN cap <> 0 THEN sign(room_revenue) * sign(cap) *
    ((2 * abs(room_revenue * 100)::HUGEINT + abs(cap)) // (2 * abs(cap)))::DECIMAL(38,0) / 100 END)::DECIMAL(10,2)
    AS revpar,
  (CASE WHEN cap <> 0 THEN sign(cap) * ((2 * nights_sold * 10000 + abs(cap)) // (2 * abs(cap)))::DECIMAL(38,0) / 100
   END)::DECIMAL(10,2) AS occupancy_pct
FROM k
"""

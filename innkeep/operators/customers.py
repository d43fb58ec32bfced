"""Guests as customers: who comes back, who is one person, and what is ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import exact_ratio, money, month_start
from innkeep.operators.identity import GUEST_IDENTITY_RESOLUTION_SQL, guest_identity_resolution
from innkeep.operators.occupancy import GUEST_PROFILE_SQL, guest_profile
from innkeep.sources.tables import Tables


def guest_retention_cohorts(t: Tables) -> DataFrame:
    """Share of the guests first seen in a month who came again, by months since.

    A guest's months are gathered into one list, never longer than the
    calendar, however often a guest stays.
    """
    visits = t.check_info.select("reservation_id", month_start("check_in_fact").alias("month")).join(
        t.reservations.select("reservation_id", "guest_id"), "reservation_id")
    guests = visits.where(F.col("month").isNotNull()).groupBy("guest_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    count = lambda c: F.year(c) * 12 + F.month(c)
    rows = guests.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", (count("month") - count("cohort_month")).alias("months_since")).agg(F.count(F.lit(1)).alias("guests"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("guests"))).over(Window.partitionBy("cohort_month"))
    return rows.withColumn("cohort_size", size).withColumn(
        "retention_pct", exact_ratio("guests", "cohort_size", factor=100, num_scale=0, den_scale=0).cast(DecimalType(10, 2)))


GUEST_RETENTION_COHORTS_SQL = """
WITH v AS (SELECT DISTINCT r.guest_id, date_trunc('month', c.check_in_fact)::DATE AS month
  FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id),
f AS (SELECT guest_id, min(month) AS cohort_month FROM v GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS guests
  FROM v JOIN f USING (guest_id) GROUP BY 1, 2)
SELECT cohort_month, months_since::INTEGER AS months_since, guests::BIGINT AS guests, cohort_size::BIGINT AS cohort_size,
  (((2 * guests * 10000 + cohort_size) // (2 * cohort_size))::DECIMAL(38,0) / 100)::DECIMAL(10,2) AS retention_pct
FROM g JOIN s USING (cohort_month)
"""


def guest_merge_profile(t: Tables, as_of) -> DataFrame:
    """Guest profiles summed over the guest records of each person."""
    persons = guest_identity_resolution(t.guests).select("guest_id", "person_id")
    total = lambda c: F.sum(c).alias(c)
    return persons.join(guest_profile(t, as_of), "guest_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("guest_records"), total("bookings"), total("stays"), total("no_shows"),
        money(F.sum("paid")).alias("paid"), money(F.sum("service_spend")).alias("service_spend"),
        F.max("last_check_in").alias("last_check_in"))


GUEST_MERGE_PROFILE_SQL = f"""
SELECT person_id, count(*)::BIGINT AS guest_records, sum(bookings)::BIGINT AS bookings, sum(stays)::BIGINT AS stays,
  sum(no_shows)::BIGINT AS no_shows, sum(paid)::DECIMAL(38,2) AS paid, sum(service_spend)::DECIMAL(38,2) AS service_spend,
  max(last_check_in) AS last_check_in
FROM ({GUEST_IDENTITY_RESOLUTION_SQL}) JOIN ({GUEST_PROFILE_SQL}) USING (guest_id) GROUP BY 1
"""


def service_affinity(t: Tables) -> DataFrame:
    """Pairs of services ordered during one stay, and how much more often than by chance (``lift``).

    Stays with the same set of services are counted first, so pairs are formed
    once per distinct set; a set is never larger than the catalogue.
    """
    baskets = (
        t.guest_services.select("check_in_id", "service_id")
        .join(t.services.select("service_id"), "service_id", "left_semi")
        .groupBy("check_in_id").agg(F.sort_array(F.collect_set("service_id")).alias("basket"))
        .groupBy("basket").agg(F.count(F.lit(1)).alias("stays"))
    )
    first = baskets.select("basket", "stays", F.explode("basket").alias("service_a"))
    pairs = first.select("service_a", "stays", F.explode("basket").alias("service_b")).where("service_a <= service_b").groupBy(
        "service_a", "service_b").agg(F.sum("stays").alias("stays_together"))
    single = pairs.where("service_a = service_b")
    rows = (
        pairs.where("service_a < service_b")
        .join(single.select("service_a", F.col("stays_together").alias("stays_a")), "service_a")
        .join(single.select("service_b", F.col("stays_together").alias("stays_b")), "service_b")
    )
    every = baskets.agg(F.sum("stays").cast("double")).scalar()
    return rows.select("service_a", "service_b", "stays_together", "stays_a", "stays_b",
                       (F.col("stays_together") * every / (F.col("stays_a").cast("double") * F.col("stays_b"))).alias("lift"))


SERVICE_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT check_in_id, service_id FROM guest_services JOIN services USING (service_id)),
s AS (SELECT service_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.service_id AS a, y.service_id AS b, count(*) AS n FROM b x JOIN b y
  ON x.check_in_id = y.check_in_id AND x.service_id < y.service_id GROUP BY 1, 2)
SELECT p.a AS service_a, p.b AS service_b, p.n::BIGINT AS stays_together, sa.n::BIGINT AS stays_a, sb.n::BIGINT AS stays_b,
  p.n::DOUBLE * (SELECT count(DISTINCT check_in_id) FROM b) / (sa.n::DOUBLE * sb.n) AS lift
FROM p JOIN s sa ON sa.service_id = p.a JOIN s sb ON sb.service_id = p.b
"""

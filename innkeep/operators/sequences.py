"""Which extra services guests order one after another during a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from innkeep.functions.exprs import exact_ratio
from innkeep.plans.storage import cut_lineage


def service_sequences(guest_services: DataFrame, services: DataFrame, one_in: int = 1000) -> DataFrame:
    """Sequences of two or three services that at least one in ``one_in`` stays with orders shows, and how often the last one follows.

    A stay shows a sequence if it has an order of each service, every one dated later than the one before. Only the first order
    of a service, its last one, and the first one after another service matter, so a stay's lines never meet each other: they
    meet its services, of which there are no more than in the catalogue. Three services are looked for where the first two are frequent.
    """
    orders = guest_services.where("service_date IS NOT NULL").select("check_in_id", "service_id", "service_date").join(
        services.select("service_id"), "service_id", "left_semi")
    held = cut_lineage(orders.groupBy("check_in_id", "service_id").agg(F.min("service_date").alias("first"), F.max("service_date").alias("last")))
    least = held.agg(F.count_distinct("check_in_id")).first()[0] / one_in
    stays = F.count(F.lit(1)).alias("stays")

    opening = held.select("check_in_id", F.col("service_id").alias("first_service"), "first")
    later = (F.col("service_date") > F.col("first")) & (F.col("service_id") != F.col("first_service"))
    pairs = cut_lineage(orders.join(opening, "check_in_id").where(later).groupBy(
        "check_in_id", "first_service", F.col("service_id").alias("second_service")).agg(F.min("service_date").alias("second")))
    two = cut_lineage(pairs.groupBy("first_service", "second_service").agg(stays).where(F.col("stays") >= least))

    closing = held.select("check_in_id", F.col("service_id").alias("third_service"), "last")
    after = (F.col("last") > F.col("second")) & ~F.col("third_service").isin(F.col("first_service"), F.col("second_service"))
    three = pairs.join(two.select("first_service", "second_service"), ["first_service", "second_service"], "left_semi").join(
        closing, "check_in_id").where(after).groupBy("first_service", "second_service", "third_service").agg(stays).where(F.col("stays") >= least)

    start = held.groupBy(F.col("service_id").alias("first_service")).agg(F.count(F.lit(1)).alias("before"))
    two_of = two.join(start, "first_service").withColumn("third_service", F.lit(None).cast("bigint"))
    three_of = three.join(two.withColumnRenamed("stays", "before"), ["first_service", "second_service"])
    follow = exact_ratio("stays", "before", factor=100, num_scale=0, den_scale=0).cast(DecimalType(10, 2))
    return two_of.unionByName(three_of).select("first_service", "second_service", "third_service", "stays", follow.alias("follow_pct"))


SERVICE_SEQUENCES_SQL = """
WITH o AS (SELECT DISTINCT check_in_id AS s, service_id AS v, service_date AS d FROM guest_services JOIN services USING (service_id)
  WHERE service_date IS NOT NULL),
one AS (SELECT v AS a, count(DISTINCT s) AS n FROM o GROUP BY 1),
two AS (SELECT x.v AS a, y.v AS b, count(DISTINCT x.s) AS n FROM o x JOIN o y ON x.s = y.s AND x.d < y.d AND x.v <> y.v GROUP BY 1, 2),
three AS (SELECT x.v AS a, y.v AS b, z.v AS c, count(DISTINCT x.s) AS n FROM o x JOIN o y ON x.s = y.s AND x.d < y.d AND x.v <> y.v
  JOIN o z ON z.s = y.s AND y.d < z.d AND z.v <> y.v AND z.v <> x.v GROUP BY 1, 2, 3),
every AS (SELECT a, b, NULL::BIGINT AS c, two.n, one.n AS before FROM two JOIN one USING (a)
  UNION ALL SELECT a, b, c, three.n, two.n FROM three JOIN two USING (a, b))
SELECT a AS first_service, b AS second_service, c AS third_service, n AS stays,
  (((2 * n * 10000 + before) // (2 * before))::DECIMAL(38,0) / 100)::DECIMAL(10,2) AS follow_pct
FROM every WHERE n * 1000 >= (SELECT count(DISTINCT s) FROM o)
"""

"""Sketch-based summaries: distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so each group is summarised map-side and only the small
sketches are shuffled, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import month_start
from innkeep.sources.tables import Tables


def approx_distinct_guests_by_hotel_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct guests per booked hotel and month of planned arrival."""
    return t.reservations.groupBy("hotel_id", month_start("check_in_plan").alias("arrival_month")).agg(
        F.approx_count_distinct("guest_id", rsd).cast("double").alias("guests_estimate")
    )


def approx_stay_length_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of planned nights per booked hotel."""
    nights = F.datediff("check_out_plan", "check_in_plan")
    q = F.percentile_approx(nights, [0.5, 0.9, 0.99], accuracy)
    return t.reservations.groupBy("hotel_id").agg(q.alias("_q")).select(
        "hotel_id", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_payment_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Exact payment count and approximate median and 95th percentile of amount per method."""
    paid = t.payments.where(F.col("amount").isNotNull() & F.col("payment_method_id").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return paid.groupBy("payment_method_id").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q")).select(
        "payment_method_id", "payments", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p95"),
    )


def approx_service_heavy_hitters(t: Tables, support: float = 0.05) -> DataFrame:
    """Services ordered on at least ``support`` of all service lines.

    Counting per service is a map-side-combined aggregate with one row per
    catalogue id, so the counts are exact at no extra cost; the threshold is
    compared against the total line count.
    """
    lines = t.guest_services.where(F.col("service_id").isNotNull())
    counts = lines.groupBy("service_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.count()
    return counts.where(F.col("n") >= F.lit(support * total)).select(
        "service_id", F.col("n").cast("double").alias("lines_estimate")
    )

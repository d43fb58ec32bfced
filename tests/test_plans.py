"""Physical plans: no cartesian products, no Python UDFs, no unbounded single-partition step."""

import re

import pytest

from innkeep import jobs
from innkeep.operators import views
from innkeep.sources.tables import load_tables

READ_ONLY_JOBS = [
    "hotel_revenue", "service_popularity", "guest_spend_rank", "stay_deviations", "room_type_demand",
    "outstanding_balances", "outstanding_balances_grouped", "service_abc", "hotel_debt_summary",
    "monthly_hotel_revenue", "booking_conflicts", "insert_conflicts", "hotel_room_mismatch", "unpriced_bookings",
    "service_lines_outside_stay", "open_stays", "no_show_report", "null_violations", "key_violations",
    "orphan_violations", "check_violations", "length_violations", "table_row_counts", "hotel_locations",
    "period_room_revenue", "period_service_revenue", "period_nights_sold", "most_loyal_guest",
    "top_spender_by_hotel", "plan_vs_actual", "arrival_report", "arrival_summary", "daily_occupancy",
    "guest_profile", "room_utilisation", "guest_tiers", "guest_rfm", "service_pareto", "occupancy_segments",
    "occupancy_forecast", "monthly_occupancy_by_type", "stay_deviation_summary", "guest_segment_mix",
    "approx_distinct_guests_by_hotel_month", "approx_stay_length_quantiles", "approx_payment_quantiles",
    "service_lines", "guest_service_summary", "guest_service_share", "top_services_by_hotel", "avg_service_spend",
    "hotel_geo_kpis", "service_sales_by_hotel", "service_sales_by_date", "service_sales_mix", "monthly_hotel_kpis",
]

# Jobs whose single-partition step runs over rows the catalogue or the partition count bounds:
# the service names (ABC classes, sales mix, Pareto totals), the per-partition sizes of global
# numbering, and the ordered report output.
BOUNDED_SINGLE_PARTITION = {"service_abc", "service_sales_mix", "service_pareto", "guest_spend_rank"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_is_fit_for_scale(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, (name, node)
    if "Window" in plan and "SinglePartition" in plan:
        assert name in BOUNDED_SINGLE_PARTITION, plan


def test_service_lines_are_shuffled_by_stay_without_their_catalogue(spark, sf001, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # only the catalogues are smaller
    try:
        jobs.guest_service_share(spark, sf001).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", plan)
    assert any("guest_service_id" in columns and keys.startswith("check_in_id") for columns, keys in shuffles), plan
    assert not any("service_name" in columns or "service_id#" in keys for columns, keys in shuffles), plan


def test_view_counts_share_their_shuffles(spark, sf001):
    t = load_tables(spark, sf001)
    views.register_views(spark, t, jobs.EXPORT_AS_OF)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "20k", "spark.sql.adaptive.enabled": "false"}  # the plan shows what is reused
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = _plan(views.view_row_counts(spark))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # The count of guest_service_share is that of service_lines, and two more views read the same lines.
    assert re.search(r"ReusedExchange \[count#\d+L\], Exchange SinglePartition", plan), plan
    assert len(re.findall(r"ReusedExchange \[check_in_id#\d+L, service_id#\d+L\]", plan)) == 2, plan

"""Jobs against DuckDB SQL that states the same result, on the shared data sets."""

import os

import pytest

import oracle
from innkeep import jobs
from innkeep.operators import (
    analyses, bookings, cancellations, customers, forecast, identity, inventory, ledger, occupancy, overbooking, quality,
    reports, segments, sequences, settlement, views,
)
from innkeep.plans import pipelines
from innkeep.streaming import jobs as streams
from innkeep.streaming import no_shows

CASES = {
    "hotel_revenue": analyses.HOTEL_REVENUE_SQL,
    "service_popularity": analyses.SERVICE_POPULARITY_SQL,
    "guest_spend_rank": analyses.GUEST_SPEND_RANK_SQL,
    "stay_deviations": analyses.STAY_DEVIATIONS_SQL,
    "room_type_demand": analyses.ROOM_TYPE_DEMAND_SQL,
    "outstanding_balances": analyses.OUTSTANDING_BALANCES_SQL,
    "outstanding_balances_grouped": analyses.OUTSTANDING_BALANCES_GROUPED_SQL,
    "service_abc": analyses.SERVICE_ABC_SQL,
    "monthly_hotel_revenue": analyses.MONTHLY_HOTEL_REVENUE_SQL,
    "service_lines": views.SERVICE_LINES_SQL,
    "guest_service_summary": views.GUEST_SERVICE_SUMMARY_SQL,
    "guest_service_share": views.GUEST_SERVICE_SHARE_SQL,
    "top_services_by_hotel": views.TOP_SERVICES_BY_HOTEL_SQL,
    "avg_service_spend": views.AVG_SERVICE_SPEND_SQL,
    "hotel_geo_kpis": views.HOTEL_GEO_KPIS_SQL,
    "period_room_revenue": reports.PERIOD_ROOM_REVENUE_SQL,
    "period_service_revenue": reports.PERIOD_SERVICE_REVENUE_SQL,
    "period_nights_sold": reports.PERIOD_NIGHTS_SOLD_SQL,
    "most_loyal_guest": reports.MOST_LOYAL_GUEST_SQL,
    "top_spender_by_hotel": reports.TOP_SPENDER_BY_HOTEL_SQL,
    "hotel_performance_report": reports.HOTEL_PERFORMANCE_REPORT_SQL,
    "arrival_report": reports.ARRIVAL_REPORT_SQL,
    "arrival_summary": reports.ARRIVAL_SUMMARY_SQL,
    "plan_vs_actual": reports.PLAN_VS_ACTUAL_SQL,
    "hotel_geo_anomalies": reports.HOTEL_GEO_ANOMALIES_SQL,
    "guest_tiers": segments.GUEST_TIERS_SQL,
    "guest_rfm": segments.GUEST_RFM_SQL,
    "service_pareto": segments.SERVICE_PARETO_SQL,
    "occupancy_segments": segments.OCCUPANCY_SEGMENTS_SQL,
    "guest_segment_mix": segments.GUEST_SEGMENT_MIX_SQL,
    "daily_occupancy": occupancy.DAILY_OCCUPANCY_SQL,
    "monthly_occupancy_by_type": occupancy.MONTHLY_OCCUPANCY_BY_TYPE_SQL,
    "room_utilisation": occupancy.ROOM_UTILISATION_SQL,
    "guest_profile": occupancy.GUEST_PROFILE_SQL,
    "hotel_room_mismatch": quality.HOTEL_ROOM_MISMATCH_SQL,
    "unpriced_bookings": quality.UNPRICED_BOOKINGS_SQL,
    "service_lines_outside_stay": quality.SERVICE_LINES_OUTSIDE_STAY_SQL,
    "open_stays": occupancy.OPEN_STAYS_SQL,
    "no_show_report": occupancy.NO_SHOW_REPORT_SQL,
    "stay_deviation_summary": occupancy.STAY_DEVIATION_SUMMARY_SQL,
    "table_row_counts": occupancy.TABLE_ROW_COUNTS_SQL,
    "hotel_locations": occupancy.HOTEL_LOCATIONS_SQL,
    "hotel_debt_summary": analyses.HOTEL_DEBT_SUMMARY_SQL,
    "service_sales_by_hotel": reports.SERVICE_SALES_BY_HOTEL_SQL,
    "service_sales_by_date": reports.SERVICE_SALES_BY_DATE_SQL,
    "service_sales_mix": reports.SERVICE_SALES_MIX_SQL,
    "booking_conflicts": bookings.BOOKING_CONFLICTS_SQL,
    "insert_conflicts": bookings.INSERT_CONFLICTS_SQL,
    "payment_replays": quality.PAYMENT_REPLAYS_SQL,
    "null_violations": quality.NULL_VIOLATIONS_SQL,
    "key_violations": quality.KEY_VIOLATIONS_SQL,
    "orphan_violations": quality.ORPHAN_VIOLATIONS_SQL,
    "check_violations": quality.CHECK_VIOLATIONS_SQL,
    "length_violations": quality.LENGTH_VIOLATIONS_SQL,
    "data_quality_audit": quality.DATA_QUALITY_AUDIT_SQL,
    "load_hotel_tables": pipelines.LOAD_HOTEL_TABLES_SQL,
    "checkin_room_status": bookings.CHECKIN_ROOM_STATUS_SQL,
    "admit_bookings": bookings.ADMIT_BOOKINGS_SQL,
    "register_views": views.REGISTER_VIEWS_SQL,
    "streaming_hotel_revenue": streams.HOTEL_REVENUE_STREAM_SQL,
    "streaming_service_sales_by_day": streams.SERVICE_SALES_BY_DAY_STREAM_SQL,
    "streaming_double_booking_alerts": streams.DOUBLE_BOOKING_ALERTS_SQL,
    "balance_upsert_stream": streams.BALANCE_UPSERT_SQL,
    "room_status_stream": streams.ROOM_STATUS_STREAM_SQL,
    "guest_identity_resolution": identity.GUEST_IDENTITY_RESOLUTION_SQL,
    "monthly_hotel_kpis": reports.MONTHLY_HOTEL_KPIS_SQL,
    "booking_pace": cancellations.BOOKING_PACE_SQL,
    "cancellation_report": cancellations.CANCELLATION_REPORT_SQL,
    "occupancy_forecast_backtest": forecast.OCCUPANCY_FORECAST_BACKTEST_SQL,
    "rate_parity": quality.RATE_PARITY_SQL,
    "guest_retention_cohorts": customers.GUEST_RETENTION_COHORTS_SQL,
    "guest_merge_profile": customers.GUEST_MERGE_PROFILE_SQL,
    "service_affinity": customers.SERVICE_AFFINITY_SQL,
    "earned_revenue_ledger": ledger.EARNED_REVENUE_LEDGER_SQL,
    "payment_allocation": settlement.PAYMENT_ALLOCATION_SQL,
    "no_show_timer_stream": no_shows.NO_SHOW_TIMER_SQL,
    "peak_room_demand": inventory.PEAK_ROOM_DEMAND_SQL,
    "room_availability": inventory.ROOM_AVAILABILITY_SQL,
    "cancellation_curve": overbooking.CANCELLATION_CURVE_SQL,
    "service_sequences": sequences.SERVICE_SEQUENCES_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return oracle.duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, con, name):
    mine, theirs = oracle.compare(getattr(jobs, name)(spark, folder), con, CASES[name])
    assert len(mine) == len(theirs)
    assert mine == theirs

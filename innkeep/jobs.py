"""Ready-to-run jobs: each reads the twelve tables under a folder and returns one result.

Every job has the signature ``job(spark, path)``, where ``path`` holds the
tables as ``<table>.parquet``. Parameters are those of the current export:
results are as of :data:`EXPORT_AS_OF`, periods cover :data:`PERIOD_START` to
:data:`PERIOD_END`, and batches are rows entered since :data:`BATCH_SINCE`.
Jobs that write put their output in a fresh folder under the shared work
root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import (
    analyses,
    approx,
    bookings,
    cancellations,
    customers,
    demand_shifts,
    forecast,
    identity,
    inventory,
    ledger,
    lifetime,
    occupancy,
    overbooking,
    quality,
    rebooking,
    reports,
    risk,
    segments,
    sequences,
    settlement,
    views,
)
from innkeep.plans import pipelines
from innkeep.plans.storage import new_output_dir
from innkeep.sources.tables import conform, load_tables, read_table
from innkeep.streaming import jobs as streams
from innkeep.streaming import no_shows
from innkeep.streaming.common import read_table_stream

# The export's clock: no recorded time lies after it.
EXPORT_AS_OF = dt.datetime(2026, 1, 31, 12, 0)
# The reporting period of the KPI reports: calendar year 2025.
PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 12, 31)
# Rows recorded on or after this date form the incoming batch of the write-path jobs.
BATCH_SINCE = dt.date(2026, 1, 1)
# The day the arrival report is run for.
ARRIVAL_DATE = dt.date(2026, 1, 20)
# Cancellation risk is scored as of this time; what became of the bookings is known since.
RISK_CUTOFF = dt.datetime(2025, 7, 1)
# Rooms are offered for the two months after the export, and oversold for the month after the cutoff.
SALE_START, SALE_END = dt.date(2026, 2, 1), dt.date(2026, 4, 1)
OVERSELL_END = dt.date(2025, 8, 1)
# Guests' coming stays are estimated for the year before the export, which shows what they were.
VISITS_CUTOFF, VISITS_END = dt.datetime(2025, 1, 31), dt.datetime(2026, 1, 31)
# Mondays of the first and last whole week that demand is compared over.
FIRST_WEEK, LAST_WEEK = dt.date(2023, 1, 2), dt.date(2026, 1, 19)


def _cancelled(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "cancelled_reservations")


def hotel_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analyses.hotel_revenue(load_tables(spark, path))


def service_popularity(spark: SparkSession, path: str) -> DataFrame:
    return analyses.service_popularity(load_tables(spark, path))


def guest_spend_rank(spark: SparkSession, path: str) -> DataFrame:
    return analyses.guest_spend_rank(load_tables(spark, path))


def stay_deviations(spark: SparkSession, path: str) -> DataFrame:
    return analyses.stay_deviations(load_tables(spark, path))


def room_type_demand(spark: SparkSession, path: str) -> DataFrame:
    return analyses.room_type_demand(load_tables(spark, path))


def outstanding_balances(spark: SparkSession, path: str) -> DataFrame:
    return analyses.outstanding_balances(load_tables(spark, path))


def outstanding_balances_grouped(spark: SparkSession, path: str) -> DataFrame:
    return analyses.outstanding_balances_grouped(load_tables(spark, path))


def service_abc(spark: SparkSession, path: str) -> DataFrame:
    return analyses.service_abc(load_tables(spark, path))


def hotel_debt_summary(spark: SparkSession, path: str) -> DataFrame:
    return analyses.hotel_debt_summary(load_tables(spark, path))


def monthly_hotel_revenue(spark: SparkSession, path: str) -> DataFrame:
    return analyses.monthly_hotel_revenue(load_tables(spark, path))


def service_lines(spark: SparkSession, path: str) -> DataFrame:
    return views.service_lines(load_tables(spark, path))


def guest_service_summary(spark: SparkSession, path: str) -> DataFrame:
    return views.guest_service_summary(load_tables(spark, path))


def guest_service_share(spark: SparkSession, path: str) -> DataFrame:
    return views.guest_service_share(load_tables(spark, path))


def top_services_by_hotel(spark: SparkSession, path: str) -> DataFrame:
    return views.top_services_by_hotel(load_tables(spark, path))


def avg_service_spend(spark: SparkSession, path: str) -> DataFrame:
    return views.avg_service_spend(load_tables(spark, path))


def hotel_geo_kpis(spark: SparkSession, path: str) -> DataFrame:
    return views.hotel_geo_kpis(load_tables(spark, path), EXPORT_AS_OF)


def register_views(spark: SparkSession, path: str) -> DataFrame:
    return views.register_views(spark, load_tables(spark, path), EXPORT_AS_OF)


def period_room_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.period_room_revenue(load_tables(spark, path), PERIOD_START, PERIOD_END)


def period_service_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.period_service_revenue(load_tables(spark, path), PERIOD_START, PERIOD_END)


def period_nights_sold(spark: SparkSession, path: str) -> DataFrame:
    return reports.period_nights_sold(load_tables(spark, path), PERIOD_START, PERIOD_END)


def most_loyal_guest(spark: SparkSession, path: str) -> DataFrame:
    return reports.most_loyal_guest(load_tables(spark, path))


def top_spender_by_hotel(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_spender_by_hotel(load_tables(spark, path))


def hotel_performance_report(spark: SparkSession, path: str) -> DataFrame:
    """Writes the period KPI table and returns it read back."""
    out = new_output_dir(spark, "hotel_performance")
    return pipelines.publish_hotel_performance(load_tables(spark, path), PERIOD_START, PERIOD_END, out)


def profitability_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The profitability report of the export's year."""
    out = new_output_dir(spark, "profitability")
    return pipelines.publish_profitability(load_tables(spark, path), out, as_of=EXPORT_AS_OF)


def arrivals_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Arrivals of the export's day, listed and summarised."""
    out = new_output_dir(spark, "arrivals")
    return pipelines.publish_arrivals(load_tables(spark, path), EXPORT_AS_OF.date(), out)


def arrival_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.arrival_report(load_tables(spark, path), ARRIVAL_DATE)


def arrival_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.arrival_summary(load_tables(spark, path), ARRIVAL_DATE)


def plan_vs_actual(spark: SparkSession, path: str) -> DataFrame:
    return reports.plan_vs_actual(load_tables(spark, path), PERIOD_START, PERIOD_END)


def service_sales_by_hotel(spark: SparkSession, path: str) -> DataFrame:
    return reports.service_sales_by_hotel(load_tables(spark, path))


def service_sales_by_date(spark: SparkSession, path: str) -> DataFrame:
    return reports.service_sales_by_date(load_tables(spark, path))


def service_sales_mix(spark: SparkSession, path: str) -> DataFrame:
    return reports.service_sales_mix(load_tables(spark, path))


def hotel_geo_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return reports.hotel_geo_anomalies(load_tables(spark, path), EXPORT_AS_OF)


def guest_tiers(spark: SparkSession, path: str) -> DataFrame:
    return segments.guest_tiers(load_tables(spark, path))


def guest_rfm(spark: SparkSession, path: str) -> DataFrame:
    return segments.guest_rfm(load_tables(spark, path), EXPORT_AS_OF)


def service_pareto(spark: SparkSession, path: str) -> DataFrame:
    return segments.service_pareto(load_tables(spark, path))


def occupancy_segments(spark: SparkSession, path: str) -> DataFrame:
    return segments.occupancy_segments(load_tables(spark, path), EXPORT_AS_OF)


def guest_segment_mix(spark: SparkSession, path: str) -> DataFrame:
    return segments.guest_segment_mix(load_tables(spark, path), EXPORT_AS_OF)


def null_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.null_violations(load_tables(spark, path))


def key_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.key_violations(load_tables(spark, path))


def orphan_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_violations(load_tables(spark, path))


def check_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_violations(load_tables(spark, path))


def length_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.length_violations(load_tables(spark, path))


def data_quality_audit(spark: SparkSession, path: str) -> DataFrame:
    """Writes the violations table and clean copies; returns the violations."""
    return pipelines.data_quality_audit(load_tables(spark, path), new_output_dir(spark, "data_quality_audit"))


def payment_replays(spark: SparkSession, path: str) -> DataFrame:
    """Writes the deduplicated payments table; returns it with copy counts."""
    out = new_output_dir(spark, "payments_deduplicated")
    return pipelines.publish_deduplicated_payments(load_tables(spark, path).payments, out)


def hotel_room_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return quality.hotel_room_mismatch(load_tables(spark, path))


def unpriced_bookings(spark: SparkSession, path: str) -> DataFrame:
    return quality.unpriced_bookings(load_tables(spark, path))


def service_lines_outside_stay(spark: SparkSession, path: str) -> DataFrame:
    return quality.service_lines_outside_stay(load_tables(spark, path))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.table_row_counts(load_tables(spark, path))


def hotel_locations(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.hotel_locations(load_tables(spark, path))


def open_stays(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.open_stays(load_tables(spark, path), EXPORT_AS_OF)


def no_show_report(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.no_show_report(load_tables(spark, path), EXPORT_AS_OF)


def stay_deviation_summary(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.stay_deviation_summary(load_tables(spark, path))


def daily_occupancy(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.daily_occupancy(load_tables(spark, path), EXPORT_AS_OF)


def monthly_occupancy_by_type(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.monthly_occupancy_by_type(load_tables(spark, path), EXPORT_AS_OF)


def room_utilisation(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.room_utilisation(load_tables(spark, path))


def guest_profile(spark: SparkSession, path: str) -> DataFrame:
    return occupancy.guest_profile(load_tables(spark, path), EXPORT_AS_OF)


def booking_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return bookings.booking_conflicts(load_tables(spark, path).reservations)


def _entered_since(reservations: DataFrame, since) -> tuple[DataFrame, DataFrame]:
    """Split bookings into those entered before ``since`` (or with no entry date) and the rest."""
    new = F.col("reservation_date") >= F.lit(since).cast("timestamp_ntz")
    return reservations.where(~F.coalesce(new, F.lit(False))), reservations.where(new)


def insert_conflicts(spark: SparkSession, path: str) -> DataFrame:
    stored, batch = _entered_since(load_tables(spark, path).reservations, BATCH_SINCE)
    return bookings.insert_conflicts(stored, batch)


def admit_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Admits the bookings entered since the batch date into a working copy of the older ones."""
    out = new_output_dir(spark, "admit_bookings")
    stored, batch = _entered_since(load_tables(spark, path).reservations, BATCH_SINCE)
    stored_path = os.path.join(out, "reservations")
    stored.write.parquet(stored_path)
    return bookings.admit_bookings(stored_path, batch, os.path.join(out, "rejected"))


def checkin_room_status(spark: SparkSession, path: str) -> DataFrame:
    """Marks rooms of check-ins since the batch date; writes the new rooms version."""
    t = load_tables(spark, path)
    batch = t.check_info.where(F.col("check_in_fact") >= F.lit(BATCH_SINCE).cast("timestamp_ntz"))
    out = new_output_dir(spark, "rooms")
    bookings.mark_rooms_occupied(t.rooms, t.reservations, batch).write.parquet(out)
    return spark.read.parquet(out)


def load_hotel_tables(spark: SparkSession, path: str) -> DataFrame:
    return pipelines.load_hotel_tables(spark, path, new_output_dir(spark, "hotel_tables"))


def refresh_dashboard_datasets(spark: SparkSession, path: str) -> DataFrame:
    out = new_output_dir(spark, "dashboards")
    return pipelines.refresh_dashboard_datasets(load_tables(spark, path), EXPORT_AS_OF, out)


def approx_distinct_guests_by_hotel_month(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_guests_by_hotel_month(load_tables(spark, path))


def approx_stay_length_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_stay_length_quantiles(load_tables(spark, path))


def approx_payment_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_payment_quantiles(load_tables(spark, path))


def approx_service_heavy_hitters(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_service_heavy_hitters(load_tables(spark, path))


def guest_identity_resolution(spark: SparkSession, path: str) -> DataFrame:
    return identity.guest_identity_resolution(load_tables(spark, path).guests)


def no_show_propensity(spark: SparkSession, path: str) -> DataFrame:
    return forecast.no_show_propensity(load_tables(spark, path), EXPORT_AS_OF)


def occupancy_forecast(spark: SparkSession, path: str) -> DataFrame:
    return forecast.occupancy_forecast(load_tables(spark, path), _cancelled(spark, path), EXPORT_AS_OF)


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    out = new_output_dir(spark, job)
    return os.path.join(out, "output"), os.path.join(out, "checkpoint")


def streaming_hotel_revenue(spark: SparkSession, path: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "hotel_revenue_stream")
    t = load_tables(spark, path)
    return streams.hotel_revenue_stream(read_table_stream(spark, path, "payments"), t.reservations, target, checkpoint)


def streaming_service_sales_by_day(spark: SparkSession, path: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "service_sales_stream")
    lines = read_table_stream(spark, path, "guest_services")
    return streams.service_sales_by_day_stream(lines, load_tables(spark, path), target, checkpoint)


def streaming_double_booking_alerts(spark: SparkSession, path: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "double_booking_alerts")
    return streams.double_booking_alerts_stream(read_table_stream(spark, path, "reservations"), target, checkpoint)


def balance_upsert_stream(spark: SparkSession, path: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "balances")
    t = load_tables(spark, path)
    return streams.balance_upsert_stream(read_table_stream(spark, path, "payments"), t.reservations, target, checkpoint)


def room_status_stream(spark: SparkSession, path: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "room_status")
    t = load_tables(spark, path)
    check_ins = read_table_stream(spark, path, "check_info")
    return streams.room_status_stream(check_ins, t.reservations, t.rooms, target, checkpoint)


def booking_admission_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streams bookings entered since the batch date against the older ones."""
    target, checkpoint = _stream_dirs(spark, "booking_admission")
    stored, _ = _entered_since(load_tables(spark, path).reservations, BATCH_SINCE)
    # One arriving file is one batch: the verdict is per file, as for one insert statement.
    arriving = conform(read_table_stream(spark, path, "reservations", max_files_per_trigger=1), "reservations")
    arriving = arriving.where(F.col("reservation_date") >= F.lit(BATCH_SINCE).cast("timestamp_ntz"))
    return streams.booking_admission_stream(arriving, stored, target, checkpoint)


def monthly_hotel_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_hotel_kpis(load_tables(spark, path), EXPORT_AS_OF)


def booking_pace(spark: SparkSession, path: str) -> DataFrame:
    return cancellations.booking_pace(load_tables(spark, path).reservations, _cancelled(spark, path), EXPORT_AS_OF)


def cancellation_report(spark: SparkSession, path: str) -> DataFrame:
    return cancellations.cancellation_report(load_tables(spark, path).reservations, _cancelled(spark, path))


def occupancy_forecast_backtest(spark: SparkSession, path: str) -> DataFrame:
    """The forecast's errors over the reporting period's months."""
    return forecast.occupancy_forecast_backtest(load_tables(spark, path), _cancelled(spark, path), PERIOD_START)


def rate_parity(spark: SparkSession, path: str) -> DataFrame:
    return quality.rate_parity(load_tables(spark, path))


def guest_retention_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return customers.guest_retention_cohorts(load_tables(spark, path))


def guest_merge_profile(spark: SparkSession, path: str) -> DataFrame:
    return customers.guest_merge_profile(load_tables(spark, path), EXPORT_AS_OF)


def service_affinity(spark: SparkSession, path: str) -> DataFrame:
    return customers.service_affinity(load_tables(spark, path))


def earned_revenue_ledger(spark: SparkSession, path: str) -> DataFrame:
    return ledger.earned_revenue_ledger(load_tables(spark, path), EXPORT_AS_OF)


def rebook_double_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Moves double bookings that arrive in the reporting period or later."""
    t = load_tables(spark, path)
    return rebooking.rebook_double_bookings(t.reservations, t.rooms, PERIOD_START, new_output_dir(spark, "rebooked"))


def cancellation_risk(spark: SparkSession, path: str) -> DataFrame:
    """Scores the bookings on the books half way through the reporting period."""
    return risk.cancellation_risk(load_tables(spark, path).reservations, _cancelled(spark, path), RISK_CUTOFF)


def payment_allocation(spark: SparkSession, path: str) -> DataFrame:
    return settlement.payment_allocation(load_tables(spark, path))


def peak_room_demand(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return inventory.peak_room_demand(t.reservations, t.rooms)


def room_availability(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return inventory.room_availability(t.rooms, t.reservations, SALE_START, SALE_END)


def cancellation_curve(spark: SparkSession, path: str) -> DataFrame:
    return overbooking.cancellation_curve(load_tables(spark, path).reservations, _cancelled(spark, path), EXPORT_AS_OF)


def overbooking_limit(spark: SparkSession, path: str) -> DataFrame:
    """For the month after the cutoff, learned from all bookings due before it."""
    t = load_tables(spark, path)
    return overbooking.overbooking_limit(t.reservations, _cancelled(spark, path), t.check_info, RISK_CUTOFF, OVERSELL_END)


def no_show_timer_stream(spark: SparkSession, path: str) -> DataFrame:
    bookings, check_ins = (read_table_stream(spark, path, table) for table in ("reservations", "check_info"))
    return no_shows.no_show_timer_stream(bookings, check_ins, EXPORT_AS_OF, *_stream_dirs(spark, "no_shows"))


def service_sequences(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return sequences.service_sequences(t.guest_services, t.services)


def guest_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lifetime.guest_lifetime_value(t.reservations, t.check_info, VISITS_CUTOFF, VISITS_END)


def occupancy_breaks(spark: SparkSession, path: str) -> DataFrame:
    return demand_shifts.occupancy_breaks(load_tables(spark, path).reservations, FIRST_WEEK, LAST_WEEK)

"""Reports on a small made-up database with NULLs, ties and month ends; every expected value is worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from tables import make_tables

from innkeep.operators import analyses, occupancy, reports


def day(month, number, year=2025):
    return dt.date(year, month, number)


def at(month, number, hour=12, minute=0, year=2025):
    return dt.datetime(year, month, number, hour, minute)


@pytest.fixture(scope="module")
def t(spark):
    return make_tables(
        spark,
        hotels=[(1, "North", None, None, None, 5, 1000, (1.5, 2.5, 4326)), (2, "South", None, None, None, None, 10, None),
                (3, None, None, None, None, 3, 0, (0.0, -7.25, 4326)), (4, "North", None, None, None, 3, 5, (1.0, 2.0, 4326))],
        room_types=[(1, "single", 1), (2, "double", 2)],
        rooms=[(1, 1, 1, "1", 1, 1), (2, 1, 2, "2", 1, 1), (3, 2, 1, "1", 1, 1), (4, 4, 1, None, None, None)],
        hotel_room_prices=[(1, 1, D(100)), (1, 2, D("150.50")), (2, 1, None), (4, 1, D(80))],
        guests=[(1, "Ann", "Ames", None, None, None), (2, "Bob", None, None, None, None), (3, "Cat", "Cole", None, None, None)],
        reservations=[
            (1, 1, 1, 1, day(1, 30), day(2, 2), None), (2, 1, 2, 3, day(1, 31), day(1, 31), None), (3, 1, 1, 3, day(1, 29), day(1, 31), None),
            (4, 2, 3, 1, day(1, 31), day(2, 28), None), (5, 4, 4, 2, day(1, 31), day(2, 1), None),
            (6, 2, 1, 1, day(1, 31), day(2, 1), None),  # the room is another hotel's
            (7, 1, 2, 1, day(12, 31, 2024), day(1, 2), None),
            (8, 1, 2, 99, day(1, 31), day(2, 1), None)],  # the guest is unknown
        check_info=[
            (1, 1, at(1, 31, 15), at(2, 2, 10)), (2, 3, at(1, 29, 14), at(2, 1, 0, 10)), (3, 4, at(1, 31, 23, 59), None),
            (4, 5, at(1, 31, 9), at(1, 31, 20)), (5, 7, at(12, 31, 14, year=2024), at(1, 2, 11)), (6, None, at(1, 5), at(1, 6)),
            (7, 2, at(1, 30, 23), at(1, 31, 0))],
        services=[(1, "breakfast", D(10)), (2, "spa", D(30)), (3, "breakfast", D(5)), (4, "pool", None)],
        guest_services=[
            (1, 1, 1, at(1, 31, 23, 59), 2), (2, 1, 2, at(2, 1, 0), 1), (3, 3, 3, None, 3), (4, 3, 1, at(2, 1, 8), None),
            (5, 4, 2, at(1, 31, 10), -1), (6, 6, 2, at(1, 5), 1), (7, 3, 4, at(2, 3), 1), (8, 99, 1, at(2, 1), 1)],
        payments=[
            (1, 1, at(1, 1), D(100), 1), (2, 3, at(1, 2), D(60), 1), (3, 3, None, D(40), None), (4, 4, at(1, 3), None, 1),
            (5, 5, at(1, 4), D(50), 1), (5, 5, at(1, 4), D(50), 1), (6, 8, at(1, 5), D(999), 1), (7, 77, at(1, 5), D(5000), 1)],
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_arrival_summary(t):
    assert rows(reports.arrival_summary(t, "2025-01-31")) == {
        ("guest", "North", "single", "Ames Ann", 3, D(300)), ("guest", "North", "single", "Cole Cat", 2, D(200)),
        ("guest", "North", "single", None, 1, D(80)), ("guest", "North", "double", "Cole Cat", 0, D(0)),
        ("guest", "South", "single", "Ames Ann", 28, None),
        ("type", "North", "single", None, 6, D(580)), ("type", "North", "double", None, 0, D(0)), ("type", "South", "single", None, 28, None),
        ("hotel", "North", None, None, 6, D(580)), ("hotel", "South", None, None, 28, None), ("total", None, None, None, 34, D(580))}
    assert rows(reports.arrival_summary(t, "2025-01-31", hotel_ids="2,3").where("level = 'total'")) == {("total", None, None, None, 28, None)}


def test_plan_vs_actual(t):
    # Only bookings 2 and 3 are planned inside January; only stay 7 ends by its last midnight.
    assert rows(reports.plan_vs_actual(t, "2025-01-01", "2025-01-31")) == {(1, 2, 2, 1), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0)}


def test_top_spender_by_hotel(t):
    # Guests 1 and 3 paid 100 each in hotel 1; the replayed payment in hotel 4 counts twice.
    assert rows(reports.top_spender_by_hotel(t)) == {(1, 1, "Ames Ann", D(100)), (4, 2, None, D(100))}


def test_hotel_geo_anomalies(t):
    # Since 15 January hotel 1 took 1,199 with 3 stays in 1,000 rooms, hotel 4 took 100 with 1 stay in 5 rooms; hotel 2 took nothing.
    got = {r.hotel_id: (r.total_revenue, r.occupancy_rate, r.anomaly) for r in reports.hotel_geo_anomalies(t, at(2, 15)).collect()}
    assert got == {1: (D(1199), D("0.01"), "underfilled"), 2: (None, D("0.33"), "none"), 4: (D(100), D("0.67"), "underpriced")}


def test_stay_deviations(t):
    got = {r.check_in_id: (r.guest_name, r.planned_days, r.actual_days, r.diff_days, r.status) for r in analyses.stay_deviations(t).collect()}
    assert got == {2: ("Cole Cat", 2, 3, 1, "overstayed by 1 d"), 4: (None, 1, 0, -1, "left early by 1 d")}


def test_service_sales(t):
    assert rows(reports.service_sales_by_hotel(t)) == {(1, "North", D(50)), (2, "South", D(15)), (4, "North", D(-30))}
    assert rows(reports.service_sales_by_hotel(t, hotel_ids="1,4", service_names=["spa"])) == {(1, "North", D(30)), (4, "North", D(-30))}
    assert rows(reports.service_sales_by_date(t)) == {(day(1, 31), D(-10)), (day(2, 1), D(30)), (None, D(15)), (day(2, 3), None)}
    assert rows(reports.service_sales_mix(t)) == {("breakfast", D(35), D(100)), ("spa", D(0), D(0)), ("pool", None, None)}


def test_hotel_locations(t):
    assert rows(occupancy.hotel_locations(t)) == {(1, 1.5, 2.5), (2, None, None), (3, 0.0, -7.25), (4, 1.0, 2.0)}

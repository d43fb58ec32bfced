"""Golden values on the seed-shaped database, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from seed import NOW, seed_tables

from innkeep.operators import analyses, bookings, occupancy, quality, reports, segments, views


@pytest.fixture(scope="module")
def t(spark):
    return seed_tables(spark)


def test_row_counts_and_clean_data(t):
    counts = {r.table_name: r.row_count for r in occupancy.table_row_counts(t).collect()}
    assert counts == {"hotels": 3, "rooms": 45, "guests": 30, "reservations": 30, "payments": 30}
    assert quality.all_violations(t).count() == 0
    assert bookings.booking_conflicts(t.reservations).count() == 0
    assert analyses.stay_deviations(t).count() == 0


def test_all_stays_mark_rooms_1_to_30(t):
    rooms = bookings.mark_rooms_occupied(t.rooms, t.reservations, t.check_info).collect()
    assert {r.room_id for r in rooms if r.status_id == 2} == set(range(1, 31))
    assert {r.room_id for r in rooms if r.status_id == 1} == set(range(31, 46))


def test_hotel_revenue(t):
    got = {r.hotel_name: (r.bookings, r.revenue, r.avg_payment) for r in analyses.hotel_revenue(t).collect()}
    assert got == {"Hotel 1": (10, D("315400.00"), D("31540.00")), "Hotel 2": (10, D("319700.00"), D("31970.00")),
                   "Hotel 3": (10, D("292700.00"), D("29270.00"))}


def test_service_popularity(t):
    got = {r.service_name: (r.quantity, r.revenue) for r in analyses.service_popularity(t).collect()}
    assert got == {"breakfast": (13, D("15600.00")), "spa": (8, D("12000.00")), "pool": (7, D("14000.00")),
                   "minibar": (7, D("24500.00")), "macramé": (2, D("5000.00"))}


def test_guest_spend_rank(t):
    rows = analyses.guest_spend_rank(t).collect()
    assert len(rows) == 30 and max(r.spend_rank for r in rows) == 12
    assert {r.guest_id for r in rows if r.spend_rank == 1} == {10, 16}
    assert len([r for r in rows if r.spend_rank == 2]) == 6


def test_room_type_demand(t):
    rows = analyses.room_type_demand(t).collect()
    assert sorted((r.hotel_id, r.type_name) for r in rows) == [
        (h, n) for h in (1, 2) for n in ("comfort", "junior suite", "suite")]
    assert all((r.bookings, r.hotel_bookings, r.share_pct) == (5, 10, D("50.00")) for r in rows)


def test_outstanding_balances(t):
    for rows in (analyses.outstanding_balances(t).collect(), analyses.outstanding_balances_grouped(t).collect()):
        assert len(rows) == 21
        assert sum(r.debt for r in rows) == D("424200.00")
        top = max(rows, key=lambda r: r.debt)
        low = min(rows, key=lambda r: r.debt)
        assert (top.reservation_id, top.debt) == (15, D("41100.00"))
        assert (low.reservation_id, low.debt) == (23, D("700.00"))
        assert not {1, 4} & {r.reservation_id for r in rows}


def test_service_abc(t):
    got = {r.service_name: (r.cumulative_pct, r.abc_category) for r in analyses.service_abc(t).collect()}
    assert got == {"minibar": (D("33.93"), "A"), "breakfast": (D("55.54"), "A"), "pool": (D("74.93"), "A"),
                   "spa": (D("91.55"), "B"), "macramé": (D("98.48"), "C"), "tennis": (D("99.86"), "C"),
                   "snack": (D("100.00"), "C")}


def test_views(t):
    lines = views.service_lines(t).collect()
    assert len(lines) == 30 and sum(r.total_amount for r in lines) == D("72200.00")
    summary = views.guest_service_summary(t).collect()
    assert len(summary) == 30 and sum(r.total_service_amount for r in summary) == D("72200.00")
    assert {r.service_share_percent for r in views.guest_service_share(t).collect()} == {D("100.00")}
    top = {}
    for r in views.top_services_by_hotel(t).collect():
        top.setdefault(r.hotel_name, {})[r.service_rank] = r.service_name
    assert top == {"Hotel 1": {1: "breakfast", 2: "minibar", 3: "pool"},
                   "Hotel 2": {1: "minibar", 2: "spa", 3: "breakfast"},
                   "Hotel 3": {1: "minibar", 2: "macramé", 3: "pool"}}
    avg = {r.hotel_name: r.avg_service_check for r in views.avg_service_spend(t).collect()}
    assert avg == {"Hotel 1": D("2440.000000"), "Hotel 2": D("2190.000000"), "Hotel 3": D("2590.000000")}
    geo = {r.hotel_id: (r.total_revenue, r.occupancy_rate) for r in views.hotel_geo_kpis(t, NOW).collect()}
    assert geo == {1: (D("315400.00"), D("1.67")), 2: (D("319700.00"), D("1.67")), 3: (D("292700.00"), D("1.67"))}


def test_hotel_performance(t):
    got = {r.hotel_id: r for r in reports.hotel_performance(t, "2026-01-01", "2026-12-31").collect()}
    expect = {
        1: (10, 40, "24400.00", "339800.00", "7885.00", "43.21", "Last1 First1"),
        2: (10, 40, "21900.00", "341600.00", "7992.50", "43.79", "Last11 First11"),
        3: (10, 40, "25900.00", "318600.00", "7317.50", "40.10", "Last21 First21"),
    }
    for h, (stays, nights, svc, total, adr, revpar, loyal) in expect.items():
        r = got[h]
        assert (r.stays, r.nights, r.service_revenue, r.total_revenue, r.adr, r.revpar, r.loyal_guest) == (
            stays, nights, D(svc), D(total), D(adr), D(revpar), loyal)


def test_arrival_report(t):
    got = {r.reservation_id: r.arrival_status for r in reports.arrival_report(t, dt.date(2026, 1, 7), "1,2,3").collect()}
    assert got == {7: "expected_today", 17: "expected_today", 3: "future_reservation", 4: "future_reservation",
                   5: "future_reservation", 6: "future_reservation", 16: "future_reservation"}
    assert reports.arrival_report(t, dt.date(2026, 1, 7), [2]).count() == 2


def test_segments(t):
    assert {r.segment for r in segments.guest_tiers(t).collect()} == {"newcomer"}
    rfm = [r.segment for r in segments.guest_rfm(t, NOW).collect()]
    assert (rfm.count("high_value"), rfm.count("other")) == (8, 22)
    pareto = {r.service_name for r in segments.service_pareto(t).collect() if r.category == "key_asset"}
    assert pareto == {"minibar", "breakfast"}
    occ = {(r.hotel_id, r.room_type_id): (r.capacity_nights, r.nights_sold, r.occupancy_pct, r.strategy)
           for r in segments.occupancy_segments(t, NOW).collect()}
    assert len(occ) == 9
    idle = {(1, 3), (2, 2), (3, 1)}
    for key, value in occ.items():
        if key in idle:
            assert value == (155, 0, D("0.00"), "critical_idle")
        else:
            assert value == (155, 20, D("12.90"), "underused")

"""Boundary behaviour: period ends, bands, thresholds, ties and NULL name parts."""

import datetime as dt
from decimal import Decimal as D

from tables import make_tables

from innkeep.operators import analyses, reports, segments, views

T = dt.datetime
d = dt.date


def test_period_ends_at_midnight_of_its_last_day(spark):
    t = make_tables(
        spark,
        reservations=[(1, 1, 1, 1, d(2025, 12, 1), d(2025, 12, 5), None)],
        payments=[(1, 1, T(2025, 12, 31, 0, 0), D("10.00"), 1), (2, 1, T(2025, 12, 31, 10, 0), D("20.00"), 1),
                  (3, 1, T(2025, 1, 1, 0, 0), D("5.00"), 1), (4, 1, T(2024, 12, 31, 23, 59), D("7.00"), 1)],
    )
    rows = reports.period_room_revenue(t, "2025-01-01", "2025-12-31").collect()
    assert [(r.hotel_id, r.room_revenue) for r in rows] == [(1, D("15.00"))]


def test_end_before_start_is_an_error(spark):
    import pytest

    t = make_tables(spark)
    with pytest.raises(ValueError):
        reports.period_room_revenue(t, "2025-02-01", "2025-01-01")


def test_occupancy_bands_use_the_exact_percentage(spark):
    as_of = T(2026, 1, 31, 12)
    # 10 rooms of one type per hotel -> capacity 310 nights; nights sold give the percentages.
    hotels, rooms, prices, res, stays = [], [], [], [], []
    nights_for = {1: 31, 2: 90, 3: 91, 4: 93, 5: 108, 6: 109, 7: 30}
    rid = 0
    for h, nights in nights_for.items():
        hotels.append((h, f"H{h}", None, None, None, 3, 10, None))
        prices.append((h, 1, D("100.00")))
        for r in range(10):
            rooms.append((h * 100 + r, h, 1, str(r), 1, 1))
        left = nights
        while left:
            n = min(left, 20)
            rid += 1
            start = T(2026, 1, 5, 14)
            res.append((rid, h, h * 100, 1, start.date(), (start + dt.timedelta(days=n)).date(), None))
            stays.append((rid, rid, start, start + dt.timedelta(days=n, hours=-2)))
            left -= n
    t = make_tables(spark, hotels=hotels, room_types=[(1, "std", 2)], rooms=rooms, hotel_room_prices=prices,
                    reservations=res, check_info=stays)
    got = {r.hotel_id: (r.nights_sold, r.occupancy_pct, r.strategy) for r in segments.occupancy_segments(t, as_of).collect()}
    assert got[1] == (31, D("10.00"), "underused")
    assert got[7] == (30, D("9.68"), "critical_idle")
    assert got[2] == (90, D("29.03"), "critical_idle")
    assert got[3] == (91, D("29.35"), "critical_idle")
    assert got[4] == (93, D("30.00"), "optimal")
    assert got[5] == (108, D("34.84"), "optimal")
    assert got[6] == (109, D("35.16"), "high_demand")


def test_tier_thresholds(spark):
    guests = [(g, f"F{g}", f"L{g}", None, None, None) for g in range(1, 7)]
    # (guest, payment rows, amount per row)
    plan = [(1, 4, "25000.01"), (2, 4, "25000.00"), (3, 2, "25000.00"), (4, 2, "50000.01"), (5, 3, "40000.00"),
            (6, 1, "99999.00")]
    res, pays, pid = [], [], 0
    for g, n, amount in plan:
        res.append((g, 1, 1, g, d(2025, 1, 1), d(2025, 1, 2), None))
        for _ in range(n):
            pid += 1
            pays.append((pid, g, T(2025, 1, 1), D(amount), 1))
    t = make_tables(spark, guests=guests, reservations=res, payments=pays)
    got = {r.guest_id: r.segment for r in segments.guest_tiers(t).collect()}
    assert got == {1: "vip", 2: "loyal", 3: "loyal", 4: "newcomer", 5: "newcomer", 6: "newcomer"}


def test_rfm_recency_boundaries(spark):
    as_of = T(2026, 1, 31, 12)
    guests = [(g, "F", "L", None, None, None) for g in range(1, 6)]
    ago = {1: 30, 2: 31, 3: 180, 4: 181, 5: 30}
    res, stays, pays = [], [], []
    for g, days in ago.items():
        when = as_of - dt.timedelta(days=days)
        copies = 3 if g in (3, 4) else 1
        res.append((g, 1, 1, g, when.date(), when.date() + dt.timedelta(days=1), None))
        stays.append((g, g, when, None))
        for k in range(copies):
            pays.append((g * 10 + k, g, when, D("50000.00") if g == 5 else D("100.00"), 1))
    t = make_tables(spark, guests=guests, reservations=res, check_info=stays, payments=pays)
    got = {r.guest_id: (r.recency_days, r.frequency, r.segment) for r in segments.guest_rfm(t, as_of).collect()}
    assert got[1] == (30, 1, "other")
    assert got[2] == (31, 1, "one_time_lapsed")
    assert got[3] == (180, 3, "other")
    assert got[4] == (181, 3, "dormant_vip")
    assert got[5] == (30, 1, "high_value")


def _lines_db(spark, amounts):
    """One hotel, one guest (NULL first name), one stay; one line per (service, quantity)."""
    services = [(i + 1, name, D(price)) for i, (name, price, _) in enumerate(amounts)]
    lines = [(i + 1, 1, i + 1, T(2025, 5, 2), qty) for i, (_, _, qty) in enumerate(amounts)]
    return make_tables(
        spark,
        hotels=[(1, "H", None, None, None, 3, 10, None)],
        guests=[(1, None, "Solo", None, None, None)],
        reservations=[(1, 1, 1, 1, d(2025, 5, 1), d(2025, 5, 4), None)],
        check_info=[(1, 1, T(2025, 5, 1, 14), T(2025, 5, 4, 12))],
        services=services,
        guest_services=lines,
    )


def test_top_services_keep_ties_at_rank_three(spark):
    t = _lines_db(spark, [("a", "100.00", 5), ("b", "100.00", 4), ("c", "100.00", 3), ("d", "100.00", 3),
                          ("e", "100.00", 1)])
    got = sorted((r.service_rank, r.service_name) for r in views.top_services_by_hotel(t).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (3, "d")]


def test_abc_leader_above_a_is_b_and_ties_share_a_class(spark):
    t = _lines_db(spark, [("big", "850.00", 1), ("x", "50.00", 1), ("y", "50.00", 1), ("z", "50.00", 1)])
    got = {r.service_name: (r.cumulative_pct, r.abc_category) for r in analyses.service_abc(t).collect()}
    assert got["big"] == (D("85.00"), "B")
    assert got["x"] == got["y"] == got["z"] == (D("100.00"), "C")


def test_pareto_share_is_strict(spark):
    t = _lines_db(spark, [("a", "20.00", 1), ("b", "40.00", 1), ("c", "40.00", 1)])
    got = {r.service_name: r.category for r in segments.service_pareto(t).collect()}
    assert got == {"a": "secondary", "b": "key_asset", "c": "key_asset"}


def test_null_first_name(spark):
    t = _lines_db(spark, [("a", "10.00", 1)])
    assert [r.guest_name for r in views.service_lines(t).collect()] == ["Solo "]
    assert [r.loyal_guest for r in reports.most_loyal_guest(t).collect()] == [None]


def test_recent_bookings_from_one_month_before_as_of(spark):
    assert views.recent_booking_start(T(2026, 1, 31, 12)) == d(2026, 1, 1)
    assert views.recent_booking_start(T(2026, 3, 31, 10)) == d(2026, 3, 1)
    assert views.recent_booking_start(T(2026, 3, 15, 0)) == d(2026, 2, 15)
    assert views.recent_booking_start(T(2024, 3, 30, 8)) == d(2024, 3, 1)


def test_arrival_report_id_lists(spark):
    t = _lines_db(spark, [("a", "10.00", 1)])
    t = t.replace(
        rooms=spark.createDataFrame([(1, 1, 1, "101", 1, 1)], t.rooms.schema),
        room_types=spark.createDataFrame([(1, "std", 2)], t.room_types.schema),
        hotel_room_prices=spark.createDataFrame([(1, 1, D("100.00"))], t.hotel_room_prices.schema),
    )
    day = d(2025, 5, 2)
    assert reports.arrival_report(t, day, "1").count() == 1
    assert reports.arrival_report(t, day, [1]).count() == 1
    assert reports.arrival_report(t, day, None).count() == 1
    assert reports.arrival_report(t, day, "2,3").count() == 0
    assert reports.arrival_report(t, day, [1], room_type_ids="2").count() == 0


def test_empty_tables_count_zero_rows(spark):
    from innkeep.operators.occupancy import table_row_counts
    from tables import make_tables

    counts = {r.table_name: r.row_count for r in table_row_counts(make_tables(spark)).collect()}
    assert counts == dict.fromkeys(("hotels", "rooms", "guests", "reservations", "payments"), 0)


def test_either_bound_of_a_report_may_be_left_out():
    import datetime as dt

    from innkeep.operators.reports import report_period

    as_of = dt.datetime(2026, 1, 31, 12)
    assert report_period(as_of=as_of) == (dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    assert report_period("2025-03-01", None, as_of) == (dt.date(2025, 3, 1), dt.date(2026, 12, 31))
    assert report_period(None, "2026-02-01", as_of) == (dt.date(2026, 1, 1), dt.date(2026, 2, 1))


def test_service_shares_with_repeated_guests_and_missing_amounts(spark):
    t = make_tables(
        spark,
        hotels=[(1, "H", None, None, None, 3, 10, None)],
        guests=[(1, "Ann", "Solo", None, None, None), (1, "Bea", "Solo", None, None, None), (2, "Cy", None, None, None, None)],
        reservations=[(i, 1, 1, guest, d(2025, 5, 1), d(2025, 5, 4), None) for i, guest in ((1, 1), (2, 2), (3, 2), (4, 9))],
        check_info=[(i, i, dt.datetime(2025, 5, 1, 15), None) for i in (1, 2, 3, 4)] + [(5, 99, dt.datetime(2025, 5, 1, 15), None)],
        services=[(1, "Spa", D("10.00")), (2, "Bar", None)],
        guest_services=[(i, stay, service, None, quantity) for i, stay, service, quantity in (
            (1, 1, 1, 1), (2, 2, 1, 3), (3, 3, 1, 1), (4, 3, 1, None), (5, 3, 2, 1), (6, 3, 7, 1), (7, 3, None, 1), (8, 4, 1, 1), (9, 5, 1, 1))],
    )
    shares = sorted((r.guest_service_id, r.guest_name, r.service_amount, r.total_guest_services, r.service_share_percent)
                    for r in views.guest_service_share(t).collect())
    # A guest who is stored twice has each line twice, and a total of both.
    assert shares == [
        (1, "Solo Ann", D("10.00"), D("20.00"), D("50.00")), (1, "Solo Bea", D("10.00"), D("20.00"), D("50.00")),
        (2, " Cy", D("30.00"), D("40.00"), D("75.00")), (3, " Cy", D("10.00"), D("40.00"), D("25.00")),
        (4, " Cy", None, D("40.00"), None), (5, " Cy", None, D("40.00"), None),
    ]

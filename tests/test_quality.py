"""Constraint checks on small tables with one bad row per rule."""

import datetime as dt
from decimal import Decimal as D

from tables import make_tables

from innkeep.operators import quality
from innkeep.plans import measured

D1 = dt.date(2025, 3, 1)
D2 = dt.date(2025, 3, 4)


def _db(spark):
    return make_tables(
        spark,
        room_statuses=[(1, "free"), (2, None)],
        payment_methods=[(1, "cash")],
        hotels=[
            (1, "North", None, None, None, 5, 20, None),
            (2, "South" * 30, None, None, None, 6, 0, None),
            (3, None, None, None, None, None, None, None),
        ],
        room_types=[(1, "single", 1), (2, "double", 0), (3, "suite", None)],
        hotel_room_prices=[(1, 1, D("100.00")), (1, 1, D("100.00")), (9, 1, D("0.00")), (2, None, None)],
        rooms=[(1, 1, 1, "101", 1, 1), (2, 1, 1, "101", 1, 7), (3, 5, 1, "12345678901", None, None)],
        guests=[(1, "Ann", "Lee", "1234 567890", None, None), (2, "Bob", "Ray", "1234 567890", None, None),
                (3, None, None, None, None, None), (4, None, None, None, None, None)],
        reservations=[(1, 1, 1, 1, D1, D2, None), (2, 1, 1, 99, D2, D1, None)],
        check_info=[(1, 1, None, None), (2, 1, None, None), (3, 42, None, None)],
        services=[(1, "spa", D("10.00")), (2, "bar", D("-1.00"))],
        guest_services=[(1, 1, 1, None, 0), (2, 7, 3, None, None)],
        payments=[(1, 1, None, D("5.00"), 1), (1, 1, None, D("5.00"), 1), (2, 5, None, D("-3.00"), 8)],
    )


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_null_violations(spark):
    got = _rows(quality.null_violations(_db(spark)))
    assert got == sorted([
        ("room_statuses", "not_null:status_name", "2"),
        ("hotels", "not_null:hotel_name", "3"),
        ("hotel_room_prices", "not_null:room_type_id", None),
        ("rooms", "not_null:status_id", "3"),
    ], key=_key)


def test_key_violations(spark):
    got = _rows(quality.key_violations(_db(spark)))
    assert got == sorted([
        ("hotel_room_prices", "unique:hotel_id,room_type_id", "1,1", 2),
        ("rooms", "unique:hotel_id,room_number", "1,101", 2),
        ("guests", "unique:passport_number", "1234 567890", 2),
        ("guests", "unique:passport_number", None, 2),
        ("check_info", "unique:reservation_id", "1", 2),
        ("payments", "unique:payment_id", "1", 2),
    ], key=_key)


def test_repeated_keys_are_counted_in_tasks_that_follow_the_number_of_rows(spark, monkeypatch):
    t = _db(spark)
    expected = _rows(quality.key_violations(t))
    dealt = []
    monkeypatch.setattr(measured, "TASK_ROWS", 1)
    monkeypatch.setattr(quality, "dealt_by_key", lambda *a: dealt.append(measured.dealt_by_key(*a)) or dealt[-1])
    assert _rows(quality.key_violations(t)) == expected
    assert max(rows.rdd.getNumPartitions() for rows in dealt) == 5


def test_orphan_violations(spark):
    got = _rows(quality.orphan_violations(_db(spark)))
    assert got == sorted([
        ("hotel_room_prices", "foreign_key:hotel_id", "9,1"),
        ("rooms", "foreign_key:hotel_id", "3"),
        ("rooms", "foreign_key:status_id", "2"),
        ("reservations", "foreign_key:guest_id", "2"),
        ("check_info", "foreign_key:reservation_id", "3"),
        ("guest_services", "foreign_key:check_in_id", "2"),
        ("guest_services", "foreign_key:service_id", "2"),
        ("payments", "foreign_key:reservation_id", "2"),
        ("payments", "foreign_key:payment_method_id", "2"),
    ], key=_key)


def test_check_violations(spark):
    got = _rows(quality.check_violations(_db(spark)))
    assert got == sorted([
        ("hotels", "check:stars", "2"),
        ("hotels", "check:total_rooms", "2"),
        ("room_types", "check:capacity", "2"),
        ("hotel_room_prices", "check:price", "9,1"),
        ("reservations", "check:check_out_plan", "2"),
        ("services", "check:service_price", "2"),
        ("guest_services", "check:quantity", "1"),
        ("payments", "check:amount", "2"),
    ], key=_key)


def test_length_violations_count_code_points(spark):
    # A letter plus a combining mark is two code points.
    t = make_tables(spark, room_types=[(1, "é" * 25, 1), (2, "x" * 50, 1), (3, " " * 51, 1)])
    got = _rows(quality.length_violations(t))
    assert got == [("room_types", "length:type_name", "3", 51)]
    got = _rows(quality.length_violations(_db(spark)))
    assert ("hotels", "length:hotel_name", "2", 150) in got
    assert ("rooms", "length:room_number", "3", 11) in got


def test_audit_writes_violations_and_clean_copies(spark, scratch):
    t = _db(spark)
    out = quality.data_quality_audit(t, scratch)
    expected = set()
    for part in (quality.null_violations, quality.key_violations, quality.orphan_violations,
                 quality.check_violations, quality.length_violations):
        expected |= {tuple(r)[:3] for r in part(t).collect()}
    assert {tuple(r) for r in out.collect()} == expected
    clean = {name: spark.read.parquet(f"{scratch}/clean/{name}") for name in ("hotels", "guests", "payments", "rooms")}
    assert [r.hotel_id for r in clean["hotels"].collect()] == [1]
    assert sorted(r.guest_id for r in clean["guests"].collect()) == []
    assert clean["payments"].count() == 0
    assert clean["rooms"].count() == 0


def test_clean_input_gives_no_violations(spark):
    t = make_tables(
        spark,
        room_statuses=[(1, "free")],
        hotels=[(1, "North", None, None, None, 3, 10, None)],
        room_types=[(1, "single", 1)],
        rooms=[(1, 1, 1, "101", 1, 1)],
    )
    assert quality.all_violations(t).count() == 0

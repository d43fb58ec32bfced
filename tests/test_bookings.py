"""Double-booking rules against a brute-force pair search, and room status updates."""

import datetime as dt
import random

from tables import make_tables

from innkeep.operators import bookings
from innkeep.plans.intervals import overlapping_pairs

BASE = dt.date(2025, 1, 1)


def _random_bookings(seed, n=300, rooms=4):
    rng = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        start = BASE + dt.timedelta(days=rng.randrange(0, 200))
        nights = rng.choice([1, 2, 3, 7, 30, 90, 0, -2])
        rows.append((i, 1, rng.randrange(1, rooms + 1), 1, start, start + dt.timedelta(days=nights), None))
    # Back-to-back, nested and identical bookings of one room.
    d = BASE + dt.timedelta(days=400)
    rows += [
        (n + 1, 1, 9, 1, d, d + dt.timedelta(days=3), None),
        (n + 2, 1, 9, 1, d + dt.timedelta(days=3), d + dt.timedelta(days=5), None),
        (n + 3, 1, 9, 1, d - dt.timedelta(days=10), d + dt.timedelta(days=10), None),
        (n + 4, 1, 9, 1, d, d + dt.timedelta(days=3), None),
    ]
    return rows


def _brute(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[2] == b[2] and a[0] != b[0] and a[4] < b[5] and b[4] < a[5]:
                out.add((a[2], a[0], b[0]))
    return out


def test_bucketed_overlap_equals_brute_force(spark):
    for seed, width in ((1, 7), (2, 1), (3, 30)):
        rows = _random_bookings(seed)
        t = make_tables(spark, reservations=rows)
        got = overlapping_pairs(t.reservations, t.reservations, bucket_days=width).collect()
        assert len(got) == len(set(map(tuple, got)))
        assert {tuple(r) for r in got} == _brute(rows)


def test_booking_conflicts_audit_and_changes(spark):
    rows = _random_bookings(4, n=80)
    t = make_tables(spark, reservations=rows)
    assert {tuple(r) for r in bookings.booking_conflicts(t.reservations).collect()} == _brute(rows)
    # An update that moves booking 1 onto booking 2's dates is checked against the table after the change.
    moved = (1, 1, rows[1][2], 1, rows[1][4], rows[1][5], None)
    changes = spark.createDataFrame([moved], t.reservations.schema)
    after = [moved] + rows[1:]
    expected = {p for p in _brute(after) if p[1] == 1}
    assert {tuple(r) for r in bookings.booking_conflicts(t.reservations, changes).collect()} == expected


def test_insert_conflicts_ignore_clashes_inside_the_batch(spark):
    d = BASE
    stored = [(1, 1, 1, 1, d, d + dt.timedelta(days=3), None)]
    batch = [
        (2, 1, 1, 1, d + dt.timedelta(days=2), d + dt.timedelta(days=4), None),
        (3, 1, 2, 1, d, d + dt.timedelta(days=2), None),
        (4, 1, 2, 1, d + dt.timedelta(days=1), d + dt.timedelta(days=2), None),
        (5, 1, 1, 1, d + dt.timedelta(days=3), d + dt.timedelta(days=5), None),
    ]
    s = make_tables(spark, reservations=stored).reservations
    b = make_tables(spark, reservations=batch).reservations
    assert [r.reservation_id for r in bookings.insert_conflicts(s, b).collect()] == [2]
    pairs = {tuple(r) for r in bookings.conflict_pairs(s, b).collect()}
    assert pairs == {(1, 2, 1), (2, 3, 4), (1, 2, 5)}


def test_admit_bookings_all_or_nothing(spark, scratch):
    d = BASE
    stored = make_tables(spark, reservations=[(1, 1, 1, 1, d, d + dt.timedelta(days=3), None)]).reservations
    stored.write.parquet(f"{scratch}/table")
    ok = make_tables(spark, reservations=[(2, 1, 1, 1, d + dt.timedelta(days=3), d + dt.timedelta(days=4), None)])
    verdict = bookings.admit_bookings(f"{scratch}/table", ok.reservations, f"{scratch}/rejected1").first()
    assert tuple(verdict) == (1, 0, True, 2)
    bad = make_tables(spark, reservations=[
        (3, 1, 2, 1, d, d + dt.timedelta(days=1), None),
        (4, 1, 1, 1, d + dt.timedelta(days=3), d + dt.timedelta(days=5), None),
    ])
    verdict = bookings.admit_bookings(f"{scratch}/table", bad.reservations, f"{scratch}/rejected2").first()
    assert tuple(verdict) == (2, 1, False, 2)
    assert spark.read.parquet(f"{scratch}/rejected2").count() == 2
    # The admitted table stays free of conflicts.
    table = spark.read.parquet(f"{scratch}/table")
    assert bookings.booking_conflicts(table).count() == 0


def test_mark_rooms_occupied_is_idempotent(spark):
    d = BASE
    t = make_tables(
        spark,
        rooms=[(1, 1, 1, "101", 1, 1), (2, 1, 1, "102", 1, None), (3, 1, 1, "103", 1, 3), (3, 1, 1, "103", 1, 3)],
        reservations=[(10, 1, 2, 1, d, d, None), (11, 1, 3, 1, d, d, None), (12, 1, 99, 1, d, d, None)],
        check_info=[(1, 10, None, None), (2, 11, None, None), (3, 11, None, None), (4, 12, None, None),
                    (5, 77, None, None)],
    )
    once = bookings.mark_rooms_occupied(t.rooms, t.reservations, t.check_info)
    twice = bookings.mark_rooms_occupied(once, t.reservations, t.check_info)
    expected = [(1, 1), (2, 2), (3, 2), (3, 2)]
    assert sorted((r.room_id, r.status_id) for r in once.collect()) == expected
    assert sorted((r.room_id, r.status_id) for r in twice.collect()) == expected

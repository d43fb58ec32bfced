"""Moving double bookings: hand-built cases and random ones against a check of all pairs."""

import datetime as dt
import os
import random

from innkeep.operators.rebooking import rebook_double_bookings
from innkeep.sources.schema import SCHEMAS

FROM = dt.date(2025, 1, 1)


def _run(spark, scratch, bookings, rooms):
    """The moves, and the written table, as ``{reservation_id: row}``."""
    rows = [(i, 1, room, 1, a, z, None) for i, room, a, z in bookings]
    target = os.path.join(scratch, "reservations")
    moves = rebook_double_bookings(
        spark.createDataFrame(rows, SCHEMAS["reservations"]),
        spark.createDataFrame([(r, h, k, None, None, 1) for r, h, k in rooms], SCHEMAS["rooms"]), FROM, target)
    assert moves.columns == ["reservation_id", "old_room_id", "new_room_id"]
    written = spark.read.parquet(target)
    assert written.columns == SCHEMAS["reservations"].fieldNames()
    assert written.count() == len(rows)
    return {r[0]: (r[1], r[2]) for r in moves.collect()}, {r.reservation_id: r for r in written.collect()}


def test_later_booking_moves_to_the_free_room_of_its_kind(spark, scratch):
    day = lambda n: dt.date(2025, 3, n)
    moves, table = _run(spark, scratch, [
        (1, 10, day(1), day(5)), (2, 10, day(4), day(6)),    # 2 must move
        (3, 11, day(5), day(9)),                             # and room 11 is taken
        (4, 10, day(6), day(8)),                             # arrives as 2 leaves: no clash
        (5, 99, day(1), day(3)), (6, 99, day(2), day(4)),    # an unknown room has no others
        (7, 10, dt.date(2024, 3, 1), dt.date(2024, 3, 9)), (8, 10, dt.date(2024, 3, 2), dt.date(2024, 3, 5)),  # past
    ], [(10, 1, 1), (11, 1, 1), (12, 1, 1), (13, 1, 2), (14, 2, 1)])
    assert moves == {2: (10, 12), 6: (99, None)}
    assert table[2].room_id == 12 and table[6].room_id == 99 and table[8].room_id == 10


def test_no_bookings(spark, scratch):
    moves, table = _run(spark, scratch, [], [(10, 1, 1)])
    assert moves == {} and table == {}


def test_crowded_hotel_is_packed_without_clashes(spark, scratch):
    rng = random.Random(5)
    rooms = [(r, 1, r % 2) for r in range(12)]
    bookings = []
    for i in range(150):
        start = dt.date(2024, 12, 20) + dt.timedelta(days=rng.randrange(60))
        # Some stays end on or before their first day.
        bookings.append((i, rng.randrange(12), start, start + dt.timedelta(days=rng.randrange(-1, 8))))
    clash = lambda a, b: a[2] < b[3] and b[2] < a[3]
    expected = {a[0] for a in bookings if a[2] >= FROM and any(
        b[0] < a[0] and b[1] == a[1] and clash(a, b) for b in bookings)}

    moves, table = _run(spark, scratch, bookings, rooms)
    assert set(moves) == expected
    assert None in {new for _, new in moves.values()} and len(moves) > 40
    placed = [(b[0], table[b[0]].room_id, *b[2:]) for b in bookings if b[0] not in moves or moves[b[0]][1] is not None]
    for i, old, start, end in bookings:
        if i not in moves:
            assert table[i].room_id == old
            continue
        new = moves[i][1]
        free = {r for r, _, kind in rooms if kind == old % 2 and not any(
            p[0] != i and p[1] == r and clash(p, (i, r, start, end)) for p in placed)}
        assert new in free if new is not None else not free

"""The overbooking limit against every outcome spelled out, on made-up bookings."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from innkeep.operators.overbooking import overbooking_limit, spare_rooms

CUTOFF, END = dt.datetime(2025, 7, 1), dt.date(2025, 8, 1)
BOOKING = "reservation_id bigint, hotel_id bigint, room_id bigint, guest_id bigint, check_in_plan date, check_out_plan date, reservation_date timestamp_ntz"


def test_spare_rooms_equal_all_outcomes():
    rng = random.Random(2)
    for _ in range(40):
        chances, counts = [rng.choice([0.0, 0.2, 0.7, 0.95, 1.0]) for _ in range(3)], [rng.randrange(5) for _ in range(3)]
        single = [c for c, n in zip(chances, counts) for _ in range(n)]
        away = [0.0] * (len(single) + 1)
        for outcome in itertools.product((0, 1), repeat=len(single)):
            away[len(single) - sum(outcome)] += float(np.prod([c if o else 1 - c for c, o in zip(single, outcome)]))
        n = max(k for k in range(len(away)) if sum(away[k:]) >= 0.9 - 1e-9)
        assert spare_rooms(np.array(chances), np.array(counts), 0.9) == (n, pytest.approx(min(sum(away[: n + 1]), 1.0)))


def test_limits_follow_from_past_bookings(spark):
    rng = random.Random(5)
    moment = lambda day, hours: dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)
    kept, gone, stays = [], [], []
    for i in range(600):
        arrival = dt.date(2025, 4, 1) + dt.timedelta(days=rng.randrange(130))
        booked = None if i % 40 == 0 else moment(arrival, -rng.choice([0, 5, 24, 48, 300, 900, 2000]))
        row = (i, 1 + i % 2, 1, 1, arrival, arrival + dt.timedelta(days=rng.randrange(0, 5)), booked)
        if rng.random() < 0.25:
            gone.append((*row, None if i % 30 == 0 else moment(arrival, -rng.choice([-10, 0, 24, 30, 200]))))
        else:
            kept.append(row)
            if rng.random() < 0.8:
                stays += [(i, i, moment(arrival, 14), None)] * rng.choice([1, 1, 2])
    every = [(*r, None, True) for r in kept] + [(*r, False) for r in gone]
    came = {s[1] for s in stays if s[2] < CUTOFF}
    stood = lambda r, at: r[6] is not None and r[6] < at and (r[8] or (r[7] is not None and r[7] >= at))

    def chance(hotel, ahead):
        past = [r[0] in came for r in every if r[1] == hotel and r[4] < CUTOFF.date() and stood(r, moment(r[4], -24 * ahead))]
        return sum(past) / len(past) if past else 1.0

    expected = {}
    for hotel, day in itertools.product((1, 2), range(31)):
        night = CUTOFF.date() + dt.timedelta(days=day)
        due = [chance(hotel, (r[4] - CUTOFF.date()).days) for r in every if r[1] == hotel and CUTOFF.date() <= r[4] <= night < r[5] and stood(r, CUTOFF)]
        if due:
            expected[hotel, night] = (len(due), pytest.approx(sum(due)), *spare_rooms(np.array(due), np.ones(len(due)), 0.9))
    tables = (spark.createDataFrame(kept, BOOKING), spark.createDataFrame(gone, BOOKING + ", cancelled_at timestamp_ntz"),
              spark.createDataFrame(stays, "check_in_id bigint, reservation_id bigint, check_in_fact timestamp_ntz, check_out_fact timestamp_ntz"))
    got = {(r.hotel_id, r.night): (r.booked, r.expected_arrivals, r.oversell, pytest.approx(r.next_risk)) for r in overbooking_limit(*tables, CUTOFF, END).collect()}
    assert got == expected

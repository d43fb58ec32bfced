"""Demand shifts, expected stays and service sequences against brute force on small made-up rows."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest

from innkeep import jobs
from innkeep.operators.demand_shifts import level_periods, occupancy_breaks
from innkeep.operators.lifetime import fit_visit_rates, guest_lifetime_value
from innkeep.operators.sequences import service_sequences

BOOKING = "reservation_id bigint, hotel_id bigint, guest_id bigint, check_in_plan date, check_out_plan date"
STAY = "check_in_id bigint, reservation_id bigint, check_in_fact timestamp_ntz"


def test_periods_equal_the_best_of_all_splits():
    rng = random.Random(3)
    series = [[rng.choice([0, 1, 9, 10]) for _ in range(9)] for _ in range(30)] + [[4] * 6, [0, 0, 5, 0, 0], [7], [1, 2]]
    for demand in series:
        n = len(demand)
        price = math.log(n) * sum((a - b) ** 2 for a, b in zip(demand, demand[1:])) / max(n - 1, 1)
        costs = {}
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                starts = (0, *cuts)
                parts = [demand[a:b] for a, b in zip(starts, (*cuts, n))]
                costs[starts] = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + price * len(parts)
        least = min(costs.values())
        assert tuple(level_periods(np.array(demand))) == min((s for s, c in costs.items() if c < least + 1e-9), key=lambda s: (len(s), s)), demand


def test_nights_count_in_their_weeks(spark):
    monday = dt.date(2025, 1, 6)
    day = lambda n: monday + dt.timedelta(days=n)
    rows = [(1, 1, 1, day(-3), day(2)), (2, 1, 1, day(5), day(16)), (3, 1, 1, day(27), day(40)), (4, 1, 1, day(3), day(3)),
            (5, 2, 1, day(-9), day(0)), (6, 3, 1, day(0), day(28)), (7, 4, 1, day(14), day(28)), (8, 4, 1, day(14), day(28)), (9, 1, 1, day(9), day(2))]
    got = occupancy_breaks(spark.createDataFrame(rows, BOOKING), monday, day(21)).collect()
    by_hotel = {h: [(r.from_week, r.weeks, r.mean_nights) for r in sorted(got) if r.hotel_id == h] for h in (1, 2, 3, 4)}
    assert sum(weeks * mean for _, weeks, mean in by_hotel[1]) == pytest.approx(2 + 2 + 7 + 2 + 1)
    assert by_hotel[2] == [] and by_hotel[3] == [(monday, 4, 7.0)]
    assert sum(w for _, w, _ in by_hotel[4]) == 4
    assert occupancy_breaks(spark.createDataFrame([], BOOKING), monday, day(21)).collect() == []


def test_visit_rates_are_recovered():
    rng = np.random.default_rng(1)
    stays = rng.poisson(rng.gamma(0.8, 1 / 0.5, 200_000) * 2.0)
    values, counts = np.unique(stays[stays > 0], return_counts=True)
    shape, kept = fit_visit_rates(dict(zip(values.tolist(), counts.tolist())))
    assert shape == pytest.approx(0.8, rel=0.1) and kept == pytest.approx(0.5 / 2.5, rel=0.1)


def test_stays_count_once_and_only_the_past_is_learned_from(spark):
    at = lambda y, m: dt.datetime(y, m, 1)
    plan = (dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    bookings = [(1, 1, 1, *plan), (2, 1, 1, *plan), (3, 1, 1, *plan), (4, 1, 2, *plan), (5, 1, 3, *plan), (6, 1, 4, *plan)]
    stays = [(1, 1, at(2024, 1)), (2, 1, at(2025, 3)), (3, 2, at(2024, 6)), (4, 3, at(2025, 2)), (5, 4, at(2024, 3)), (6, 5, at(2025, 5)), (7, 99, at(2024, 1)), (8, None, at(2024, 1))]
    run = lambda stays: {r.guest_id: r for r in guest_lifetime_value(
        spark.createDataFrame(bookings, BOOKING), spark.createDataFrame(stays, STAY), at(2025, 1), at(2026, 1)).collect()}
    got = run(stays)
    assert {g: (r.past_stays, r.next_year_stays) for g, r in got.items()} == {1: (2, 1), 2: (1, 0)}
    assert got[1].expected_stays > got[2].expected_stays > 0
    later = run(stays + [(9, 6, at(2025, 2)), (10, 4, at(2025, 8))])
    assert {g: r.expected_stays for g, r in later.items()} == {g: r.expected_stays for g, r in got.items()}
    assert run([]) == {}


def test_expected_stays_tell_guests_apart(spark, data_dir):
    rows = jobs.guest_lifetime_value(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    seen, told = rows["next_year_stays"].to_numpy(float), rows["expected_stays"].to_numpy()
    deviance = lambda expected: np.mean(2 * (np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / expected), 0) - seen + expected))
    assert told.sum() == pytest.approx(seen.sum(), rel=0.2)
    assert deviance(told) <= 0.75 * deviance(np.full(len(seen), seen.mean()))


def test_sequences_equal_all_orders_compared(spark):
    rng = random.Random(4)
    when = lambda n: None if n == 7 else dt.datetime(2025, 1, 1 + n)
    lines = [(rng.randrange(12), rng.choice([1, 2, 3, 4, 99, None]), when(rng.randrange(8))) for _ in range(90)]
    lines += lines[:10]
    orders = {}
    for stay, service, day in lines:
        if service in (1, 2, 3, 4) and day is not None:
            orders.setdefault(stay, []).append((service, day))
    shown = {}
    for stay, own in orders.items():
        for size in (1, 2, 3):
            for some in itertools.permutations(own, size):
                names = tuple(s for s, _ in some)
                if len(set(names)) == size and all(a[1] < b[1] for a, b in zip(some, some[1:])):
                    shown.setdefault(names, set()).add(stay)
    expected = {(*names, None)[:3]: (len(stays), round(100 * len(stays) / len(shown[names[:-1]]) + 1e-9, 2))
                for names, stays in shown.items() if len(names) > 1 and len(stays) >= len(orders) / 4}
    got = service_sequences(spark.createDataFrame(lines, "check_in_id bigint, service_id bigint, service_date timestamp_ntz"),
                            spark.createDataFrame([(1,), (2,), (3,), (4,)], "service_id bigint"), one_in=4)
    assert {tuple(r[:3]): (r.stays, float(r.follow_pct)) for r in got.collect()} == expected

"""Sketch results stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from innkeep.operators import approx
from innkeep.sources.tables import load_tables


def _t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_guests_within_five_percent(spark, data_dir):
    t = _t(spark, data_dir)
    exact = {
        (r.hotel_id, r.m): r.n
        for r in t.reservations.groupBy("hotel_id", F.trunc("check_in_plan", "month").alias("m"))
        .agg(F.count_distinct("guest_id").alias("n")).collect()
    }
    got = {(r.hotel_id, r.arrival_month): r.guests_estimate
           for r in approx.approx_distinct_guests_by_hotel_month(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, picked, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < picked) + 1
    hi = sum(1 for v in values if v <= picked)
    target = q * n
    # Ranks are whole numbers, so a small group is allowed one rank of slack.
    slack = max(0.01 * n, 1)
    return lo - slack <= target <= hi + slack


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    t = _t(spark, data_dir)
    nights = {}
    for r in t.reservations.select("hotel_id", F.datediff("check_out_plan", "check_in_plan").alias("n")).collect():
        nights.setdefault(r.hotel_id, []).append(r.n)
    for r in approx.approx_stay_length_quantiles(t).collect():
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(nights[r.hotel_id], v, q)
    amounts = {}
    for r in t.payments.where("amount IS NOT NULL AND payment_method_id IS NOT NULL").collect():
        amounts.setdefault(r.payment_method_id, []).append(r.amount)
    for r in approx.approx_payment_quantiles(t).collect():
        assert r.payments == len(amounts[r.payment_method_id])
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(amounts[r.payment_method_id], v, q)


def test_heavy_hitters(spark, data_dir):
    t = _t(spark, data_dir)
    lines = t.guest_services.where("service_id IS NOT NULL")
    n = lines.count()
    exact = {r.service_id: r["count"] for r in lines.groupBy("service_id").count().collect()}
    got = {r.service_id: r.lines_estimate for r in approx.approx_service_heavy_hitters(t).collect()}
    assert {k for k, c in exact.items() if c >= 0.05 * n} <= set(got)
    assert not {k for k, c in exact.items() if c < 0.04 * n} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got)

"""How many stays a known guest will make, from how often the guest has come."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import as_datetime, ts
from innkeep.plans.storage import cut_lineage


def fit_visit_rates(guests_by_stays: dict[int, float]) -> tuple[float, float]:
    """``(shape, kept)`` of guests whose visits are random, at rates that differ between guests by a gamma distribution.

    Stay counts then follow a negative binomial distribution, seen without its zeros, since a guest who never came is
    unknown. For each shape, the likeliest ``kept`` (rate / (rate + time) of the gamma distribution) is the one that gives
    the mean seen; the shape is found by golden-section search of its logarithm.
    """
    total = sum(guests_by_stays.values())
    mean = sum(x * n for x, n in guests_by_stays.items()) / total

    def kept_for(shape: float) -> float:
        low, high = 1e-12, 1 - 1e-12
        for _ in range(60):
            kept = (low + high) / 2
            seen = shape * (1 - kept) / kept / -math.expm1(shape * math.log(kept))
            low, high = (kept, high) if seen > mean else (low, kept)
        return (low + high) / 2

    def likelihood(log_shape: float) -> float:
        shape = math.exp(log_shape)
        kept = kept_for(shape)
        none = shape * math.log(kept)
        each = sum(n * (math.lgamma(shape + x) - math.lgamma(shape) - math.lgamma(x + 1) + x * math.log1p(-kept)) for x, n in guests_by_stays.items())
        return each + total * (none - math.log(-math.expm1(none)))

    low, high, part = math.log(1e-3), math.log(1e3), (math.sqrt(5) - 1) / 2
    while high - low > 1e-6:
        a, b = high - part * (high - low), low + part * (high - low)
        low, high = (low, b) if likelihood(a) > likelihood(b) else (a, high)
    shape = math.exp((low + high) / 2)
    return shape, kept_for(shape)


def guest_lifetime_value(reservations: DataFrame, check_info: DataFrame, cutoff, end) -> DataFrame:
    """Expected stays from ``cutoff`` to ``end`` of every guest who stayed before ``cutoff``, beside those made.

    A booking is one stay, at its earliest check-in. The guests' rates are learned from the number of guests per number of
    stays before the cutoff: a table that stays short, as n different numbers need at least n * n / 2 stays. A guest's
    expectation lies between the own rate and that of all guests, the nearer to the own, the more stays it rests on.
    """
    cutoff, end = as_datetime(cutoff), as_datetime(end)
    first = check_info.groupBy("reservation_id").agg(F.min("check_in_fact").alias("at"))
    stays = reservations.select("reservation_id", "guest_id").join(first, "reservation_id")
    past = F.col("at") < ts(cutoff)
    guests = cut_lineage(stays.groupBy("guest_id").agg(
        F.count(F.when(past, 1)).alias("past_stays"), F.count(F.when(~past & (F.col("at") < ts(end)), 1)).alias("next_year_stays"),
        F.min("at").alias("first_stay")).where("past_stays > 0"))
    began = guests.agg(F.min("first_stay")).first()[0] or cutoff
    # One guest with two stays is added, so that the rate stays above 0 where nobody has come back yet.
    counts = {2: 1.0}
    for row in guests.groupBy("past_stays").count().collect():
        counts[row["past_stays"]] = counts.get(row["past_stays"], 0.0) + row["count"]
    shape, kept = fit_visit_rates(counts)
    seen = max((cutoff - began).total_seconds() / 86400, 1.0)
    per_stay = (1 - kept) * (end - cutoff).total_seconds() / 86400 / seen
    return guests.select("guest_id", "past_stays", "next_year_stays", ((F.col("past_stays") + shape) * per_stay).alias("expected_stays"))

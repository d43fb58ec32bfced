"""Cancellation risk: which bookings are scored, what the model may know, and how good it is."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from innkeep.operators.risk import cancellation_risk
from innkeep.sources.schema import SCHEMAS
from innkeep.sources.tables import read_table

CUTOFF = dt.datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return [read_table(spark, folder, name) for name in ("reservations", "cancelled_reservations")]


def test_bookings_on_the_books(spark):
    d, at = dt.date, dt.datetime
    made = at(2025, 6, 1)
    kept = [
        (1, 1, 1, 1, d(2025, 7, 1), d(2025, 7, 3), made),
        (2, 1, 1, 1, d(2025, 6, 30), d(2025, 7, 3), made),   # arrived
        (3, 1, 1, 1, d(2025, 8, 1), d(2025, 8, 3), CUTOFF),  # not yet booked
        (4, 1, 1, 1, d(2025, 8, 1), d(2025, 8, 3), None),
    ]
    gone = [
        (5, 1, 1, 1, d(2025, 8, 1), d(2025, 8, 1), made, CUTOFF, None, None),
        (6, 1, 1, 1, d(2025, 8, 1), d(2025, 8, 3), made, at(2025, 6, 30), None, None),  # cancelled already
        (7, 1, 1, 1, d(2025, 8, 1), d(2025, 8, 3), made, None, None, None),
    ]
    rows = cancellation_risk(spark.createDataFrame(kept, SCHEMAS["reservations"]),
                             spark.createDataFrame(gone, SCHEMAS["cancelled_reservations"]), CUTOFF).collect()
    assert {(r.reservation_id, r.cancelled) for r in rows} == {(1, False), (5, True)}
    assert {0 < r.risk < 1 for r in rows} == {True}  # the past shows no cancellation


def test_better_than_the_true_share(tables):
    scored = cancellation_risk(*tables, CUTOFF).toPandas()
    share = scored.cancelled.mean()
    loss = -sum(math.log(r if c else 1 - r) for c, r in zip(scored.cancelled, scored.risk)) / len(scored)
    assert len(scored) > 1000
    assert loss < 0.8 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_what_happened_after_the_cutoff_does_not_matter(tables):
    reservations, cancelled = tables
    known = reservations.where(F.col("reservation_date") < F.lit(CUTOFF))
    open_then = F.col("cancelled_at") >= F.lit(CUTOFF)
    # As if nobody had cancelled since.
    kept = known.unionByName(cancelled.where(open_then & (F.col("reservation_date") < F.lit(CUTOFF))).select(known.columns))
    full = {r.reservation_id: r.risk for r in cancellation_risk(reservations, cancelled, CUTOFF).collect()}
    blind = {r.reservation_id: r.risk for r in cancellation_risk(kept, cancelled.where(~open_then), CUTOFF).collect()}
    assert full.keys() == blind.keys()
    assert all(abs(full[i] - blind[i]) < 1e-6 for i in full)

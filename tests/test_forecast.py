"""Pickup forecast on hand-built bookings, and the no-show model on held-out history."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from tables import make_tables

from innkeep.operators import forecast
from innkeep.sources.schema import SCHEMAS
from innkeep.sources.tables import load_tables, read_table

AS_OF = dt.datetime(2026, 1, 31, 12, 0)


def test_pickup_forecast(spark):
    d, at = dt.date, dt.datetime
    t = make_tables(
        spark,
        hotels=[(1, "North", None, None, None, 3, 10, None), (2, "South", None, None, None, 3, 10, None)],
        reservations=[
            # On the books for February 2026: 3 nights, plus 2 nights of a stay crossing into March.
            (1, 1, 1, 1, d(2026, 2, 10), d(2026, 2, 13), at(2026, 1, 5)),
            (2, 1, 1, 1, d(2026, 2, 27), d(2026, 3, 3), at(2026, 1, 20)),
            # Entered after the as-of time, or at an unknown one: not on the books.
            (3, 1, 1, 1, d(2026, 2, 20), d(2026, 2, 22), at(2026, 2, 1)),
            (4, 1, 1, 1, d(2026, 2, 20), d(2026, 2, 22), None),
            # August 2025: 4 nights known by 31 July, 20 more by 31 August (too late to be on the books for it).
            (5, 1, 1, 1, d(2025, 8, 1), d(2025, 8, 5), at(2025, 7, 2)),
            (6, 1, 2, 1, d(2025, 8, 5), d(2025, 8, 25), at(2025, 8, 3)),
        ],
        check_info=[
            (1, 5, at(2025, 8, 1, 14), at(2025, 8, 5, 12)),
            (2, 6, at(2025, 8, 5, 14), at(2025, 8, 25, 12)),
        ],
    )
    cancelled = spark.createDataFrame([
        (7, 1, 3, 1, d(2026, 2, 1), d(2026, 2, 8), at(2026, 1, 2), at(2026, 1, 30), None, None),  # gone by now
        (8, 1, 3, 1, d(2025, 8, 1), d(2025, 8, 13), at(2025, 7, 2), at(2025, 8, 1), None, None),  # gone in the end
    ], SCHEMAS["cancelled_reservations"])
    rows = {(r.hotel_id, r.month): r for r in forecast.occupancy_forecast(t, cancelled, AS_OF, horizon_months=2).collect()}
    assert set(rows) == {(h, m) for h in (1, 2) for m in (d(2026, 2, 1), d(2026, 3, 1))}
    feb, mar = rows[(1, d(2026, 2, 1))], rows[(1, d(2026, 3, 1))]
    # One month ahead 4 + 12 nights were booked for August and 24 sold; two months ahead none were booked.
    assert (feb.on_books_nights, feb.forecast_nights) == (5, 5 + round((24 - 16) / 12))
    assert (mar.on_books_nights, mar.forecast_nights) == (2, 2 + 24 // 12)
    assert rows[(2, d(2026, 2, 1))].forecast_nights == 0


def test_forecasts_beat_last_years_nights(spark, data_dir):
    """Twelve months, each forecast one to three months ahead from what was known then."""
    folder = os.path.join(data_dir, "sf0.1")
    t, cancelled = load_tables(spark, folder), read_table(spark, folder, "cancelled_reservations")
    tested = forecast.occupancy_forecast_backtest(t, cancelled, dt.date(2025, 1, 1)).cache()
    errors = tested.groupBy("horizon").agg(
        F.sum(F.abs("error")).alias("forecast"), F.sum(F.abs(F.col("last_year_nights") - F.col("nights_sold"))).alias("last_year"))
    assert all(r.forecast < r.last_year for r in errors.collect())
    # The forecast made at the start of July is the tested one.
    made = forecast.occupancy_forecast(t, cancelled, dt.datetime(2025, 7, 1), horizon_months=2)
    horizon = F.month("month") - 6
    pairs = made.withColumn("horizon", horizon).join(tested, ["hotel_id", "month", "horizon"]).select(
        made.forecast_nights, tested.forecast_nights.alias("tested")).collect()
    assert len(pairs) == 2 * t.hotels.count()
    assert all(abs(r.forecast_nights - max(r.tested, 0)) <= 0.5 for r in pairs)


def test_no_show_history_ends_when_the_booking_was_made(spark):
    d, at = dt.date, dt.datetime
    t = make_tables(
        spark,
        guests=[(1, "A", "B", None, None, None)],
        reservations=[
            (1, 1, 1, 1, d(2025, 1, 10), d(2025, 1, 12), at(2024, 12, 1)),  # missed
            (2, 1, 1, 1, d(2025, 2, 10), d(2025, 2, 12), at(2025, 1, 20)),  # made before January had ended; came
            (3, 1, 1, 1, d(2025, 6, 10), d(2025, 6, 12), at(2025, 3, 1)),  # made after both
            (4, 2, 1, 9, d(2026, 3, 1), d(2026, 3, 2), None),  # unknown guest, no entry date, not due
        ],
        check_info=[(1, 2, at(2025, 2, 10, 14), None)],
    )
    rows = {r.reservation_id: r for r in forecast.no_show_features(t, AS_OF).collect()}
    usual = 2 / 3
    history = {k: (round(math.expm1(r.guest_history)), round(r.guest_no_show_rate, 6)) for k, r in rows.items()}
    assert history == {1: (0, round(usual, 6)), 2: (0, round(usual, 6)), 3: (2, round((1 + 2 * usual) / 4, 6)), 4: (0, round(usual, 6))}
    assert [rows[k].label for k in (1, 2, 3, 4)] == [1.0, 0.0, 1.0, None]
    assert [rows[k].known_guest for k in (1, 4)] == [1.0, 0.0]


def test_no_show_model_is_calibrated_on_held_out_months(spark, data_dir):
    """Trained on earlier arrivals, scored on later ones: the scores match the held-out
    no-show rate and lose no more than the base-rate guess in log loss."""
    from pyspark.ml.functions import vector_to_array

    t = load_tables(spark, os.path.join(data_dir, "sf0.1"))
    feats = forecast.no_show_features(t, dt.datetime(2025, 7, 1)).where("due")
    split = F.col("check_in_plan") < F.lit(dt.date(2025, 3, 1))
    train, held = feats.where(split), feats.where(~split)
    base = train.agg(F.avg("label")).first()[0]
    scored = forecast.fit_no_show_model(train).transform(held).select(
        vector_to_array("probability")[1].alias("p"), "label")

    def log_loss(p):
        return -F.avg(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))

    r = scored.agg(F.avg("p").alias("mean_p"), F.avg("label").alias("rate"),
                   log_loss(F.col("p")).alias("model"), log_loss(F.lit(base)).alias("base"),
                   F.min("p").alias("lo"), F.max("p").alias("hi")).first()
    assert 0 < r.lo <= r.hi < 1
    assert abs(r.mean_p - r.rate) < 0.01
    assert r.model <= r.base * 1.01


def test_propensity_scores_every_booking_not_yet_due(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    scored = forecast.no_show_propensity(t, AS_OF)
    future = t.reservations.where(F.col("check_in_plan") >= F.lit(AS_OF.date()))
    assert sorted(r.reservation_id for r in scored.collect()) == sorted(r.reservation_id for r in future.collect())

"""Forward-looking models: no-show propensity and an occupancy pickup forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.exprs import as_datetime, exact_ratio, money, ts
from innkeep.operators.cancellations import all_bookings, on_books
from innkeep.operators.facts import nights_by_month
from innkeep.sources.tables import Tables


def _month_add(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def _nights_sold(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """``(hotel_id, month, sold)``: nights of finished stays in each month within ``[lo, hi)``, per booked hotel."""
    stays = t.check_info.where(F.col("check_out_fact").isNotNull()).join(
        t.reservations.select("reservation_id", "hotel_id"), "reservation_id").select(
        "hotel_id", F.greatest(F.to_date("check_in_fact"), F.lit(lo)).alias("a"),
        F.least(F.to_date("check_out_fact"), F.lit(hi)).alias("b"))
    return nights_by_month(stays, "a", "b").groupBy("hotel_id", "month").agg(F.sum("nights").alias("sold"))


def occupancy_forecast(t: Tables, cancelled: DataFrame, as_of, horizon_months: int = 6) -> DataFrame:
    """Forecast room nights per hotel for the months after that of ``as_of`` by mean pickup.

    forecast = nights on the books now + the mean, over the last 12 full
    months, of the nights sold in the end minus those on the books when the
    month was as far away as the forecast month is now; not below 0.
    :func:`occupancy_forecast_backtest` measures this method on past months.
    """
    as_of = as_datetime(as_of)
    this_month = as_of.date().replace(day=1)
    start, end = _month_add(this_month, -12), _month_add(this_month, horizon_months + 1)
    steps = range(1, horizon_months + 1)
    plans = all_bookings(t.reservations, cancelled).where(
        (F.col("check_out_plan") > F.lit(start)) & (F.col("check_in_plan") < F.lit(end)))
    back = F.lit(12 * this_month.year + this_month.month) - 12 * F.year("month") - F.month("month")

    def booked(horizon: int):
        then = ts(as_of) - F.make_ym_interval(F.lit(0), back + horizon)
        known = (F.col("reservation_date") <= then) & (F.col("kept") | (F.col("cancelled_at") > then))
        return F.sum(F.when((back > 0) & known, F.col("nights")))

    books = nights_by_month(plans, "check_in_plan", "check_out_plan").groupBy("hotel_id", "month").agg(
        F.sum(F.when((back < 0) & on_books(as_of), F.col("nights"))).alias("on_books_nights"),
        *[booked(h).alias(f"booked_{h}") for h in steps])
    span = F.sequence(F.lit(start), F.lit(_month_add(end, -1)), F.expr("INTERVAL 1 MONTH"))
    rows = (
        t.hotels.select("hotel_id", F.explode(span).alias("month"))
        .join(_nights_sold(t, start, this_month), ["hotel_id", "month"], "left")
        .join(books, ["hotel_id", "month"], "left").fillna(0)
    )
    every = Window.partitionBy("hotel_id")
    last_year = F.lag("sold", 12).over(every.orderBy("month"))
    pickup = [F.sum(F.when(back > 0, F.col("sold") - F.col(f"booked_{h}"))).over(every) for h in steps]
    rows = rows.withColumn("pickups", F.array(*pickup)).withColumn("last_year_nights", last_year).where(back < 0)
    forecast = exact_ratio(12 * F.col("on_books_nights") + F.get("pickups", -back - 1), F.lit(12), places=0,
                           num_scale=0, den_scale=0)
    return rows.select("hotel_id", "month", "on_books_nights", "last_year_nights",
                       F.greatest(forecast.cast("long"), F.lit(0)).alias("forecast_nights"))


def occupancy_forecast_backtest(t: Tables, cancelled: DataFrame, first: dt.date, months: int = 12,
                                horizons: int = 3) -> DataFrame:
    """The pickup forecast for past months, made 1 to ``horizons`` months ahead, beside what was sold.

    A month's forecast is what was on the books at its cutoff, plus the mean
    pickup (nights sold minus nights booked at the same distance) of the 12
    months before the cutoff. The cutoff is the start of the month for horizon
    1, and a month earlier for each further one. ``last_year_nights`` is the
    guess to beat.
    """
    start, end = _month_add(first, -12 - horizons), _month_add(first, months)
    sold = _nights_sold(t, start, end)
    plans = all_bookings(t.reservations, cancelled).where(
        (F.col("check_out_plan") > F.lit(start)) & (F.col("check_in_plan") < F.lit(end)))

    def booked(horizon: int):
        cutoff = F.add_months("month", 1 - horizon).cast("timestamp_ntz")
        known = (F.col("reservation_date") < cutoff) & (F.col("kept") | (F.col("cancelled_at") >= cutoff))
        return F.sum(F.when(known, F.col("nights"))).alias(f"booked_{horizon}")

    steps = range(1, horizons + 1)
    books = nights_by_month(plans, "check_in_plan", "check_out_plan").groupBy("hotel_id", "month").agg(*map(booked, steps))
    span = F.sequence(F.lit(start), F.lit(_month_add(end, -1)), F.expr("INTERVAL 1 MONTH"))
    grid = t.hotels.select("hotel_id", F.explode(span).alias("month"))
    rows = grid.join(sold, ["hotel_id", "month"], "left").join(books, ["hotel_id", "month"], "left").fillna(0)

    by_month = Window.partitionBy("hotel_id").orderBy("month")
    pickup = lambda h: F.sum(F.col("sold") - F.col(f"booked_{h}")).over(by_month.rowsBetween(-h - 11, -h))
    ahead = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"booked_{h}").alias("booked_nights"), F.col(f"pickup_{h}").alias("pickup"))
        for h in steps]))
    rows = rows.withColumns({f"pickup_{h}": pickup(h) for h in steps}).withColumn(
        "last_year_nights", F.lag("sold", 12).over(by_month)).where(F.col("month") >= F.lit(first))
    rows = rows.select("hotel_id", "month", "sold", "last_year_nights", ahead.alias("f")).select("*", "f.*")
    forecast = exact_ratio(12 * F.col("booked_nights") + F.col("pickup"), F.lit(12), num_scale=0, den_scale=0)
    return rows.withColumn("forecast_nights", money(forecast)).select(
        "hotel_id", "month", "horizon", "booked_nights", "forecast_nights", F.col("sold").alias("nights_sold"),
        "last_year_nights", money(F.col("forecast_nights") - F.col("sold")).alias("error"))


OCCUPANCY_FORECAST_BACKTEST_SQL = """
WITH st AS (SELECT r.hotel_id, unnest(range(c.check_in_fact::DATE, c.check_out_fact::DATE, INTERVAL 1 DAY))::DATE AS night
  FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id WHERE c.check_out_fact IS NOT NULL),
sold AS (SELECT hotel_id, date_trunc('month', night)::DATE AS month, count(*) AS n FROM st GROUP BY 1, 2),
bk AS (SELECT hotel_id, check_in_plan AS a, check_out_plan AS z, reservation_date AS made, TIMESTAMP '9999-01-01' AS gone FROM reservations
  UNION ALL SELECT hotel_id, check_in_plan, check_out_plan, reservation_date, cancelled_at FROM cancelled_reservations),
bn AS (SELECT hotel_id, made, gone, date_trunc('month', unnest(range(a, z, INTERVAL 1 DAY)))::DATE AS month FROM bk),
h AS (SELECT unnest([1, 2, 3]) AS horizon),
booked AS (SELECT hotel_id, month, horizon, count(*) AS n FROM bn, h
  WHERE made < month - to_months(horizon - 1) AND gone >= month - to_months(horizon - 1) GROUP BY 1, 2, 3),
m AS (SELECT unnest(range(DATE '2023-10-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month),
g AS (SELECT o.hotel_id, m.month, h.horizon, coalesce(b.n, 0) AS booked, coalesce(s.n, 0) AS sold
  FROM hotels o CROSS JOIN m CROSS JOIN h LEFT JOIN booked b ON b.hotel_id = o.hotel_id AND b.month = m.month AND b.horizon = h.horizon
  LEFT JOIN sold s ON s.hotel_id = o.hotel_id AND s.month = m.month),
f AS (SELECT x.hotel_id, x.month, x.horizon, x.booked, x.sold,
    round(((12 * x.booked + sum(y.sold - y.booked))::DECIMAL(18, 0) * 100 / 12)::DECIMAL(28, 6), 0)::DECIMAL(38, 0) AS cents
  FROM g x JOIN g y ON y.hotel_id = x.hotel_id AND y.horizon = x.horizon
    AND y.month < x.month - to_months(x.horizon - 1) AND y.month >= x.month - to_months(x.horizon + 11)
  WHERE x.month >= DATE '2025-01-01' GROUP BY 1, 2, 3, 4, 5)
SELECT f.hotel_id, f.month, f.horizon::INTEGER AS horizon, f.booked::BIGINT AS booked_nights, (cents / 100)::DECIMAL(38,2) AS forecast_nights,
  f.sold::BIGINT AS nights_sold, coalesce(l.n, 0)::BIGINT AS last_year_nights, (cents / 100 - f.sold)::DECIMAL(38,2) AS error
FROM f LEFT JOIN sold l ON l.hotel_id = f.hotel_id AND l.month = f.month - INTERVAL 1 YEAR
"""


def _history(bookings: DataFrame, key: str) -> DataFrame:
    """``(key, seen, n, missed)``: due bookings and no-shows of ``key`` in the months before ``seen``.

    Counted per month first, so the running sums of a busy key are as long as the calendar.
    """
    due = bookings.where("due").select(
        key, F.trunc("check_in_plan", "month").alias("seen"), F.lit(1).alias("n"), F.col("label").alias("missed"))
    asked = bookings.select(key, "seen", F.lit(0).alias("n"), F.lit(0.0).alias("missed"))
    months = due.union(asked).groupBy(key, "seen").agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    before = Window.partitionBy(key).orderBy("seen").rowsBetween(Window.unboundedPreceding, -1)
    return months.select(key, "seen", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "missed")])


def no_show_features(t: Tables, as_of) -> DataFrame:
    """Per booking: label (for bookings already due), split and numeric features.

    The histories of guest and hotel end before the month in which the booking
    was made (the month of planned arrival if that is unknown), so no feature
    knows more than the desk did then.
    """
    as_of = as_datetime(as_of)
    today = F.lit(as_of.date())
    showed = t.check_info.where(F.col("reservation_id").isNotNull()).select("reservation_id").distinct() \
        .withColumn("_showed", F.lit(1))
    b = t.reservations.join(showed, "reservation_id", "left").withColumn(
        "due", F.col("check_in_plan") < today
    ).withColumn("label", F.when(F.col("due"), F.when(F.col("_showed").isNull(), 1.0).otherwise(0.0))).withColumn(
        "seen", F.trunc(F.least(F.to_date("reservation_date"), F.col("check_in_plan")), "month"))
    guests = _history(b, "guest_id").join(
        t.guests.select("guest_id", F.lit(1.0).alias("known_guest")).distinct(), "guest_id", "left"
    ).select("guest_id", "seen", F.col("n").alias("g_n"), F.col("missed").alias("g_missed"), "known_guest")
    hotels = _history(b, "hotel_id").select("hotel_id", "seen", F.col("n").alias("h_n"), F.col("missed").alias("h_missed"))
    usual = F.lit(b.where("due").agg(F.avg("label")).first()[0] or 0.0)
    lead = F.datediff("check_in_plan", F.to_date("reservation_date"))
    return b.join(guests, ["guest_id", "seen"]).join(hotels, ["hotel_id", "seen"]).select(
        "reservation_id", "hotel_id", "guest_id", "check_in_plan", "due", "label",
        F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
        F.col("reservation_date").isNull().cast("double").alias("no_entry_date"),
        F.datediff("check_out_plan", "check_in_plan").cast("double").alias("nights"),
        F.dayofweek("check_in_plan").isin(1, 7).cast("double").alias("weekend_arrival"),
        F.month("check_in_plan").cast("double").alias("arrival_month"),
        F.log1p(F.col("g_n").cast("double")).alias("guest_history"),
        ((F.col("g_missed") + 2 * usual) / (F.col("g_n") + 2)).alias("guest_no_show_rate"),
        ((F.col("h_missed") + 20 * usual) / (F.col("h_n") + 20)).alias("hotel_no_show_rate"),
        F.coalesce(F.col("known_guest"), F.lit(0.0)).alias("known_guest"),
    )


FEATURES = ["lead_days", "no_entry_date", "nights", "weekend_arrival", "arrival_month",
            "guest_history", "guest_no_show_rate", "hotel_no_show_rate", "known_guest"]


def fit_no_show_model(train: DataFrame, max_iter: int = 50, reg: float = 0.01):
    """Logistic regression (Spark ML) on the standardised features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(train)


def no_show_propensity(t: Tables, as_of) -> DataFrame:
    """Score every booking not yet due with its probability of being a no-show.

    The model is trained on all bookings already due at ``as_of``, labelled
    by whether any stay names them.
    """
    from pyspark.ml.functions import vector_to_array

    feats = no_show_features(t, as_of)
    model = fit_no_show_model(feats.where("due"))
    scored = model.transform(feats.where(~F.col("due")))
    return scored.select(
        "reservation_id", "hotel_id", "guest_id", "check_in_plan",
        vector_to_array("probability")[1].alias("no_show_probability"),
    )

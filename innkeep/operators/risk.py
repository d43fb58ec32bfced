"""How likely bookings on the books are to be cancelled before arrival.

The longer a booking still has to wait, the more time there is to cancel it. The
model therefore learns from the books as they stood at regular moments of the
past: each booking then on them is an example, and its label says whether it was
cancelled later. Only bookings whose arrival is past at the cutoff are examples,
since the outcome of the others was open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.exprs import as_datetime, ts
from innkeep.operators.cancellations import all_bookings
from innkeep.plans.storage import cut_lineage

FEATURES = ["days_ahead", "log_days_ahead", "log_days_held", "log_nights", "weekend_arrival"]


def _on_books(moment: Column) -> Column:
    """Booked before ``moment``, not cancelled before it, and still to arrive."""
    open_then = F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= moment)
    return (F.col("reservation_date") < moment) & (F.col("check_in_plan") >= F.to_date(moment)) & open_then


def _features(moment: Column) -> list[Column]:
    """What the desk knew about a booking at ``moment``."""
    ahead = F.datediff("check_in_plan", F.to_date(moment)).cast("double")
    held = F.datediff(F.to_date(moment), F.to_date("reservation_date"))
    nights = F.greatest(F.datediff("check_out_plan", "check_in_plan"), F.lit(0))
    return [
        F.sqrt(ahead).alias("days_ahead"), F.log1p(ahead).alias("log_days_ahead"), F.log1p(held.cast("double")).alias("log_days_held"),
        F.log1p(nights.cast("double")).alias("log_nights"), F.dayofweek("check_in_plan").isin(1, 7).cast("double").alias("weekend_arrival"),
    ]


def past_examples(bookings: DataFrame, cutoff: dt.datetime, every_days: int = 28, looks: int = 26) -> DataFrame:
    """Features and label of every booking on the books at ``looks`` moments before ``cutoff``."""
    moments = F.array(*[ts(cutoff - dt.timedelta(days=every_days * k)) for k in range(1, looks + 1)])
    past = bookings.where((F.col("reservation_date") < ts(cutoff)) & (F.col("check_in_plan") < F.lit(cutoff.date())))
    seen = past.withColumn("moment", F.explode(F.filter(moments, _on_books)))
    cancelled = F.coalesce(F.col("cancelled_at") < ts(cutoff), F.lit(False))
    return seen.select(*_features(F.col("moment")), cancelled.cast("double").alias("label"))


def cancellation_risk(reservations: DataFrame, cancelled: DataFrame, cutoff) -> DataFrame:
    """``(reservation_id, cancelled, risk)`` for every booking on the books at ``cutoff`` and still to arrive.

    ``risk`` is the probability of a later cancellation, from a logistic model
    of what was known at ``cutoff``; ``cancelled`` says what happened. If the past
    has no cancellations, or nothing else, every booking gets their smoothed
    share. Bookings without a time of entry, and cancellations without a time,
    are left out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cutoff = as_datetime(cutoff)
    bookings = all_bookings(reservations, cancelled).where(F.col("kept") | F.col("cancelled_at").isNotNull())
    coming = bookings.where(_on_books(ts(cutoff))).select(
        "reservation_id", (~F.col("kept")).alias("cancelled"), *_features(ts(cutoff)))
    examples = cut_lineage(past_examples(bookings, cutoff))
    n, lost = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < lost < n:
        return coming.select("reservation_id", "cancelled", F.lit((lost + 1) / (n + 2)).alias("risk"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(examples)
    return model.transform(coming).select("reservation_id", "cancelled", vector_to_array("probability")[1].alias("risk"))

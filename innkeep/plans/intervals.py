"""Interval-overlap join for double-booking checks.

Two bookings of one room clash when each starts before the other ends. An
equality join on the room alone is quadratic in one room's history, and a
single busy room would land in one task. Each booking is therefore copied to
the fixed-width time buckets it touches and the join runs on (room, bucket).
A clashing pair always shares the bucket holding the later of the two starts,
and is kept only there, so every pair is produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def _bucket(c, width: int):
    return F.floor(F.datediff(c, F.lit(EPOCH).cast("date")) / F.lit(width)).cast("long")


def _spread(df: DataFrame, key: str, ident: str, start: str, end: str, width: int,
            extra: list[str]) -> DataFrame:
    lo = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    return df.select(
        F.col(key).alias("_key"),
        F.col(ident).alias("_id"),
        F.col(start).alias("_start"),
        F.col(end).alias("_end"),
        *[F.col(c) for c in extra],
        F.explode(F.sequence(_bucket(lo, width), _bucket(hi, width))).alias("_bucket"),
    )


def overlapping_pairs(left: DataFrame, right: DataFrame, key: str = "room_id",
                      ident: str = "reservation_id", start: str = "check_in_plan",
                      end: str = "check_out_plan", bucket_days: int = 7,
                      left_extra: list[str] | None = None,
                      right_extra: list[str] | None = None) -> DataFrame:
    """Ordered pairs (l, r) with equal ``key``, different ids and ``l.start < r.end``,
    ``r.start < l.end``.

    Returns ``key``, ``ident``, ``other_<ident>`` and the requested extra columns
    (right-hand extras are prefixed with ``other_``).
    """
    left_extra = left_extra or []
    right_extra = right_extra or []
    lhs = _spread(left, key, ident, start, end, bucket_days, left_extra).alias("l")
    rhs = _spread(right, key, ident, start, end, bucket_days, right_extra)
    rhs = rhs.select(
        "_key", "_bucket",
        F.col("_id").alias("_oid"), F.col("_start").alias("_ostart"), F.col("_end").alias("_oend"),
        *[F.col(c).alias(f"other_{c}") for c in right_extra],
    ).alias("r")
    cond = (
        (F.col("l._key") == F.col("r._key"))
        & (F.col("l._bucket") == F.col("r._bucket"))
        & (F.col("l._id") != F.col("r._oid"))
        & (F.col("l._start") < F.col("r._oend"))
        & (F.col("r._ostart") < F.col("l._end"))
        & (F.col("l._bucket") == _bucket(F.greatest(F.col("l._start"), F.col("r._ostart")), bucket_days))
    )
    return lhs.join(rhs, cond, "inner").select(
        F.col("l._key").alias(key),
        F.col("l._id").alias(ident),
        F.col("r._oid").alias(f"other_{ident}"),
        *[F.col(f"l.{c}") for c in left_extra],
        *[F.col(f"r.other_{c}") for c in right_extra],
    )

"""Double-booking rules and room status updates on batches of changes.

Two bookings of one room clash when each starts before the other ends
(half-open, so a departure day may be the next arrival day). The overlap
join is bucketed by time (see :mod:`innkeep.plans.intervals`), so a busy
room's history is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.plans.intervals import overlapping_pairs
from innkeep.plans.storage import cut_lineage
from innkeep.sources.schema import NOT_NULL
from innkeep.sources.tables import Tables, conform
from innkeep.sources.writes import apply_defaults, assign_ids

_PLAN = ["reservation_id", "room_id", "check_in_plan", "check_out_plan"]


def booking_conflicts(reservations: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Ordered clashing pairs ``(room_id, reservation_id, other_reservation_id)``.

    With ``changes`` the changed rows are checked against the table after the
    change (stored rows with the same id replaced), so clashes inside the
    batch count; without, the whole table is audited and each clash appears
    both ways.
    """
    table = reservations.select(*_PLAN)
    if changes is None:
        return overlapping_pairs(table, table)
    batch = changes.select(*_PLAN)
    kept = rooms_touched(table, batch).join(batch.select("reservation_id"), "reservation_id", "left_anti")
    after = kept.unionByName(batch)
    return overlapping_pairs(batch, after)


def rooms_touched(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored bookings of the rooms a batch books: only these can clash with it."""
    return stored.join(batch.select("room_id").distinct(), "room_id", "left_semi")


def insert_conflicts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch bookings that clash with a stored booking (clashes inside the batch are not seen)."""
    pairs = overlapping_pairs(batch.select(*_PLAN), rooms_touched(stored, batch).select(*_PLAN))
    hits = pairs.select("reservation_id").distinct()
    return batch.select(*_PLAN).join(hits, "reservation_id", "left_semi")


def conflict_pairs(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Unordered clashing pairs with at least one batch booking, over stored plus batch rows."""
    b = batch.select(*_PLAN).withColumn("in_batch", F.lit(True))
    s = rooms_touched(stored, batch).select(*_PLAN).withColumn("in_batch", F.lit(False))
    pairs = overlapping_pairs(b, b.unionByName(s), right_extra=["in_batch"])
    once = (~F.col("other_in_batch")) | (F.col("reservation_id") < F.col("other_reservation_id"))
    return pairs.where(once).select("room_id", "reservation_id", "other_reservation_id")


def admit_bookings(stored_path: str, batch: DataFrame, rejected_path: str) -> DataFrame:
    """Admit a batch all or nothing into the stored reservations table at ``stored_path``.

    Any conflict (with a stored row or another batch row) rejects the whole
    batch: it is written to ``rejected_path`` and the table is unchanged.
    Otherwise the batch is appended to the table. Returns one row:
    batch_rows, conflict_pairs, admitted, result_rows.
    """
    spark = batch.sparkSession
    stored = conform(spark.read.parquet(stored_path), "reservations")
    batch = cut_lineage(conform(batch, "reservations"))
    batch_rows = batch.count()
    conflicts = conflict_pairs(stored, batch).count()
    admitted = conflicts == 0
    if admitted:
        batch.write.mode("append").parquet(stored_path)
    else:
        batch.write.parquet(rejected_path)
    result_rows = spark.read.parquet(stored_path).count()
    return spark.createDataFrame(
        [(batch_rows, conflicts, admitted, result_rows)],
        "batch_rows bigint, conflict_pairs bigint, admitted boolean, result_rows bigint",
    )


def invalid_bookings(batch: DataFrame, t: Tables) -> DataFrame:
    """Batch rows with bad dates, a NULL in a NOT NULL column, or an unknown hotel, room or guest."""
    required = ("reservation_id",) + NOT_NULL["reservations"]
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    bad = bad | ~F.coalesce(F.col("check_out_plan") > F.col("check_in_plan"), F.lit(False))
    checked = batch
    for parent, key in ((t.hotels, "hotel_id"), (t.rooms, "room_id"), (t.guests, "guest_id")):
        known = parent.select(F.col(key).alias(f"_{key}")).distinct()
        checked = checked.join(known, checked[key] == known[f"_{key}"], "left")
        bad = bad | F.col(f"_{key}").isNull()
    return checked.where(bad).select(*batch.columns)


def ingest_booking_batch(t: Tables, stored_path: str, new_rows: DataFrame, now: dt.datetime,
                         rejected_path: str, order_by: list[str]) -> DataFrame:
    """Append a batch of new bookings to the table at ``stored_path``.

    Omitted reservation dates become ``now``; ids continue after the stored
    maximum in ``order_by`` order; rows are validated (dates, NOT NULL
    columns, known hotel, room and guest) and checked for double bookings
    over stored plus batch rows. Any invalid row or conflict rejects the
    whole batch to ``rejected_path``; otherwise it is appended. Returns one
    row: batch_rows, invalid_rows, conflict_pairs, admitted.
    """
    spark = new_rows.sparkSession
    stored = conform(spark.read.parquet(stored_path), "reservations")
    filled = apply_defaults(new_rows, "reservations", now)
    with_ids = cut_lineage(conform(assign_ids(filled, stored, "reservation_id", order_by), "reservations"))
    batch_rows = with_ids.count()
    invalid = invalid_bookings(with_ids, t).count()
    conflicts = conflict_pairs(stored, with_ids).count()
    admitted = invalid == 0 and conflicts == 0
    if admitted:
        with_ids.write.mode("append").parquet(stored_path)
    else:
        with_ids.write.parquet(rejected_path)
    return spark.createDataFrame(
        [(batch_rows, invalid, conflicts, admitted)],
        "batch_rows bigint, invalid_rows bigint, conflict_pairs bigint, admitted boolean",
    )


def mark_rooms_occupied(rooms: DataFrame, reservations: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Set status 2 (occupied) on the room of every booking named by a check-in; nothing frees a room."""
    marked = (
        check_ins.select("reservation_id")
        .join(reservations.select("reservation_id", "room_id"), "reservation_id")
        .select("room_id")
        .distinct()
        .withColumn("_marked", F.lit(True))
    )
    return rooms.join(marked, "room_id", "left").select(
        "room_id", "hotel_id", "room_type_id", "room_number", "floor",
        F.when(F.col("_marked"), F.lit(2).cast("long")).otherwise(F.col("status_id")).alias("status_id"),
    )


BOOKING_CONFLICTS_SQL = """
SELECT a.room_id, a.reservation_id, b.reservation_id AS other_reservation_id
FROM reservations a JOIN reservations b ON a.room_id = b.room_id AND a.reservation_id <> b.reservation_id
  AND a.check_in_plan < b.check_out_plan AND b.check_in_plan < a.check_out_plan
"""

INSERT_CONFLICTS_SQL = """
WITH batch AS (SELECT * FROM reservations WHERE reservation_date >= TIMESTAMP '2026-01-01 00:00:00'),
stored AS (SELECT * FROM reservations WHERE reservation_date IS NULL OR reservation_date < TIMESTAMP '2026-01-01 00:00:00')
SELECT b.reservation_id, b.room_id, b.check_in_plan, b.check_out_plan FROM batch b
WHERE EXISTS (SELECT 1 FROM stored s WHERE s.room_id = b.room_id AND s.reservation_id <> b.reservation_id
  AND b.check_in_plan < s.check_out_plan AND s.check_in_plan < b.check_out_plan)
"""

CHECKIN_ROOM_STATUS_SQL = """
SELECT ro.room_id, ro.hotel_id, ro.room_type_id, ro.room_number, ro.floor,
  CASE WHEN EXISTS (SELECT 1 FROM check_info c JOIN reservations r ON r.reservation_id = c.reservation_id
    WHERE r.room_id = ro.room_id AND c.check_in_fact >= TIMESTAMP '2026-01-01 00:00:00') THEN 2::BIGINT
  ELSE ro.status_id END AS status_id
FROM rooms ro
"""

ADMIT_BOOKINGS_SQL = """
WITH b AS (SELECT * FROM reservations WHERE reservation_date >= TIMESTAMP '2026-01-01 00:00:00'),
s AS (SELECT * FROM reservations WHERE reservation_date IS NULL OR reservation_date < TIMESTAMP '2026-01-01 00:00:00'),
pairs AS (
  SELECT b.reservation_id AS a, s.reservation_id AS o FROM b JOIN s ON b.room_id = s.room_id
    AND b.reservation_id <> s.reservation_id AND b.check_in_plan < s.check_out_plan AND s.check_in_plan < b.check_out_plan
  UNION ALL
  SELECT b1.reservation_id, b2.reservation_id FROM b b1 JOIN b b2 ON b1.room_id = b2.room_id
    AND b1.reservation_id < b2.reservation_id AND b1.check_in_plan < b2.check_out_plan
    AND b2.check_in_plan < b1.check_out_plan),
c AS (SELECT (SELECT count(*) FROM b) AS n, (SELECT count(*) FROM pairs) AS k, (SELECT count(*) FROM s) AS m)
SELECT n::BIGINT AS batch_rows, k::BIGINT AS conflict_pairs, k = 0 AS admitted,
  (CASE WHEN k = 0 THEN m + n ELSE m END)::BIGINT AS result_rows FROM c
"""

"""Moving double bookings to free rooms of the same hotel and room type.

Rooms are given out in turns. In each turn every booking without a room asks
for one of the rooms that still fit it, and of the askers that clash in a room
the one with the smallest random draw gets it. Rooms that no longer fit are then
struck off. Bookings of one hotel are settled side by side, so a busy hotel is
no single task, and few turns are needed however many bookings must move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.plans.intervals import overlapping_pairs
from innkeep.plans.storage import cut_lineage

PLAN = ["reservation_id", "room_id", "check_in_plan", "check_out_plan"]


def bookings_to_move(reservations: DataFrame, from_date: dt.date) -> DataFrame:
    """Bookings arriving from ``from_date`` on that clash with one of a smaller id in their room."""
    table = reservations.select(*PLAN)
    coming = table.where(F.col("check_in_plan") >= F.lit(from_date))
    second = overlapping_pairs(coming, table).where("reservation_id > other_reservation_id")
    return coming.join(second.select("reservation_id").distinct(), "reservation_id", "left_semi").select(*PLAN)


def _without_clashes(options: DataFrame, taken: DataFrame) -> DataFrame:
    clashes = overlapping_pairs(options, taken).select("reservation_id", "room_id").distinct()
    return options.join(clashes, ["reservation_id", "room_id"], "left_anti").select(*PLAN)


def fitting_rooms(moving: DataFrame, staying: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row per booking and room of its hotel and type where it clashes with no staying booking.

    A booking has at most as many rows as its hotel has rooms of the type.
    """
    kinds = rooms.select("room_id", "hotel_id", "room_type_id")
    wanted = moving.join(kinds, "room_id").drop("room_id")
    return _without_clashes(cut_lineage(wanted.join(kinds, ["hotel_id", "room_type_id"]).select(*PLAN)), staying)


def give_out_rooms(options: DataFrame) -> DataFrame:
    """``(reservation_id, new_room_id)``: rooms taken from ``options`` without clashes.

    A booking is left out only if it clashes with a placed one in each of its rooms.
    """
    given = options.where(F.lit(False)).select(*PLAN)
    left, turn = cut_lineage(options), 0
    while not left.isEmpty():
        draw = F.xxhash64("reservation_id", "room_id", F.lit(turn))
        asked = cut_lineage(
            left.withColumn("draw", draw).groupBy("reservation_id")
            .agg(F.min(F.struct("draw", *PLAN[1:])).alias("option")).select("reservation_id", "option.*"))
        rivals = overlapping_pairs(asked, asked, left_extra=["draw"], right_extra=["draw"])
        beaten = rivals.where(F.struct("other_draw", "other_reservation_id") < F.struct("draw", "reservation_id"))
        won = cut_lineage(asked.join(beaten.select("reservation_id").distinct(), "reservation_id", "left_anti").select(*PLAN))
        given = given.union(won)
        left = left.join(won.select("reservation_id"), "reservation_id", "left_anti")
        left, turn = cut_lineage(_without_clashes(left, won)), turn + 1
    return given.select("reservation_id", F.col("room_id").alias("new_room_id"))


def rebook_double_bookings(reservations: DataFrame, rooms: DataFrame, from_date: dt.date, target: str) -> DataFrame:
    """Give double bookings arriving from ``from_date`` on another room and write the booking table to ``target``.

    The booking with the smallest id keeps its room. Returns ``(reservation_id,
    old_room_id, new_room_id)`` per booking that must move; ``new_room_id`` is
    NULL, and the booking unchanged in the table, if its room is unknown or no
    room of the same hotel and type is free.
    """
    moving = cut_lineage(bookings_to_move(reservations, from_date))
    staying = reservations.where(F.col("check_out_plan") > F.lit(from_date)).join(
        moving.select("reservation_id"), "reservation_id", "left_anti").select(*PLAN)
    given = give_out_rooms(fitting_rooms(moving, staying, rooms))
    moves = cut_lineage(moving.select("reservation_id", F.col("room_id").alias("old_room_id")).join(
        given, "reservation_id", "left"))
    table = reservations.join(moves.select("reservation_id", "new_room_id"), "reservation_id", "left")
    table.withColumn("room_id", F.coalesce("new_room_id", "room_id")).select(reservations.columns).write.parquet(target)
    return moves

"""No-shows reported by timers, as bookings and check-ins stream in.

Bookings wait for a timer that goes off once their arrival day has passed. No
other row needs to arrive for that. A check-in that reaches the stream late
takes the report back. Bookings with neighbouring numbers share one state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from innkeep.functions.exprs import ts
from innkeep.streaming.common import read_batches, run_until_caught_up, write_batch

_SETTINGS = {
    # Timers need a store that keeps several states per key.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # With timers, batches without data would go on for ever. Those of the past go off in the batch that sets them.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_EVENT = ["reservation_id", "hotel_id", "room_id", "time", "is_booking"]
_CHANGES = "reservation_id bigint, hotel_id bigint, room_id bigint, deadline bigint, change int"
#: 2 ** 8 neighbouring booking numbers share one state, since a call to the state store costs as much as the work on many bookings.
_SHARED_BITS = 8
#: Bookings without a number share a state that no number leads to.
_UNNUMBERED = 1 << 62


class NoShowTimer(StatefulProcessor):
    """Gives a change of 1 when a booking's deadline passes without a check-in, and of -1 when a report is taken back.

    Times are milliseconds since 1970. Each group of bookings has a timer for the earliest deadline that it still waits for. The state of a
    booking whose guest came in time stays, since the booking's own row may still be on its way.

    Rows come as data frames, which Spark fills by column; single rows would cost far more than the work on them. Hotels and rooms come as
    text, empty if there is none, since pandas rounds large numbers that stand beside missing ones.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        numbers = "array<bigint>"
        self.bookings = handle.getValueState(
            "bookings", f"reservation_id {numbers}, hotel_id {numbers}, room_id {numbers}, deadline {numbers}, first_arrival {numbers}")
        self.waiting = handle.getValueState("waiting", f"reservation_id {numbers}")

    def _read(self) -> tuple[dict[int, list], set[int]]:
        """``[hotel, room, deadline, first arrival]`` of each booking, and the bookings whose deadline has not passed."""
        bookings, waiting = self.bookings.get(), self.waiting.get()
        return {number: rest for number, *rest in zip(*bookings)} if bookings else {}, set(waiting[0]) if waiting else set()

    def _wait(self, bookings: dict[int, list], waiting: set[int]) -> None:
        self.waiting.update((list(waiting),))
        if waiting:
            self.handle.registerTimer(min(bookings[number][2] for number in waiting))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        bookings, waiting = self._read()
        new, taken_back = set(), []
        for number, hotel, room, time, is_booking in (row for part in rows for row in part[_EVENT].itertuples(index=False, name=None)):
            number = None if key[0] == _UNNUMBERED else number
            booking = bookings.setdefault(number, [None, None, None, None])
            if not is_booking:
                reported = booking[2] is not None and number not in waiting and number not in new and not _came_in_time(booking)
                booking[3] = time if booking[3] is None else min(booking[3], time)
                if reported and _came_in_time(booking):
                    taken_back.append(number)
            elif booking[2] is None:
                booking[:3] = _id(hotel), _id(room), time
                new.add(number)
        self.bookings.update(tuple(map(list, zip(*((number, *booking) for number, booking in bookings.items())))))
        if new:
            self._wait(bookings, waiting | new)
        yield from _changes(bookings, taken_back, -1)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        bookings, waiting = self._read()
        now = max(timerValues.getCurrentProcessingTimeInMs(), expiredTimerInfo.getExpiryTimeInMs())
        passed = {number for number in waiting if bookings[number][2] <= now}
        self._wait(bookings, waiting - passed)
        yield from _changes(bookings, [number for number in passed if not _came_in_time(bookings[number])], 1)

    def close(self) -> None:
        pass


def _came_in_time(booking: list) -> bool:
    _, _, deadline, arrival = booking
    return arrival is not None and arrival < deadline


def _id(text: str) -> int | None:
    return int(text) if text else None


def _changes(bookings: dict[int, list], numbers: list[int], change: int) -> Iterator[pd.DataFrame]:
    if numbers:
        rows = [(number, *bookings[number][:3], change) for number in numbers]
        yield pd.DataFrame(rows, columns=["reservation_id", "hotel_id", "room_id", "deadline", "change"], dtype=object)


def no_show_timer_stream(bookings: DataFrame, check_ins: DataFrame, as_of, target: str, checkpoint: str) -> DataFrame:
    """``(reservation_id, hotel_id, room_id, reported_at)`` of every booking whose guest had not come by midnight after the planned arrival.

    ``bookings`` and ``check_ins`` are streams; the result does not depend on how their rows are dealt to batches or ordered, and a
    run with the same ``target`` and ``checkpoint`` goes on where the last one stopped. Timers follow the clock, and go off with the
    next batch of whatever bookings; of an export from the past, only reports up to ``as_of`` are returned. A guest who comes after
    the deadline stays reported.
    """
    spark = bookings.sparkSession
    millis = lambda c: F.unix_millis(c.cast("timestamp"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    neighbours = F.coalesce(F.shiftright("reservation_id", _SHARED_BITS), F.lit(_UNNUMBERED)).alias("neighbours")
    number = F.coalesce("reservation_id", F.lit(0)).alias("reservation_id")
    rows = bookings.where("check_in_plan IS NOT NULL").select(
        neighbours, number, text("hotel_id"), text("room_id"), millis(F.date_add("check_in_plan", 1)).alias("time"),
        F.lit(True).alias("is_booking")).union(
        check_ins.where("reservation_id IS NOT NULL AND check_in_fact IS NOT NULL").select(
            neighbours, number, F.lit(""), F.lit(""), millis(F.col("check_in_fact")), F.lit(False)))
    # The processor travels whole: Spark starts it in a process that may not find this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    before = {name: spark.conf.get(name) for name in _SETTINGS}
    try:
        for name, value in _SETTINGS.items():
            spark.conf.set(name, value)
        changes = rows.groupBy("neighbours").transformWithStateInPandas(NoShowTimer(), _CHANGES, "Update", "ProcessingTime")
        writer = changes.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, target, batch_id))
        run_until_caught_up(writer, checkpoint)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    standing = read_batches(spark, target, _CHANGES).groupBy("reservation_id", "hotel_id", "room_id", "deadline").agg(F.sum("change").alias("n"))
    reports = standing.where("n > 0").select("reservation_id", "hotel_id", "room_id", F.timestamp_millis("deadline").cast("timestamp_ntz").alias("reported_at"))
    return reports.where(F.col("reported_at") <= ts(as_of))


NO_SHOW_TIMER_SQL = """
SELECT reservation_id, hotel_id, room_id, (check_in_plan + 1)::TIMESTAMP AS reported_at
FROM reservations r WHERE check_in_plan + 1 <= TIMESTAMP '2026-01-31 12:00'
  AND NOT EXISTS (SELECT 1 FROM check_info c WHERE c.reservation_id = r.reservation_id AND c.check_in_fact < r.check_in_plan + 1)
"""

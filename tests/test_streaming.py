"""Streaming jobs give the batch answer, whatever the batch split, and resume after a restart."""

import os

from pyspark.sql import functions as F

from innkeep.operators import bookings
from innkeep.sources.schema import SCHEMAS
from innkeep.sources.tables import load_tables
from innkeep.streaming import jobs as streams
from innkeep.streaming.common import read_table_stream
from innkeep.streaming.no_shows import no_show_timer_stream


def _t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def _chunks(df, key, n):
    """Split ``df`` into ``n`` disjoint parts by a hash of ``key``, replays kept together or apart."""
    return [df.where(F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.lit(n)) == i) for i in range(n)]


def _feed(df, folder, parts):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, table):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_hotel_revenue_counts_each_payment_once_across_restart(spark, data_dir, scratch):
    t = _t(spark, data_dir)
    pay = t.payments.cache()
    src = f"{scratch}/src"
    parts = _chunks(pay, "payment_id", 4)
    _feed(pay, src, parts[:2])
    streams.hotel_revenue_stream(_stream(spark, src, "payments"), t.reservations, f"{scratch}/out", f"{scratch}/ck")
    _feed(pay, src, parts[2:] + [pay.limit(50)])
    got = streams.hotel_revenue_stream(_stream(spark, src, "payments"), t.reservations, f"{scratch}/out", f"{scratch}/ck")
    once = pay.dropDuplicates(["payment_id"]).join(t.reservations.select("reservation_id", "hotel_id"), "reservation_id")
    expected = once.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        F.max("payment_date").alias("last_payment_date"))
    assert _rows(got) == _rows(expected)


def test_service_sales_by_day_counts_late_lines(spark, data_dir, scratch):
    t = _t(spark, data_dir)
    lines = t.guest_services
    src = f"{scratch}/src"
    # Newest lines first, so older days are updated by later batches.
    parts = [lines.where(F.col("service_date") >= "2025-01-01"), lines.where(~(F.col("service_date") >= "2025-01-01")
                                                                                 | F.col("service_date").isNull())]
    _feed(lines, src, parts)
    got = streams.service_sales_by_day_stream(_stream(spark, src, "guest_services"), t, f"{scratch}/out", f"{scratch}/ck")
    from innkeep.operators.facts import service_line_base
    base = service_line_base(t, with_guest=False).where(F.col("service_date").isNotNull())
    expected = base.groupBy("hotel_id", F.to_date("service_date").alias("service_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast("decimal(38,2)").alias("amount"))
    assert _rows(got) == _rows(expected)


def test_double_booking_alerts_once_per_pair(spark, data_dir, scratch):
    t = _t(spark, data_dir)
    res = t.reservations
    src = f"{scratch}/src"
    parts = _chunks(res, "reservation_id", 3)
    _feed(res, src, parts[:1])
    streams.double_booking_alerts_stream(_stream(spark, src, "reservations"), f"{scratch}/out", f"{scratch}/ck")
    _feed(res, src, parts[1:])
    got = streams.double_booking_alerts_stream(_stream(spark, src, "reservations"), f"{scratch}/out", f"{scratch}/ck")
    pairs = bookings.booking_conflicts(res).where(F.col("reservation_id") < F.col("other_reservation_id"))
    expected = pairs.select("room_id", F.col("reservation_id").alias("first_id"),
                            F.col("other_reservation_id").alias("second_id"))
    assert got.count() == expected.count()
    assert _rows(got) == _rows(expected)


def test_balance_upsert_and_quarantine(spark, data_dir, scratch):
    t = _t(spark, data_dir)
    pay = t.payments.cache()
    src = f"{scratch}/src"
    parts = _chunks(pay, "payment_id", 3)
    _feed(pay, src, parts[:2])
    streams.balance_upsert_stream(_stream(spark, src, "payments"), t.reservations, f"{scratch}/out", f"{scratch}/ck")
    _feed(pay, src, parts[2:])
    got = streams.balance_upsert_stream(_stream(spark, src, "payments"), t.reservations, f"{scratch}/out", f"{scratch}/ck")
    once = pay.dropDuplicates(["payment_id"])
    known = once.join(t.reservations.select("reservation_id"), "reservation_id", "left_semi")
    expected = known.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_paid"),
        F.max("payment_date").alias("last_payment_date"))
    assert _rows(got) == _rows(expected)
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").drop("batch")
    unknown = once.join(t.reservations.select("reservation_id"), "reservation_id", "left_anti")
    assert _rows(quarantined.select(*unknown.columns)) == _rows(unknown)


def test_room_status_stream_matches_batch(spark, data_dir, scratch):
    t = _t(spark, data_dir)
    src = f"{scratch}/src"
    parts = _chunks(t.check_info, "check_in_id", 3)
    _feed(t.check_info, src, parts[:1])
    streams.room_status_stream(_stream(spark, src, "check_info"), t.reservations, t.rooms, f"{scratch}/out", f"{scratch}/ck")
    _feed(t.check_info, src, parts[1:])
    got = streams.room_status_stream(_stream(spark, src, "check_info"), t.reservations, t.rooms,
                                     f"{scratch}/out", f"{scratch}/ck")
    expected = bookings.mark_rooms_occupied(t.rooms, t.reservations, t.check_info)
    assert _rows(got) == _rows(expected)


def test_booking_admission_stream_rejects_only_conflicting_batches(spark, data_dir, scratch):
    t = _t(spark, data_dir)
    res = t.reservations
    clashing = bookings.booking_conflicts(res).select("reservation_id").distinct()
    clean = res.join(clashing, "reservation_id", "left_anti")
    stored = clean.where(F.col("check_in_plan") < "2025-01-01")
    later = clean.where(F.col("check_in_plan") >= "2025-01-01")
    src = f"{scratch}/src"
    later.coalesce(1).write.mode("append").parquet(src)
    res.join(clashing, "reservation_id", "left_semi").coalesce(1).write.mode("append").parquet(src)
    got = streams.booking_admission_stream(_stream(spark, src, "reservations"), stored, f"{scratch}/out", f"{scratch}/ck")
    verdicts = sorted((r.batch_id, r.admitted) for r in got.collect())
    assert verdicts == [(0, True), (1, False)]
    admitted = spark.read.parquet(f"{scratch}/out/admitted").drop("batch")
    assert admitted.count() == later.count()


def test_registered_jobs_read_tables_stored_as_folders(spark, data_dir, scratch):
    import shutil

    from innkeep import jobs

    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name in ("payments.parquet", "reservations.parquet", "check_info.parquet", "guest_services.parquet"):
            spark.read.parquet(os.path.join(source, name)).coalesce(1).write.parquet(os.path.join(scratch, name))
        elif os.path.isfile(os.path.join(source, name)):
            shutil.copy(os.path.join(source, name), scratch)
    for job in (jobs.streaming_hotel_revenue, jobs.streaming_service_sales_by_day, jobs.streaming_double_booking_alerts,
                jobs.balance_upsert_stream, jobs.room_status_stream, jobs.booking_admission_stream):
        assert _rows(job(spark, scratch).drop("batch_id")) == _rows(job(spark, source).drop("batch_id")), job.__name__


def test_missing_table_is_an_error(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from innkeep.streaming.common import read_table_stream

    with pytest.raises(AnalysisException):
        read_table_stream(spark, scratch, "payments")


def test_no_shows_are_reported_once_and_taken_back_across_restarts(spark, data_dir, scratch):
    t = _t(spark, data_dir)
    as_of = "2026-01-31 12:00:00"
    in_time = t.check_info.join(t.reservations, "reservation_id").where(F.col("check_in_fact") < F.date_add("check_in_plan", 1).cast("timestamp_ntz"))
    due = t.reservations.where(F.date_add("check_in_plan", 1).cast("timestamp_ntz") <= F.lit(as_of).cast("timestamp_ntz"))
    expected = _rows(due.join(in_time.select("reservation_id"), "reservation_id", "left_anti").select(
        "reservation_id", "hotel_id", "room_id", F.date_add("check_in_plan", 1).cast("timestamp_ntz")))

    sources = {"reservations": f"{scratch}/bookings", "check_info": f"{scratch}/check_ins"}
    first, second = _chunks(t.reservations.cache(), "reservation_id", 2)
    early, late = _chunks(t.check_info.cache(), "check_in_id", 2)
    run = lambda: no_show_timer_stream(*[_stream(spark, f, table) for table, f in sources.items()], as_of, f"{scratch}/out", f"{scratch}/checkpoint")
    _feed(first, sources["reservations"], [first])
    _feed(early, sources["check_info"], [early])
    assert run().count() > first.join(due, "reservation_id", "left_semi").join(in_time, "reservation_id", "left_anti").count()
    _feed(second, sources["reservations"], [second])
    _feed(late, sources["check_info"], [late])  # takes back what was reported before
    assert _rows(run()) == expected
    assert _rows(run()) == expected


def test_neighbouring_bookings_share_one_no_show_state(spark, scratch):
    # Made-up bookings: each third guest comes in time, each third too late, the others never.
    spark.range(1000).selectExpr(
        "id AS reservation_id", "1L AS hotel_id", "id AS room_id", "1L AS guest_id", "date_add(DATE'2025-01-01', int(id % 50)) AS check_in_plan",
        "DATE'2025-12-01' AS check_out_plan", "TIMESTAMP_NTZ'2024-12-01' AS reservation_date").coalesce(1).write.parquet(f"{scratch}/bookings")
    spark.range(1000).where("id % 3 < 2").selectExpr(
        "id AS check_in_id", "id AS reservation_id", "cast(date_add(DATE'2025-01-01', int(id % 50 + id % 3)) AS timestamp_ntz) AS check_in_fact",
        "CAST(NULL AS timestamp_ntz) AS check_out_fact").coalesce(1).write.parquet(f"{scratch}/check_ins")
    got = no_show_timer_stream(_stream(spark, f"{scratch}/bookings", "reservations"), _stream(spark, f"{scratch}/check_ins", "check_info"),
                               "2026-01-31", f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted(r.reservation_id for r in got.collect()) == [i for i in range(1000) if i % 3]
    assert spark.read.format("statestore").option("stateVarName", "bookings").load(f"{scratch}/checkpoint").count() == 4


def test_no_shows_keep_missing_and_very_large_ids(spark, scratch):
    # Made-up bookings: some lack a number, hotel or room, one comes twice, and some ids are too large for a float.
    large = 2 ** 60 + 1
    bookings = "reservation_id bigint, hotel_id bigint, room_id bigint, day int"
    check_ins = "check_in_id bigint, reservation_id bigint, day int"
    feed_bookings = lambda *rows: _feed(None, f"{scratch}/bookings", [spark.createDataFrame(rows, bookings).selectExpr(
        "reservation_id", "hotel_id", "room_id", "1L AS guest_id", "date_add(DATE'2025-01-01', day) AS check_in_plan", "DATE'2025-12-01' AS check_out_plan",
        "TIMESTAMP_NTZ'2024-12-01' AS reservation_date")])
    feed_check_ins = lambda *rows: _feed(None, f"{scratch}/check_ins", [spark.createDataFrame(rows, check_ins).selectExpr(
        "check_in_id", "reservation_id", "cast(date_add(DATE'2025-01-01', day) AS timestamp_ntz) AS check_in_fact", "CAST(NULL AS timestamp_ntz) AS check_out_fact")])
    run = lambda: {(r.reservation_id, r.hotel_id, r.room_id, r.reported_at.day) for r in no_show_timer_stream(
        _stream(spark, f"{scratch}/bookings", "reservations"), _stream(spark, f"{scratch}/check_ins", "check_info"),
        "2026-01-31", f"{scratch}/out", f"{scratch}/checkpoint").collect()}

    feed_bookings((1, large, large + 2, 0), (2, None, 5, 0), (3, 6, None, 1), (large, 7, 8, 2), (large + 1, 7, 8, 2), (5, 1, 1, None), (7, 1, 2, 3), (7, 1, 2, 3),
                  (None, 3, 3, 1))
    feed_check_ins((1, large + 1, 1), (2, None, 1), (3, 999, 1), (4, 2, None))
    reported = {(1, large, large + 2, 2), (2, None, 5, 2), (3, 6, None, 3), (large, 7, 8, 4), (7, 1, 2, 5), (None, 3, 3, 3)}
    assert run() == reported
    feed_bookings((998, None, None, 2), (999, 4, None, 2))
    feed_check_ins((5, 7, 1), (6, large, 5))  # the first came in time, the second too late
    assert run() == reported - {(7, 1, 2, 5)} | {(998, None, None, 4)}


def test_no_show_timers_read_rows_by_column(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_table_stream(spark, folder, table) for table in ("reservations", "check_info")]
    no_show_timer_stream(*tables, "2026-01-31", f"{scratch}/out", f"{scratch}/checkpoint")
    operators = {r.operatorName for r in spark.read.format("state-metadata").load(f"{scratch}/checkpoint").collect()}
    assert operators == {"transformWithStateInPandasExec"}

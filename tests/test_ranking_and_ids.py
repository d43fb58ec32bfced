"""Range-partitioned global numbering equals a plain single-partition window."""

import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from innkeep.plans.ranking import global_dense_rank
from innkeep.sources.writes import assign_ids


def test_global_dense_rank_equals_window(spark):
    rng = random.Random(7)
    rows = [(i, D(rng.choice([None, rng.randrange(0, 50)]) or 0) if rng.random() > 0.1 else None)
            for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(38,2)")
    got = {r.id: r.rank for r in global_dense_rank(df, "v", "rank", partitions=5).collect()}
    ref = df.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert got == {r.id: r.rank for r in ref.collect()}


def test_assign_ids_are_consecutive_after_existing(spark):
    rng = random.Random(3)
    new = spark.createDataFrame([(rng.randrange(0, 40), f"x{i}") for i in range(200)], "k bigint, payload string")
    existing = spark.createDataFrame([(5,), (17,)], "guest_service_id bigint")
    out = assign_ids(new, existing, "guest_service_id", ["k"]).collect()
    ids = sorted(r.guest_service_id for r in out)
    assert ids == list(range(18, 218))
    by_id = sorted(out, key=lambda r: r.guest_service_id)
    assert [r.k for r in by_id] == sorted(r.k for r in out)


def test_assign_ids_on_empty_table_start_at_one(spark):
    new = spark.createDataFrame([(3,), (1,), (2,)], "k bigint")
    existing = spark.createDataFrame([], "guest_service_id bigint")
    out = assign_ids(new, existing, "guest_service_id", ["k"]).collect()
    assert sorted((r.k, r.guest_service_id) for r in out) == [(1, 1), (2, 2), (3, 3)]


def test_exact_median(spark):
    import statistics

    from innkeep.plans.ranking import exact_median

    rng = random.Random(11)
    for n in (1, 2, 7, 100, 101):
        values = [D(rng.randrange(0, 30)) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v decimal(38,2)")
        assert exact_median(df, "v") == statistics.median(values)
    assert exact_median(spark.createDataFrame([(None,)], "v decimal(38,2)"), "v") is None


def test_assign_ids_are_consecutive_on_many_rows_with_other_columns(spark):
    new = spark.range(200_000).select(
        F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("name"), (F.col("id") % 7).alias("room"))
    existing = spark.createDataFrame([(10,)], "booking_id bigint")
    out = assign_ids(new, existing, "booking_id", ["k"])
    found = out.agg(F.count(F.lit(1)), F.count_distinct("booking_id"), F.min("booking_id"), F.max("booking_id")).first()
    assert tuple(found) == (200_000, 200_000, 11, 200_010)
    before = out.select((F.col("booking_id") + 1).alias("booking_id"), F.col("k").alias("earlier"))
    assert out.join(before, "booking_id").where("earlier > k").count() == 0


def test_ranks_do_not_depend_on_reused_exchanges(spark):
    df = spark.range(50_000).select("id", F.pmod(F.xxhash64("id"), F.lit(20_000)).cast("decimal(38,2)").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_dense_rank(df, "v", "rank", partitions=8)
        expected = df.withColumn("expected", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
        assert got.join(expected.select("id", "expected"), "id").where("rank != expected").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")

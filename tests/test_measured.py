"""Joins that measure before they broadcast."""

from collections import Counter

from innkeep.plans import measured


def test_uneven_join_gives_the_same_by_broadcast_and_by_shuffle(spark, monkeypatch):
    large = [(i, "often" if i % 3 else str(i)) for i in range(30_000)] + [(-1, None), (-2, "unknown")]
    small = [("often", 20_000, "x")] + [(str(i), 1, None if i % 2 else str(i)) for i in range(0, 30_000, 3)]
    found = {key: value for key, _, value in small}
    expected = Counter((i, found.get(key)) for i, key in large)
    large, small = spark.createDataFrame(large, "id int, key string"), spark.createDataFrame(small, "key string, n int, value string")
    for limit in (measured.BROADCAST_BYTES, 0):
        monkeypatch.setattr(measured, "BROADCAST_BYTES", limit)
        out = measured.join_uneven(large, small, "key", "n")
        assert out.columns == ["id", "n", "value"]
        assert Counter((r.id, r.value) for r in out.collect()) == expected


def test_tasks_that_look_for_missing_keys_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(measured, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(measured, "TASK_ROWS", 10)
    rows = spark.range(300).selectExpr("nullif(id % 150, 149) AS k", "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = measured.rows_without_match(rows, spark.range(100).withColumnRenamed("id", "k"), "k")
        assert out.rdd.getNumPartitions() == 41
        assert sorted(r.id for r in out.collect()) == [i for i in range(300) if i % 150 >= 100]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

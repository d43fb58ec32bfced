"""Joins that broadcast the smaller side only after measuring it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 128 << 20
ROW_BYTES = 64
#: A key is frequent if it fills more than this part of all rows; so there are fewer such keys than its inverse.
FREQUENT_PART = 1 / 10_000
#: About so many rows go to one task of those that ``dealt_by_key`` deals.
TASK_ROWS = 1_000_000


def join_measured(large: DataFrame, small: DataFrame, on, how: str = "inner", extra_bytes: Column | None = None) -> DataFrame:
    """Join ``small`` by broadcast while it holds at most ``BROADCAST_BYTES``, else by shuffle.

    A row counts as ``ROW_BYTES`` and ``extra_bytes``, which rows with arrays
    should give. Measuring reads ``small`` once, so pass a materialised table.
    """
    size = F.lit(ROW_BYTES) if extra_bytes is None else F.lit(ROW_BYTES) + extra_bytes
    held = small.agg(F.coalesce(F.sum(size.cast("bigint")), F.lit(0))).first()[0]
    return large.join(F.broadcast(small) if held <= BROADCAST_BYTES else small, on, how)


def dealt_by_key(rows: DataFrame, *keys: str, beside: int = 0) -> DataFrame:
    """``rows`` dealt by ``keys`` to a number of tasks that follows theirs and the ``beside`` that join them; few rows stay as they are.

    Shuffled numbers take a few bytes each but many times that when sorted or
    grouped, so partitions that are merged up to a size in bytes could ask for
    gigabytes in one task.
    """
    parts = (rows.count() + beside) // TASK_ROWS
    return rows.repartition(1 + parts, *keys) if parts else rows


def rows_without_match(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in none of ``others``, by broadcast while these are few, else in tasks of bounded size."""
    if others.count() * ROW_BYTES <= BROADCAST_BYTES:
        return rows.join(F.broadcast(others), key, "left_anti")
    return rows.join(dealt_by_key(others, key, beside=rows.count()), key, "left_anti")


def join_uneven(large: DataFrame, small: DataFrame, key: str, rows: str) -> DataFrame:
    """Left join of ``small``, unique in ``key``, where a few keys may fill much of ``large``.

    ``small[rows]`` says how many rows of ``large`` have the key. Rows of ``small``
    that many others meet are broadcast, of which there are never more than
    10,000; the rest is shuffled. ``key`` itself is left out. Pass a materialised ``small``.
    """
    held, total = small.agg(F.count(F.lit(1)) * 4 * ROW_BYTES, F.sum(rows)).first()
    if held <= BROADCAST_BYTES:
        return large.join(F.broadcast(small), key, "left").drop(key)
    often = F.col(rows) > (total or 0) * FREQUENT_PART
    first = small.where(often).select(F.col(key).alias("_key"), F.struct(*[c for c in small.columns if c != key]).alias("_often"))
    met = large.join(F.broadcast(first), F.col(key) == F.col("_key"), "left")
    # Rows that are served already, or have no key, need no partner and spread by their own values.
    alone = F.col("_often").isNotNull() | F.col(key).isNull()
    met = met.withColumns({"_to": F.when(~alone, F.col(key)), "_spread": F.when(alone, F.xxhash64(*[c for c in large.columns if c != key])).otherwise(0)})
    rest = small.where(~often).select(F.col(key).alias("_to"), F.lit(0).cast("bigint").alias("_spread"),
                                      F.struct(*[c for c in small.columns if c != key]).alias("_rest"))
    out = met.join(rest, ["_to", "_spread"], "left").withColumn("_found", F.coalesce("_often", "_rest"))
    return out.select(*[c for c in large.columns if c != key], "_found.*")

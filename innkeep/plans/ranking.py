"""Global ranking without funnelling every row through one task.

A window with ``orderBy`` and no ``partitionBy`` sorts the whole input in a
single partition. Here the distinct values are range-partitioned, ranked
inside each range, and shifted by the sizes of the earlier ranges; the range
sizes are one row per partition, so broadcasting them is bounded by the
partition count. The partitioned rows are written to the shared checkpoint
folder before they are counted and numbered: range boundaries come from a
sample, and two samplings of the same rows need not agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.plans.storage import cut_lineage


def global_dense_rank(df: DataFrame, value: str, rank_col: str = "rank",
                      descending: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + number of distinct non-NULL values ranked before this one.

    NULL sorts after every value, so NULLs share the rank after the last
    non-NULL value. Equal values always fall in the same range, so ties
    never straddle two partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    distinct = df.select(value).distinct()
    ranged = cut_lineage(distinct.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), "_part").select(
        F.col(value).alias("_value"), (F.col("_local") + F.col("_offset")).cast("int").alias(rank_col)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "left").drop("_value")


def global_row_number(df: DataFrame, order: list, col: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``col``: the 1-based position of each row in ``order`` across the whole DataFrame.

    Rows are range partitioned on ``order``, numbered inside each range and
    shifted by the sizes of the earlier ranges. Ties are numbered in an
    arbitrary but distinct order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(col, (F.col("_local") + F.col("_offset")).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def exact_median(df: DataFrame, value: str):
    """The median of the non-NULL values of ``value`` (mean of the two middle values for an even count).

    The values are numbered in order across range partitions, and only the
    one or two middle rows reach the driver. Returns None without values.
    """
    values = df.select(value).where(F.col(value).isNotNull())
    n = values.count()
    if n == 0:
        return None
    middle = {(n + 1) // 2, (n + 2) // 2}
    numbered = global_row_number(values, [F.col(value).asc()], "_pos")
    picked = [r[value] for r in numbered.where(F.col("_pos").isin(sorted(middle))).collect()]
    if len(middle) == 1:
        return picked[0]
    return (picked[0] + picked[1]) / 2

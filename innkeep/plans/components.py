"""Connected components of a graph held as a DataFrame of edges.

Alternates two rewrites that keep components intact: every node hands its
smallest neighbour to its larger neighbours, then to its smaller ones. The
edges turn into one star per component, centred on the smallest node, within
about log(n) passes even on long chains. Only edges travel, never the pairs of
a group, and every pass is cut off by a checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.plans.storage import cut_lineage


def _pass(edges: DataFrame) -> DataFrame:
    """One pass over edges ``(node, low)`` with ``low < node``."""
    both = edges.union(edges.select("low", "node"))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    handed = both.where("low > node").join(least, "node").select(
        F.col("low").alias("node"), F.least("least", "node").alias("low")
    ).distinct()
    least = handed.groupBy("node").agg(F.min("low").alias("least"))
    return handed.join(least, "node").select(
        F.explode(F.array(F.struct("node", "least"), F.struct(F.col("low").alias("node"), "least"))).alias("e")
    ).select("e.node", F.col("e.least").alias("low")).where("node != low").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node whose component's smallest node is another one.

    Nodes that are missing from the result are their own component. Edges with
    a NULL end link nothing.
    """
    current = cut_lineage(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    )
    seen = None
    while True:
        state = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if state == seen or state[0] == 0:
            return current.select("node", F.col("low").alias("component"))
        seen = state
        current = cut_lineage(_pass(current))

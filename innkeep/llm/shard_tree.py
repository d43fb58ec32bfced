"""Sharding by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions. A document descends from the root:
at each level every child draws a number from the document's id and the child's
name, scaled by the child's weight (the sum of its shards), and the best draw
wins. A change of weight therefore moves documents only into or out of the
subtree whose weight changed, and a region that is added takes documents into
itself and moves none between the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rack = Sequence[float]
Region = Sequence[Rack]

BUCKET_ROWS = 50_000


def even_tree(shards: int, per_rack: int = 4, racks: int = 3) -> list[list[list[float]]]:
    """A tree of equal shards, filled rack by rack and region by region."""
    full = [[1.0] * min(per_rack, shards - at) for at in range(0, shards, per_rack)]
    return [full[at : at + racks] for at in range(0, len(full), racks)]


def _draw(key: Column, children: list[tuple[str, float, int]]) -> Column:
    """The value of the child that wins the weighted draw; children are (name, weight, value)."""
    def score(name: str, weight: float) -> Column:
        part = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return -F.log(part) / F.lit(float(weight))

    return F.array_min(F.array(*[F.struct(score(n, w).alias("score"), F.lit(v).alias("value")) for n, w, v in children])).getField("value")


def _choose(by: Column, options: list[Column]) -> Column:
    out = F.when(by == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        out = out.when(by == i, option)
    return out


def shard_of(docs: DataFrame, key: str, tree: Sequence[Region], name: str = "shard") -> DataFrame:
    """Add ``name``: the number of the shard, counted through the tree, that ``key`` descends to.

    Shards of weight 0 or less get nothing. A NULL key descends like any other
    value, so rows without a key share a shard.
    """
    # Each level is a column of its own, so that its draw is worked out once.
    weigh = lambda node: node if isinstance(node, (int, float)) else sum(weigh(x) for x in node)
    alive = lambda prefix, nodes: [(f"{prefix}/{i}", weigh(x), i) for i, x in enumerate(nodes) if weigh(x) > 0]
    region, rack, shard = (f"_{name}_{level}" for level in ("region", "rack", "shard"))
    first, starts = 0, []
    for r in tree:
        starts.append([])
        for k in r:
            starts[-1].append(first)
            first += len(k)
    empty = F.lit(None).cast("int")
    out = docs.withColumn(region, _draw(F.col(key), alive("", tree)))
    out = out.withColumn(rack, _choose(F.col(region), [
        _draw(F.col(key), alive(f"/{i}", r)) if weigh(r) > 0 else empty for i, r in enumerate(tree)]))
    out = out.withColumn(shard, _choose(F.col(region), [_choose(F.col(rack), [
        _draw(F.col(key), [(n, w, starts[i][j] + v) for n, w, v in alive(f"/{i}/{j}", k)]) if weigh(k) > 0 else empty
        for j, k in enumerate(r)]) for i, r in enumerate(tree)]))
    return out.withColumn(name, F.col(shard)).drop(region, rack, shard)


def number_in_shards(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Add ``slot``: the row's place in its shard, without gaps from 0.

    A shard's rows are dealt into hash buckets of about ``BUCKET_ROWS`` rows,
    numbered there by ``order``, and shifted by the sizes of the buckets before.
    """
    buckets = 1 + rows.count() // BUCKET_ROWS
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(*order))
    return dealt.withColumn("_local", local).join(shifts, [shard, "_bucket"]).withColumn(
        slot, F.col("_before") + F.col("_local") - 1).drop("_bucket", "_local", "_before")

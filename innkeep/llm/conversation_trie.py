"""The prefix trie of conversations, for reusing what conversations have in common.

Identical conversations collapse into one weighted sequence with the list of
conversations that end there. Sequences that are proper prefixes of others drop
out by an anti-join; the others are the leaves of the trie. Everything a node
tells is then a sum over the weighted sequences that pass through it.

A prefix is known by 128 bits that combine hashes of its turns and their
places, so texts are hashed before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.plans.measured import join_measured, join_uneven
from innkeep.plans.storage import new_output_dir, write_and_read

_ROOT = "0" * 32


def _name(first: Column, second: Column) -> Column:
    return F.concat(*[F.lpad(F.hex(k), 16, "0") for k in (first, second)])


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, n_chars)`` for every turn: the prefix that ends with it and the one before."""
    said = turns.select("conv_id", "turn", F.length("text").cast("bigint").alias("n_chars"), F.xxhash64("role", "text").alias("h1"),
                        F.xxhash64(F.lit("second"), "text", "role").alias("h2"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    placed = said.withColumn("depth", F.row_number().over(order).cast("bigint")).withColumns(
        {"h1": F.xxhash64("h1", "depth"), "h2": F.xxhash64("h2", "depth")})
    up_to_here = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.withColumns({"k1": F.bit_xor("h1").over(up_to_here), "k2": F.bit_xor("h2").over(up_to_here)})
    return keyed.select("conv_id", "depth", _name(F.col("k1"), F.col("k2")).alias("node"),
                        F.when(F.col("depth") == 1, _ROOT).otherwise(
                            _name(F.col("k1").bitwiseXOR(F.col("h1")), F.col("k2").bitwiseXOR(F.col("h2")))).alias("parent"), "n_chars")


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the comma-joined ids, in order, of the conversations that end at each node.

    A digest reads its list in order, so each node's list passes through one task, but as a stream: no list is ever held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            rows = zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist())
            for name, group in groupby(rows, key=lambda row: row[0]):
                listed = ",".join(str(conv) for _, conv in group).encode()
                if name == node:
                    digest.update(b"," + listed)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(listed)
            yield _named(done)
        if node is not None:
            yield _named([(node, digest.hexdigest())])

    def _named(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(run, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``: the smallest id among
    the conversations that begin this way, the number of turns, the same id of the beginning one turn shorter (NULL for the
    root, which has no turns), how many conversations begin this way, the longer beginnings by one turn, the sequences in its
    subtree that no conversation continues, the characters of last turns in its subtree that need not be processed again, and
    the digest of the ids of the conversations that end here.

    Turns are ordered by ``turn``, NULL first, equal ones by their content. NULL role and text count as empty. Rows without a
    conversation are left out. ``conversations`` lists ids that may have no turn; these end at the root. Other columns are
    ignored; without any conversation the result is empty.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    paths = write_and_read(prefixes(turns), new_output_dir(spark, "conversation-paths"))
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("length"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(_ROOT).alias("node"), F.lit(0).cast("bigint").alias("length"))
        ends = ends.union(silent).groupBy("conv_id").agg(F.max_by("node", "length").alias("node"), F.max("length").alias("length"))
    ends = write_and_read(ends, new_output_dir(spark, "conversation-ends"))

    sequences = ends.groupBy("node", "length").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("conv_id"))
    sequences = write_and_read(sequences, new_output_dir(spark, "conversation-sequences"))
    weights = sequences.select("conv_id", "copies", "length")
    start = weights.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(_ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
                           F.lit(0).cast("bigint").alias("n_chars"), "copies", "length")
    distinct = join_measured(paths, weights, "conv_id").union(start.select("conv_id", "depth", "node", "parent", "n_chars", "copies", "length"))
    continued = distinct.where("depth < length").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    leaves = write_and_read(leaves, new_output_dir(spark, "conversation-leaves"))
    distinct = join_measured(distinct, leaves, "conv_id", "left")

    nodes = distinct.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("n_chars").alias("n_chars"),
        F.sum("copies").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("keeper"))
    nodes = write_and_read(nodes, new_output_dir(spark, "conversation-nodes"))

    # Each node is kept by one leaf below it. Summing what a leaf keeps from its end upwards, then over leaves, counts every node
    # of a subtree once.
    none = F.lit(0).cast("bigint")
    kept = nodes.select(F.col("keeper").alias("conv_id"), "depth", F.lit(None).cast("string").alias("node"),
                        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    from_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    passed = distinct.where("leaf = 1").select("conv_id", "depth", "node", none.alias("saved")).union(kept)
    passed = passed.withColumn("saved", F.sum("saved").over(from_end)).where("node IS NOT NULL").select("node", "saved", none.alias("children"))
    children = nodes.where("parent IS NOT NULL").select(F.col("parent").alias("node"), none.alias("saved"), F.lit(1).cast("bigint").alias("children"))
    sums = passed.union(children).groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("children").alias("n_children"))

    told = nodes.join(sums, "node").join(end_digests(ends), "node", "left")
    told = write_and_read(told, new_output_dir(spark, "conversation-trie"))
    parents = told.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    above = join_uneven(told.select("conv_id", "depth", "parent", "n_convs", F.col("n_children").alias("below"), "n_leaves", "saved_tokens", "ends_sha256"),
                        parents, "parent", "n_children")
    nothing = hashlib.sha256(b"").hexdigest()
    return above.select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("below").alias("n_children"), "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))

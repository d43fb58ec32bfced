"""Mixing the sources of a corpus to target weights, by hash-threshold histograms.

Every document has a fixed random place between 0 and 2**60. A source takes its
documents whole as often as its target allows, and the rest of the target from
the documents placed below a threshold. The threshold comes from histograms of
words by source and hash range: the range in which the running total passes
the budget is split again, the others never, until it holds hardly a document.
Nothing is sorted, and thresholds nest: a larger budget keeps what a smaller took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.plans.measured import join_measured
from innkeep.plans.storage import cut_lineage

PLACE_BITS = 60
LEVEL_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: int) -> DataFrame:
    """``(source, source_size, target)``: the words that each source gives to the mix.

    Sources in code point order, NULL last, take the weights in turn. The targets
    add up to ``budget`` times all words; none passes ``max_repeats`` times its
    source, and what is cut off goes to the others by weight. One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    most = F.col("source_size") * max_repeats
    every = Window.partitionBy()
    fuller = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    # If the sources before this one are full, the rest share what is left; the largest such level is the true one.
    level = (F.sum("source_size").over(every) * budget - F.coalesce(F.sum(most).over(fuller), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0)))
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least(most.cast("double"), F.max("level").over(every) * F.col("weight")).alias("target"))


def _thresholds(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """``(name, source_size, target, repeats, below)``: whole repeats, and the place below which one more is taken."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = cut_lineage(targets.withColumn("repeats", repeats).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), "source_size", "target", "repeats",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("left"), F.lit(0).cast("bigint").alias("below")))
    for bits in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = join_measured(placed, cuts.select("name", "below"), "name").where(
            F.shiftright("place", bits + LEVEL_BITS) == F.shiftright("below", bits + LEVEL_BITS))
        bins = inside.groupBy("name", F.shiftright("place", bits).alias("bin")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("name").orderBy("bin"))
        passed = bins.withColumn("running", running).join(cuts, "name").where("running > left").groupBy("name").agg(
            F.min(F.struct("bin", "running", "words")).alias("edge"))
        # In the last, finest range, the nearer side of the budget wins.
        over = F.when((F.lit(bits) == 0) & (F.col("edge.running") - F.col("left") < F.col("edge.words") / 2), 1).otherwise(0)
        cuts = cut_lineage(cuts.join(passed, "name", "left").select(
            "name", "source_size", "target", "repeats",
            F.coalesce(F.col("left") - (F.col("edge.running") - F.col("edge.words")), "left").alias("left"),
            F.coalesce(F.shiftleft(F.col("edge.bin") + over, bits), "below").alias("below")))
    return cuts.drop("left")


def _place(id_col: str, text_col: str) -> Column:
    """A document's fixed random place, a number of ``PLACE_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col, text_col), 64 - PLACE_BITS)


def _name(source_col: str) -> Column:
    """A source's name as a join key; NULL gets a name that no other source has."""
    return F.coalesce(F.concat(F.lit("="), source_col), F.lit(""))


def _times() -> Column:
    return F.col("repeats") + F.when(F.col("place") < F.col("below"), 1).otherwise(0)


def _placed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    words = F.size(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)))
    return cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), _name(source_col).alias("name"),
        F.when(F.col(text_col).isNull(), 0).otherwise(words).cast("bigint").alias("size"),
        _place(id_col, text_col).alias("place")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``(doc_id, size, source_size, target, taken)`` per row, sizes in
    words; ``taken`` is a multiple of ``size``, at most ``max_repeats`` times. A
    NULL text has size 0, a NULL source is a source of its own. Places depend on
    id and text only, so reruns agree, and rows that repeat both go together.
    """
    placed = _placed(docs, id_col, text_col, source_col)
    cuts = _thresholds(placed, source_targets(placed, weights, budget, max_repeats))
    return join_measured(placed, cuts, "name").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).cast("bigint").alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: each left out, taken once, or repeated."""
    placed = _placed(docs, id_col, text_col, source_col)
    cuts = _thresholds(placed, source_targets(placed, weights, budget, max_repeats))
    rows = docs.select(F.struct("*").alias("row"), _name(source_col).alias("name"), _place(id_col, text_col).alias("place"))
    taken = join_measured(rows, cuts.select("name", "repeats", "below"), "name")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), _times().cast("int")))).select("row.*")

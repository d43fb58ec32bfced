"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.plans.measured import join_measured
from innkeep.plans.storage import cut_lineage

_PLACES = 1 << 30


def _place(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(_PLACES))


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` of the rows, all of them if they are fewer, the same ones in every run."""
    n = rows.count()
    return rows if n <= most else rows.where(_place(id_col) < int(_PLACES * most / n))


def sample_with_all_groups(rows: DataFrame, id_col: str, group_col: str, most: int, least: int) -> DataFrame:
    """Like ``bounded_sample``, but with about ``least`` rows of every group that would get fewer, or all it has."""
    sizes = cut_lineage(rows.groupBy(F.col(group_col).alias("_group")).agg(F.count(F.lit(1)).alias("_n")))
    n = sizes.agg(F.sum("_n")).first()[0] or 1
    share = F.greatest(F.lit(most / n), F.lit(least) / F.col("_n"))
    return join_measured(rows, sizes, F.col(group_col) == F.col("_group")).where(
        _place(id_col) < share * _PLACES).select(rows.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int) -> DataFrame:
    """``(text, label)`` of about ``most`` documents that have a label; the sample alone travels to the documents."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
    known = bounded_sample(known.groupBy("doc_id").agg(F.max(label_col).alias("label")), "doc_id", most)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")

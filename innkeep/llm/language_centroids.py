"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its hashed character n-grams. Each
language has a few centroids, found by clustering its sample, since a language
appears in several registers. The centroid with the largest cosine names the
language; a text further from it than nearly all of the sample is marked as
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.samples import sample_with_all_groups
from innkeep.llm.words import text_slices, token_bytes, whole_ngrams

TABLE_BITS = 12
NGRAMS = (1, 2, 3)
CENTROIDS = 4
STEPS = 10
SAMPLE_DOCS = 6000
#: A language too rare to get this many texts of the sample gets them on top.
LEAST_DOCS = 50
#: Part of the sample that may lie further out than the accepted distance.
OUTSIDE = 0.001


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Texts by hashed n-grams of bytes, in lower case and without ASCII punctuation."""
    data, offsets = token_bytes(texts)
    counts = np.zeros(len(texts) << TABLE_BITS)
    value = np.zeros(len(data), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        value = value[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :]
        if n in NGRAMS and len(value):
            place = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
            at, text = whole_ngrams(offsets, n)
            counts += np.bincount((text << TABLE_BITS) + place[at], minlength=len(counts))
    return counts.reshape(len(texts), -1).astype(np.float32)


class Model(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.log1p(counts) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit(counts: np.ndarray, languages: np.ndarray, seed: int = 0) -> Model:
    """Cluster each language's texts on the unit sphere."""
    rng = np.random.default_rng(seed)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    centroids, names, least = [], [], []
    for language in sorted(set(languages)):
        own = _vectors(counts[languages == language], idf)
        centre = own[rng.choice(len(own), min(CENTROIDS, len(own)), replace=False)]
        for _ in range(STEPS):
            nearest = (own @ centre.T).argmax(axis=1)
            sums = np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else centre[k] for k in range(len(centre))])
            centre = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        near = own @ centre.T
        centroids.append(centre)
        names += [language] * len(centre)
        least += [float(np.quantile(near.max(axis=1), OUTSIDE))] * len(centre)
    return Model(idf, np.concatenate(centroids), names, np.array(least))


def identify_language(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` per row of ``docs``.

    Centroids are fitted on about ``sample_docs`` rows of ``known``, a table like
    ``docs`` whose language is not NULL; each language has texts among them,
    however rare it is. ``score`` is the cosine to the nearest
    centroid. A text that is NULL or has no letter is ``und`` with score 0, as
    is every text if nothing is known; ``rejected`` marks these, and texts that
    lie further out than nearly all of their language's sample.
    """
    known = known.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = sample_with_all_groups(known, "id", "lang", sample_docs, LEAST_DOCS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts = ngram_counts(part["text"])
            place = [np.flatnonzero(c).astype(np.int32) for c in counts]
            n = [c[p] for c, p in zip(counts, place)]
            yield pa.RecordBatch.from_arrays(
                [part["lang"], pa.array(place, pa.list_(pa.int32())), pa.array(n, pa.list_(pa.float32()))], ["lang", "place", "n"])

    found = sample.select("text", "lang").mapInArrow(count, "lang string, place array<int>, n array<float>").toArrow()
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    if not found.num_rows:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    counts = np.zeros((found.num_rows, 1 << TABLE_BITS), np.float32)
    for row, place, n in zip(counts, found["place"], found["n"]):
        row[np.asarray(place.values)] = np.asarray(n.values)
    shared = docs.sparkSession.sparkContext.broadcast(fit(counts, np.array(found["lang"].to_pylist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            near = _vectors(ngram_counts(part["text"]), model.idf) @ model.centroids.T
            best = near.argmax(axis=1)
            score = np.clip(near[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["letters"], pa.array([model.languages[b] for b in best]), pa.array(score),
                 pa.array(score < model.least[best])], ["doc_id", "letters", "lang_pred", "score", "rejected"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("letters", letters).mapInArrow(
        run, "doc_id bigint, letters boolean, lang_pred string, score double, rejected boolean").select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), (F.col("rejected") | ~F.col("letters")).alias("rejected"))

"""Text quality by supervised subword embeddings.

Words and character n-grams (blanks included, so that word edges show) hash
into one table of learned vectors. A document is the average of its vectors,
and a softmax layer turns that into class probabilities. Stochastic gradient
descent fits both on a bounded sample. For scoring, the output layer is folded
into the table: averaging one number per feature gives the same result as
averaging vectors, so whole texts are scored at the speed of hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.samples import labelled_texts
from innkeep.llm.words import find_words, hash_words, text_bytes, text_slices, whole_ngrams

TABLE_BITS = 17
NGRAMS = (3, 4)
WIDTH = 8
EPOCHS = 6
RATE = 4.0
SAMPLE_DOCS = 6000
#: Stands for a word that repeats the one before.
_AGAIN = np.uint64(0x5DEECE66D1234567)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(table row, where each text's begin)`` for the words, then for each length of n-gram."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    text = words.text_of_word()
    hashes[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])] = _AGAIN
    yield (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32), words.first
    value = data.astype(np.uint32)
    for n in range(2, max(NGRAMS) + 1):
        value = value[:-1] * np.uint32(0x01000193) + data[n - 1 :] if len(value) > 1 else value[:0]
        if n in NGRAMS:
            rows = ((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)).astype(np.int32)
            yield rows[whole_ngrams(offsets, n)[0]], np.append(0, np.cumsum(np.maximum(np.diff(offsets) - n + 1, 0)))


def _counted(sample: DataFrame) -> DataFrame:
    """``(label, rows, counts)``: the distinct features of each labelled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = list(features(part["text"]))
            rows, counts = [], []
            for i in range(part.num_rows):
                own = np.unique(np.concatenate([r[f[i] : f[i + 1]] for r, f in found]), return_counts=True)
                rows.append(own[0])
                counts.append(own[1].astype(np.int32))
            yield pa.RecordBatch.from_arrays([part["label"], pa.array(rows, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["label", "rows", "counts"])

    return sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(
        run, "label int, rows array<int>, counts array<int>")


def fit(labels: np.ndarray, rows: list[np.ndarray], counts: list[np.ndarray], seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax; returns each table row's part of the log-odds of label 1, and the constant."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << TABLE_BITS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)):
            rate = RATE * (1 - done / steps)
            done += 1
            if not len(rows[i]):
                continue
            share = (counts[i] / counts[i].sum()).astype(np.float32)
            hidden = share @ table[rows[i]]
            odds = np.exp((z := hidden @ out + bias) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = out @ error
            out -= rate * 0.1 * np.outer(hidden, error)
            bias -= rate * 0.01 * error
            table[rows[i]] -= rate * np.minimum(share * len(share), 8)[:, None] * back / np.sqrt(len(share)) * 0.1
    return (table @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``(doc_id, score)`` per row: the probability of label 1, learned from ``labels`` (doc_id, label).

    Fits on about ``sample_docs`` labelled documents; all are scored whole. NULL
    and empty texts get the score of an unknown text. Without any usable label
    every score is 0.5.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sample = _counted(labelled_texts(docs, labels, label_col, sample_docs)).toArrow()
    known = np.clip(np.asarray(sample["label"]), 0, 1)
    lists = [[np.asarray(x.values) for x in sample[c]] for c in ("rows", "counts")]
    shared = docs.sparkSession.sparkContext.broadcast(fit(known, *lists) if len(known) else (np.zeros(1 << TABLE_BITS, np.float32), 0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value
        for part in text_slices(batches):
            total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for rows, first in features(part["text"]):
                sums = np.append(0.0, np.cumsum(table[rows], dtype=np.float64))
                total += sums[first[1:]] - sums[first[:-1]]
                count += np.diff(first)
            score = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score)], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id bigint, score double")

"""Removal of word sequences that occur more than once in a corpus.

A window is ``window`` consecutive words. Its minimiser is the smallest hash
among its runs of ``anchor`` words, so equal windows have equal minimisers,
and most neighbouring windows share one. Consecutive windows with one
minimiser travel as one packed string to the bucket of that minimiser, where
sorting counts the windows exactly:

1. Minimisers are counted over the corpus; a window whose minimiser stands at
   one place only is unique and does not travel.
2. The other windows travel packed. Equal strings are merged with their count
   on the way. Windows of a very frequent minimiser travel one by one, each to
   the bucket of its own hash, so that a passage which many documents share
   collapses into few rows, and its many different surroundings spread.
3. In each bucket words become numbers, and ranks of word sequences of doubling
   length order all windows.
4. Repeated windows return to their texts as spans of words to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import find_words, hash_ngrams, hash_words, text_bytes, text_slices
from innkeep.plans.measured import join_measured
from innkeep.plans.storage import cut_lineage

BUCKET_PLACES = 20_000
#: A minimiser that stands at more places than this is very frequent. No bucket gets more strings for one minimiser, however large the corpus.
FREQUENT_PLACES = 1_000


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` of every ``width`` neighbours, by combining spans of doubling width."""
    span = 1
    while 2 * span <= width:
        values = least(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return least(values[: len(values) - rest], values[rest:]) if rest else values


def minimisers(hashes: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``anchor`` words, and each window's minimiser (0 where no window of one text starts)."""
    runs = hash_ngrams(hashes, anchor) | np.uint64(1)
    if len(hashes) < window:
        return runs, np.zeros(0, np.uint64)
    least = _sliding(runs, window - anchor + 1, np.minimum)
    room = np.repeat(first[1:], np.diff(first))[: len(least)] - np.arange(len(least))
    return runs, np.where(room >= window, least, np.uint64(0))


def _minimiser_places(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``(key, minimiser, places)``: at how many places of each text a minimiser stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part["text"])
            words = find_words(data, offsets)
            runs, least = minimisers(hash_words(data, words), words.first, window, anchor)
            if not len(least):
                continue
            width = window - anchor + 1
            edge = np.zeros(width - 1, np.uint64)
            stands = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == runs)
            found = pd.DataFrame({"text": words.text_of_word()[stands], "minimiser": runs[stands].view(np.int64)})
            found = found.groupby(["text", "minimiser"], sort=False).size().reset_index(name="places")
            yield pa.RecordBatch.from_arrays(
                [part["key"].take(pa.array(found["text"])), pa.array(found["minimiser"]), pa.array(found["places"])],
                ["key", "minimiser", "places"])

    return docs.mapInArrow(run, "key binary, minimiser bigint, places bigint")


def _packed_windows(docs: DataFrame, window: int, anchor: int, buckets: int) -> DataFrame:
    """``(bucket, id, packed, key, start)``: neighbouring windows with one listed minimiser as one string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part["text"])
            words = find_words(data, offsets)
            _, least = minimisers(hash_words(data, words), words.first, window, anchor)
            out: dict[str, list] = {"bucket": [], "id": [], "packed": [], "key": [], "start": []}
            shared, frequent, keys = part["shared"], part["frequent"], part["key"].to_pylist()
            for i, key in enumerate(keys):
                lo, hi = words.first[i], words.first[i + 1] - window + 1
                own = least[lo:hi].view(np.int64)
                alone = np.isin(own, np.asarray(frequent[i].values))
                wanted = alone | np.isin(own, np.asarray(shared[i].values))
                new = np.ones(len(own) + 1, bool)
                new[1:-1] = (own[1:] != own[:-1]) | alone[1:]
                starts = np.flatnonzero(new)
                tokens = data[offsets[i] : offsets[i + 1]].tobytes().split()
                for a, b in zip(starts[:-1], starts[1:]):
                    if wanted[a]:
                        packed = b" ".join(tokens[a : b + window - 1])
                        name = hashlib.blake2b(packed, digest_size=16).digest()
                        place = int.from_bytes(name[:6], "big") if alone[a] else int(own[a])
                        for column, value in zip(out.values(), (place % buckets, name, packed, key, int(a))):
                            column.append(value)
            types = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    return docs.mapInArrow(run, "bucket int, id binary, packed binary, key binary, start bigint")


def repeated_windows(strings: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each string, the word numbers where a window starts that occurs twice or more.

    ``copies`` says how often each string occurs. Sorting is exact: sequences
    get equal ranks only if all their words are equal.
    """
    split = [s.split() for s in strings]
    sizes = np.array([len(s) for s in split])
    first = np.append(0, np.cumsum(sizes))
    word, _ = pd.factorize(np.fromiter((w for s in split for w in s), object, first[-1]))
    rank, span = word.astype(np.int64), 1
    while span < window:
        step = min(span, window - span)
        pair = rank[: len(rank) - step] * (len(word) + 1) + rank[step:]
        rank, span = np.unique(pair, return_inverse=True)[1], span + step
    owner = np.repeat(np.arange(len(strings)), sizes)[: len(rank)]
    starts = np.flatnonzero(first[owner + 1] - np.arange(len(rank)) >= window)
    total = np.bincount(rank[starts], weights=copies[owner[starts]])
    starts = starts[total[rank[starts]] >= 2]
    cuts = np.searchsorted(starts, first)
    return [starts[a:b] - f for a, b, f in zip(cuts, cuts[1:], first)]


def _count_in_buckets(packed: DataFrame, window: int) -> DataFrame:
    """``(id, spans)``: the stretches of words that repeated windows of a packed string cover."""

    def count(group: pa.Table) -> pa.Table:
        strings = group["packed"].to_pylist()
        ids, spans = [], []
        for name, starts in zip(group["id"].to_pylist(), repeated_windows(strings, np.asarray(group["copies"]), window)):
            if len(starts):
                cut = np.flatnonzero(np.diff(starts) > window) + 1
                ids.append(name)
                spans.append([{"lo": int(s[0]), "hi": int(s[-1]) + window} for s in np.split(starts, cut)])
        kind = pa.list_(pa.struct([("lo", pa.int64()), ("hi", pa.int64())]))
        return pa.table({"id": pa.array(ids, pa.binary()), "spans": pa.array(spans, kind)})

    merged = packed.groupBy("bucket", "id").agg(F.max("packed").alias("packed"), F.count(F.lit(1)).alias("copies"))
    return merged.groupBy("bucket").applyInArrow(count, "id binary, spans array<struct<lo: bigint, hi: bigint>>")


def _without_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` from texts and the spans to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                tokens = (text or "").encode().split()
                stays = np.ones(len(tokens), bool)
                for span in spans or ():
                    stays[span["lo"] : span["hi"]] = False
                left = tokens if stays.all() else [t for t, s in zip(tokens, stays) if s]
                n_words.append(len(tokens))
                n_removed.append(len(tokens) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                             anchor: int = 8) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that starts at another place too.

    The other place may be in the same document or overlap the first. All
    windows are judged on the input. Returns ``(doc_id, n_words, n_removed,
    kept_text)`` per row, the kept words joined by one space. A NULL, empty or
    blank text has no words; texts under ``window`` words stay whole. A text that
    several rows repeat is removed from all of them. Ids are only carried along,
    and other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("key", F.unhex(F.md5("text")))
    texts = docs.where("text IS NOT NULL").select("key", "text")

    places = cut_lineage(_minimiser_places(texts, window, anchor))
    shared = places.groupBy("minimiser").agg(F.sum("places").alias("n")).where("n > 1").select(
        "minimiser", (F.col("n") > FREQUENT_PLACES).alias("often"))
    marks = cut_lineage(places.select("key", "minimiser").join(shared, "minimiser").groupBy("key").agg(
        F.collect_set(F.when(~F.col("often"), F.col("minimiser"))).alias("shared"),
        F.collect_set(F.when(F.col("often"), F.col("minimiser"))).alias("frequent")))

    travelling = marks.agg(F.coalesce(F.sum(F.size("shared") + F.size("frequent")), F.lit(0))).first()[0]
    packed = _packed_windows(join_measured(
        texts, marks, "key", extra_bytes=8 * (F.size("shared") + F.size("frequent"))), window, anchor, 1 + travelling // BUCKET_PLACES)
    repeated = _count_in_buckets(packed, window)
    shift = F.transform("spans", lambda s: F.struct((s.lo + F.col("start")).alias("lo"), (s.hi + F.col("start")).alias("hi")))
    spans = packed.select("id", "key", "start").distinct().join(repeated, "id").select("key", shift.alias("spans"))
    spans = cut_lineage(spans.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return _without_spans(join_measured(docs, spans, "key", "left", 40 * F.size("spans")))

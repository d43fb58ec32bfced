"""Finding benchmark items in documents by greedy string tiling.

Runs of ``shortest`` tokens that a document shares with an item are the seeds;
documents without seeds are done at once. For the others the longest common
runs of tokens not yet marked are marked again and again, found by running
Karp-Rabin hashes of that length over both texts. The marked runs are the tiles.
They may stand in any order, so a passage whose sentences were moved still
covers its item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import find_words, hash_ngrams, hash_words, text_slices, token_bytes, whole_ngrams
from innkeep.plans.measured import join_measured
from innkeep.plans.storage import cut_lineage

#: Characters of benchmark text that tasks hold at once; a larger benchmark is searched for part by part.
PART_CHARS = 8_000_000
_BASE = 0x5851F42D4C957F2D


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case tokens of all texts, and where each text's begin; ASCII punctuation separates."""
    data, offsets = token_bytes(texts)
    words = find_words(data, offsets)
    return hash_words(data, words), words.first


def _running(values: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hashes of all runs of ``length`` free tokens, and where they start."""
    total = np.zeros(len(values) - length + 1, np.uint64)
    span, done = values.copy(), 0
    size = 1
    while done < length:  # adds spans of doubling length, one per bit of the length
        if length & size:
            total = total * np.uint64(pow(_BASE, size, 1 << 64)) + span[done : done + len(total)]
            done += size
        if 2 * size <= length:
            span = span[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + span[size:]
        size *= 2
    taken = np.append(0, np.cumsum(~free))
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    return total[starts], starts


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(start in text, start in item, length)`` of each tile, the longest first."""
    free = [np.ones(len(text), bool), np.ones(len(item), bool)]
    tiles: list[tuple[int, int, int]] = []

    def common(length: int) -> list[tuple[int, int]]:
        a, at = _running(text, free[0], length)
        b, bt = _running(item, free[1], length)
        order = np.argsort(a, kind="stable")
        place = np.searchsorted(a[order], b)
        hit = place < len(a)
        hit[hit] = a[order[place[hit]]] == b[hit]
        return list(zip(at[order[place[hit]]].tolist(), bt[hit].tolist()))

    high = min(len(text), len(item))
    while high >= shortest:
        low, found = shortest, common(shortest)
        if not found:
            break
        while low < high:  # a common run of some length contains one of each smaller length
            middle = (low + high + 1) // 2
            if runs := common(middle):
                low, found = middle, runs
            else:
                high = middle - 1
        for i, j in found:
            if free[0][i : i + low].all() and free[1][j : j + low].all():
                free[0][i : i + low] = free[1][j : j + low] = False
                tiles.append((i, j, low))
    return tiles


def _short_items(item_tokens: np.ndarray, item_first: np.ndarray, shortest: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, sorted hashes, item of each)`` for every length under ``shortest`` that items have."""
    sizes, found = np.diff(item_first), []
    for n in range(1, shortest):
        items = np.flatnonzero(sizes == n)
        if len(items):
            whole = hash_ngrams(item_tokens, n)[item_first[items]]
            order = np.argsort(whole, kind="stable")
            found.append((n, whole[order], items[order]))
    return found


def _whole_matches(hashes: np.ndarray, first: np.ndarray, short: list[tuple[int, np.ndarray, np.ndarray]]):
    """``(text, item, length)`` of every short item that stands whole in a text."""
    for n, whole, items in short:
        at, text = whole_ngrams(first, n)
        grams = hash_ngrams(hashes, n)[at]
        lo = np.searchsorted(whole, grams)
        hit = np.flatnonzero(whole[np.minimum(lo, len(whole) - 1)] == grams)
        for row, place in np.unique(np.stack([text[hit], lo[hit]]), axis=1).T.tolist():
            for item in items[place : np.searchsorted(whole, whole[place], "right")].tolist():
                yield row, item, n


def _search(docs: DataFrame, items: DataFrame, shortest: int, coverage: float) -> DataFrame:
    """Tile all documents with one part of the benchmark, which every task gets whole."""
    part = items.toArrow().combine_chunks()
    ids = part["item_id"].to_pylist()
    item_tokens, item_first = tokens(part["text"].combine_chunks() if len(ids) else pa.array([], pa.string()))
    at, owner = whole_ngrams(item_first, shortest)
    seeds = hash_ngrams(item_tokens, shortest)[at]
    order = np.argsort(seeds, kind="stable")
    shared = docs.sparkSession.sparkContext.broadcast(
        (ids, item_tokens, item_first, seeds[order], owner[order], (at - item_first[owner])[order], _short_items(item_tokens, item_first, shortest)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, item_tokens, item_first, seeds, owner, place, short = shared.value
        for part in text_slices(batches):
            hashes, first = tokens(part["text"])
            at, text = whole_ngrams(first, shortest)
            grams = hash_ngrams(hashes, shortest)[at]
            lo, hi = np.searchsorted(seeds, grams), np.searchsorted(seeds, grams, "right")
            hits = np.flatnonzero(hi > lo)
            out = {"row": [], "item_id": [], "coverage": [], "tiles": [], "longest": []}
            for row in np.unique(text[hits]).tolist():
                own = hits[text[hits] == row]
                seed = np.concatenate([np.arange(lo[h], hi[h]) for h in own])
                # Runs outside the seeds cannot match: the stretches that seeds cover are enough, kept apart by a 0.
                covered = np.zeros(first[row + 1] - first[row] + 1, bool)
                for h in own:
                    covered[at[h] - first[row] : at[h] - first[row] + shortest] = True
                kept = np.flatnonzero(covered | np.append(False, covered[:-1]))
                near = np.where(covered, np.append(hashes[first[row] : first[row + 1]], np.uint64(0)), np.uint64(0))[kept]
                for number in np.unique(owner[seed]).tolist():
                    size = item_first[number + 1] - item_first[number]
                    reach = np.zeros(size, bool)
                    for j in np.unique(place[seed[owner[seed] == number]]):
                        reach[j : j + shortest] = True
                    if reach.sum() < coverage * size:
                        continue
                    tiles = greedy_tiles(near, item_tokens[item_first[number] : item_first[number + 1]], shortest)
                    part_covered = sum(t[2] for t in tiles) / size
                    if part_covered >= coverage:
                        for column, value in zip(out.values(), (row, ids[number], part_covered, len(tiles), tiles[0][2])):
                            column.append(value)
            for row, number, size in _whole_matches(hashes, first, short):
                for column, value in zip(out.values(), (row, ids[number], 1.0, 1, size)):
                    column.append(value)
            rows = part["doc_id"].take(pa.array(out.pop("row"), pa.int64()))
            kinds = (pa.int64(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([rows, *(pa.array(v, k) for v, k in zip(out.values(), kinds))], ["doc_id", *out])

    return docs.mapInArrow(run, "doc_id bigint, item_id bigint, coverage double, tiles int, longest int")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", shortest: int = 5,
                         coverage: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles, longest)`` for every document and item it gives away.

    ``coverage`` is the part of the item's tokens in tiles of at least
    ``shortest`` tokens. Case and ASCII punctuation are ignored. An item under
    ``shortest`` tokens is found where it stands whole. NULL and empty texts on
    either side are never found. Rows that repeat come back as often as they stand in
    ``docs``; items that repeat are each reported.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(item_text_col).alias("text"))
    items = items.where("text IS NOT NULL")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + chars // PART_CHARS
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        one = _search(docs, own, shortest, coverage)
        found = one if found is None else found.union(one)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", shortest: int = 5, **search) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text gives no benchmark item away.

    An item under ``shortest`` tokens, such as a one-word answer, gives nothing away: clean texts hold it too.
    """
    mark = F.xxhash64(F.col(text_col))
    texts = docs.select(mark.alias("_text"), F.col(text_col).alias("text"))
    found = find_benchmark_items(texts, benchmark, "_text", "text", shortest=shortest, **search)
    found = cut_lineage(found.where(F.col("longest") >= shortest).select(F.col("doc_id").alias("_text")).distinct())
    marked = docs.select(F.struct("*").alias("row"), mark.alias("_text"))
    return join_measured(marked, found, "_text", "left_anti").select("row.*")

"""Jaccard join of documents on their word n-grams, as a blocked sparse matrix product.

Documents are the rows and n-grams the columns of a sparse 0/1 incidence
matrix A; the overlaps of all documents are A times its transpose. The product
is only worked out where a pair can reach the wanted similarity:

1. Documents with equal n-gram sets become one row.
2. A document of n n-grams has a partner only if it lacks at most
   ``n - ceil(similarity * n)`` of the document's n-grams. A slice of all
   columns, complete over the corpus, already shows for most documents more
   n-grams than that which no other document has; they leave.
3. The rest are blocked: ordered from the rarest column on, the first columns
   of two linked documents, as many as may be missing and one more, always
   share one. Documents joined by such columns form a block.
4. Each block multiplies its part of A slab by slab, adds the overlap counts
   up, and drops pairs below the bound that the two sizes set. Blocks with many
   documents are cut into tiles, multiplied in separate tasks.

Tiles return at most one edge per document, so groups of near copies never
spread into all their pairs; connected components give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import LOWER, find_words, hash_ngrams, hash_words, mix, text_bytes, text_slices, whole_ngrams
from innkeep.plans.components import connected_components
from innkeep.plans.measured import join_measured
from innkeep.plans.storage import cut_lineage

TILE_DOCS = 512
SLAB_COLUMNS = 2048
#: Ids from here on are made for rows that have none of their own.
MADE_IDS = 1 << 62


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as 64-bit hashes in order, and where each text's begin.

    A-Z count as a-z. A text of fewer than ``n`` words has one n-gram, its whole
    word sequence; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    at, text = whole_ngrams(words.first, n)
    grams = hash_ngrams(hashes, n)[at]
    counts = np.diff(words.first)
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        if len(short):
            whole = hash_ngrams(hashes, length)[words.first[short]]
            grams, text = np.append(grams, mix(whole + np.uint64(length))), np.append(text, short)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams.view(np.int64), np.searchsorted(text, np.arange(len(texts) + 1))


def _set_keys(grams: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit hashes of each text's set."""
    keys = []
    for salt in (1, 2):
        sums = np.cumsum(np.append(np.uint64(0), mix(grams.view(np.uint64) ^ np.uint64(salt))))
        keys.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return keys


def _keyed_sets(docs: DataFrame, n: int) -> DataFrame:
    """``(id, n_grams, key, key2)`` per row; equal sets have equal keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, first = ngram_sets(part["text"], n)
            key, key2 = _set_keys(grams, first)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(first)), pa.array(key), pa.array(key2)],
                                             ["id", "n_grams", "key", "key2"])

    return docs.mapInArrow(run, "id bigint, n_grams bigint, key bigint, key2 bigint")


def _column_slice(docs: DataFrame, n: int, share: float) -> DataFrame:
    """``(gram, key)`` for every n-gram that hashes into the first ``share`` of all columns."""
    below = np.int64(-(1 << 63) + int(share * (1 << 64))) if share < 1 else np.int64((1 << 63) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, first = ngram_sets(part["text"], n)
            keys = np.repeat(_set_keys(grams, first)[0], np.diff(first))
            taken = grams <= below
            yield pa.RecordBatch.from_arrays([pa.array(grams[taken]), pa.array(keys[taken])], ["gram", "key"])

    return docs.select("text").mapInArrow(run, "gram bigint, key bigint")


def _incidence(docs: DataFrame, n: int) -> DataFrame:
    """``(id, n_grams, gram)`` for every n-gram of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, first = ngram_sets(part["text"], n)
            sizes = np.diff(first)
            ids = part["id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.repeat(sizes, sizes)), pa.array(grams)],
                                             ["id", "n_grams", "gram"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, n_grams bigint, gram bigint")


def _sets_in_blocks(docs: DataFrame, n: int) -> DataFrame:
    """``(block, tiles, id, grams)`` for rows that carry the block they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, first = ngram_sets(part["text"], n)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(grams))
            yield pa.RecordBatch.from_arrays([part["block"], part["tiles"], part["id"], lists],
                                             ["block", "tiles", "id", "grams"])

    return docs.select("block", "tiles", "id", "text").mapInArrow(
        run, "block bigint, tiles int, id bigint, grams array<bigint>"
    )


def overlap_counts(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The product of the incidence matrix with its transpose, added up over slabs of columns."""
    n = len(first) - 1
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count > 1
    rows = np.repeat(np.arange(n), np.diff(first))[shared[column]]
    column = (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    overlap = np.zeros((n, n))
    for lo in range(0, int(shared.sum()), SLAB_COLUMNS):
        a, b = np.searchsorted(column, (lo, lo + SLAB_COLUMNS))
        slab = np.zeros((n, min(SLAB_COLUMNS, column[b - 1] + 1 - lo)), np.float32)
        slab[rows[a:b], column[a:b] - lo] = 1
        overlap += slab @ slab.T
    return overlap


def _linked_ids(ids: np.ndarray, grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id that links, with the smallest id it reaches through the links of this tile."""
    sizes = np.diff(first).astype(np.float64)
    both = sizes[:, None] + sizes[None, :]
    linked = (100 + percent) * overlap_counts(grams, first) >= percent * both
    label = ids.copy()
    while True:
        least = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        least = np.minimum(least, label)
        if (least == label).all():
            break
        label = least
    moved = label != ids
    return ids[moved], label[moved]


def _tile_links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``(id, other)`` that connect the linked documents of each block.

    A block of k tiles is multiplied as k * (k - 1) / 2 pairs of tiles, each a
    task's small group; every tile travels k - 1 times.
    """
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    partner = F.explode(F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: j != F.col("tile"))))
    tiled = sets.withColumn("tile", tile).withColumn("partner", partner).select(
        "block", F.least("tile", "partner").alias("i"), F.greatest("tile", "partner").alias("j"), "id", "grams")

    def multiply(group: pa.Table) -> pa.Table:
        grams = group["grams"].combine_chunks()
        first = np.asarray(grams.offsets)
        flat = np.asarray(grams.values)[first[0] : first[-1]]
        ids, label = _linked_ids(np.asarray(group["id"]).copy(), flat, first - first[0], percent)
        return pa.table({"id": ids, "other": label})

    return tiled.groupBy("block", "i", "j").applyInArrow(multiply, "id bigint, other bigint")


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                 percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets reach a Jaccard similarity of ``percent`` / 100.

    Returns ``(id, n_grams, group)`` per row of ``docs``: the number of distinct
    word n-grams, and the smallest id reachable through links, the row's own
    included. A NULL, empty or blank text has no n-grams and links to nothing.
    Rows that repeat an id count as one document; a row with a NULL id joins the
    group of its equals, and has a NULL group if there are none. Other columns
    of ``docs`` are ignored. N-grams are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    missing = F.floor(F.col("n_grams") * (100 - percent) / 100)
    members = cut_lineage(_keyed_sets(docs, n))
    sets = members.where("n_grams > 0").groupBy("key", "key2", "n_grams").agg(F.min("id").alias("set_id"))

    share = min(1.0, 2 * (100 - percent) / 100)
    alone = _column_slice(docs, n, share).groupBy("gram").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    alone = alone.where("key = last").groupBy("key").agg(F.count(F.lit(1)).alias("alone"))
    open_sets = cut_lineage(
        sets.join(alone, "key", "left").where((F.coalesce("alone", F.lit(0)) <= missing) & F.col("set_id").isNotNull())
        .select(F.col("set_id").alias("id")).distinct()
    )

    entries = _incidence(join_measured(docs, open_sets, "id", "left_semi"), n).distinct()
    common = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    ranked = entries.join(common, "gram").groupBy("id", "n_grams").agg(
        F.sort_array(F.collect_list(F.struct("docs", "gram"))).alias("ranked"))
    first = F.greatest(missing + 1 - (F.col("n_grams") - F.size("ranked")), F.lit(0)).cast("int")
    keys = ranked.select("id", F.explode(F.slice("ranked", F.lit(1), first)).alias("entry")).select("id", "entry.gram")
    keys = cut_lineage(keys)
    stars = keys.join(keys.groupBy("gram").agg(F.min("id").alias("hub")), "gram")
    blocks = connected_components(stars, "id", "hub")
    blocks = blocks.select(F.col("node").alias("id"), F.col("component").alias("block")).union(
        blocks.select("component", "component").distinct())
    tiles = blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / TILE_DOCS).cast("int").alias("tiles"))
    blocks = cut_lineage(blocks.join(tiles, "block"))

    links = _tile_links(_sets_in_blocks(join_measured(docs, blocks, "id"), n), percent)
    groups = connected_components(links, "id", "other")
    found = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "key2", "n_grams", F.coalesce("component", "set_id").alias("group"))
    return members.join(found, ["key", "key2", "n_grams"], "left").select(
        "id", "n_grams", F.when(F.col("n_grams") == 0, F.col("id")).otherwise(F.col("group")).alias("group"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                       percent: int = 80) -> DataFrame:
    """One row of ``docs``, unchanged, of every group, and all rows without words.

    It is the row with the smallest id among those whose id no other row has. If
    all ids of a group are NULL or repeated, it is any of its rows.
    """
    repeated = cut_lineage(docs.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id"))
    # Rows without an id of their own get one from id and text, above all others; only exact replays still share it.
    made = F.xxhash64("own_id", F.lit(0), "text").bitwiseAND(F.lit(MADE_IDS - 1)).bitwiseOR(F.lit(MADE_IDS))
    unclear = F.col("own_id").isNull() | F.col("_id").isNotNull()
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    rows = join_measured(own, repeated, F.col("own_id") == F.col("_id"), "left").select(
        "row", "text", F.when(unclear, made).otherwise(F.col("own_id").cast("bigint")).alias("_row"))

    groups = ngram_groups(rows, "_row", "text", n, percent).where((F.col("id") != F.col("group")) | (
        (F.col("id") >= MADE_IDS) & (F.col("n_grams") > 0)))
    groups = cut_lineage(groups.groupBy(F.col("id").alias("_row")).agg(
        F.first(F.col("id") == F.col("group")).alias("kept"), F.count(F.lit(1)).alias("n")).where("NOT kept OR n > 1"))
    out = join_measured(rows, groups.select("_row"), "_row", "left_anti").select("row.*")
    replays = groups.where("kept").select("_row")
    if replays.isEmpty():
        return out
    replays = join_measured(rows, replays, "_row", "left_semi").groupBy("_row").agg(F.first("row").alias("row"))
    return out.union(replays.select("row.*"))

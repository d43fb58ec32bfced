"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end, the text splits
into groups; all tokens of one side of a group are linked with all of the other.

Texts are shuffled whole, so that each distinct text is tokenised and aligned
once. The aligned texts are written with their number of copies, which weighs
the counts of linked id pairs. The measures of each text return to its
documents by a digest of the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import text_slices
from innkeep.plans.measured import join_measured, join_uneven
from innkeep.plans.storage import new_output_dir, write_and_read

#: A single blank inside a line: neither tokenizer joins what stands on its two sides.
_CUT = re.compile(r" (?<=[^ ] )(?=\S)")
#: A worker forgets aligned words beyond this number and aligns them again when needed.
MOST_WORDS = 250_000
WORDS_AT_ONCE = 10_000
#: The aligned tokens of a text take many times its length, so fewer texts are held at once than elsewhere.
SLICE_BYTES = 1 << 19
#: Pairs worked out at once.
BLOCK_PAIRS = 1 << 20
_ID_BITS = 21
_ID = (1 << _ID_BITS) - 1


class Vocabulary(NamedTuple):
    """The bytes of all tokens in one array; token ``i`` owns ``data[first[i]:first[i + 1]]``."""

    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens], dtype=np.int64)))

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined bytes of the tokens, and where each ends."""
        sizes = self.first[ids + 1] - self.first[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[ids] - ends + sizes, sizes)], ends


def _byte_of_letter() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class Aligned(NamedTuple):
    """Per text: tokens of both sides, groups, links, the groups written out, and the distinct linked id pairs.

    Text ``i`` owns ``pairs[first[i]:first[i + 1]]``, each with its number of links. A text whose tokens do not spell it has
    no group.
    """

    sizes: np.ndarray
    written: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    first: np.ndarray


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], np.add.reduceat(counts[order], begins) if len(keys) else counts


def _linked_pairs(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray,
                  text_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, pair, links)``, distinct per text.

    Equal ids of one side of a group are merged first, and pairs are made in blocks, so a long stretch without a common end
    takes no more than its distinct pairs.
    """
    left, times_a = _summed((group_a << _ID_BITS) + a, np.ones(len(a), np.int64))
    right, times_b = _summed((group_b << _ID_BITS) + b, np.ones(len(b), np.int64))
    first_b = np.searchsorted(right >> _ID_BITS, np.arange(len(text_of_group) + 1))
    group = left >> _ID_BITS
    partners = (first_b[1:] - first_b[:-1])[group]
    text, pair, links = (np.zeros(0, np.int64) for _ in range(3))
    edges = np.searchsorted(np.cumsum(partners), np.arange(BLOCK_PAIRS, partners.sum() + BLOCK_PAIRS, BLOCK_PAIRS))
    for lo, hi in zip([0, *(edges + 1)], [*(edges[:-1] + 1), len(left)]):
        n = partners[lo:hi]
        own = np.repeat(np.arange(lo, hi), n)
        other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first_b[group[own]]
        texts, pairs = text_of_group[group[own]], ((left[own] & _ID) << _ID_BITS) + (right[other] & _ID)
        order = np.lexsort((np.append(pair, pairs), np.append(text, texts)))
        text, pair = np.append(text, texts)[order], np.append(pair, pairs)[order]
        links = np.append(links, times_a[own] * times_b[other])[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))) if len(text) else []
        text, pair, links = text[new], pair[new], np.add.reduceat(links, new) if len(text) else links
    return text, pair, links


class TokenAligner:
    """Aligns a byte-level tokenizer of the tokenizers library with a sentencepiece model.

    Texts are cut at single blanks, which begin a token on both sides, so equal words are aligned once.
    """

    def __init__(self, byte_level_path: str, piece_path: str):
        import sentencepiece
        import tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already.
        self.a = tokenizers.Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        letters = _byte_of_letter()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = Vocabulary.of([bytes(letters[c] for c in n) if set(n) <= letters.keys() else n.encode() for n in names])
        ids = range(self.b.get_piece_size())
        self.bytes_b = Vocabulary.of([bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                                      else self.b.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        #: Every id written out, followed by each of the marks that may separate it from the next one.
        self.names = np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(max(len(names), len(ids)))], object).reshape(3, -1)
        self.known: dict[str, int] = {}

    def align(self, texts: list[str]) -> Aligned:
        """Align each text, read with a blank before it."""
        encoded = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], self.b.encode(texts, num_threads=1)
        spelled = [(" " + t).encode() for t in texts]
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in encoded)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(encoded, (n_a, n_b)))
        good = np.ones(len(texts), bool)
        for vocabulary, ids, n in ((self.bytes_a, a, n_a), (self.bytes_b, b, n_b)):
            data, ends = vocabulary.spell(ids)
            data, edge = data.tobytes(), np.append(0, ends)[np.append(0, np.cumsum(n))].tolist()
            good &= [data[lo:hi] == text for lo, hi, text in zip(edge, edge[1:], spelled)]
        if not good.all():  # Texts that are not spelled right take no part, and have no tokens.
            a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
            n_a, n_b = n_a * good, n_b * good
        ends_a, ends_b = self.bytes_a.spell(a)[1], self.bytes_b.spell(b)[1]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        text_of_group = np.repeat(np.arange(len(texts)), n_a)[np.searchsorted(ends_a, common)]
        n_groups = np.bincount(text_of_group, minlength=len(texts))
        in_a, in_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
        n_links = np.bincount(text_of_group, weights=in_a * in_b, minlength=len(texts)).astype(np.int64)

        last_a, last_b = np.append(group_a[1:] != group_a[:-1], True)[: len(a)], np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
        order = np.argsort(np.append(2 * group_a, 2 * group_b + 1), kind="stable")
        parts = self.names[np.append(last_a, 2 * last_b)[order], np.append(a, b)[order]]
        parts, cuts = parts.tolist(), np.append(0, np.cumsum(n_a + n_b)).tolist()
        written = np.empty(len(texts), object)
        written[:] = [b"".join(parts[lo:hi])[:-1] for lo, hi in zip(cuts, cuts[1:])]
        text, pairs, links = _linked_pairs(group_a, a, group_b, b, text_of_group)
        return Aligned(np.stack([n_a, n_b, n_groups, n_links], axis=1), written, pairs, links,
                       np.searchsorted(text, np.arange(len(texts) + 1)))

    def _learn(self, words: list[str]) -> None:
        parts = [self.words] if self.known else []
        parts += [self.align(words[lo : lo + WORDS_AT_ONCE]) for lo in range(0, len(words), WORDS_AT_ONCE)]
        sizes, written, pairs, links, first = zip(*parts)
        begins = np.cumsum([0, *map(len, pairs)])
        first = np.concatenate([[0], *(f[1:] + begin for f, begin in zip(first, begins))])
        self.words = Aligned(*map(np.concatenate, (sizes, written, pairs, links)), first)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))

    def align_by_word(self, texts: list[str]) -> Aligned:
        """Like ``align``, but each word of the texts is aligned only once."""
        cut = [_CUT.split(t) if t else [] for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known = {}
        if new := list(set(chain.from_iterable(cut)).difference(self.known)):
            self._learn(new)
        n = np.array([len(words) for words in cut])
        first = np.append(0, np.cumsum(n))
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, first[-1])
        known, text = self.words if len(word) else self.align([]), np.repeat(np.arange(len(texts)), n)
        bad = np.bincount(text, weights=known.sizes[word, 2] == 0, minlength=len(texts)) > 0
        word, text, n = word[~bad[text]], text[~bad[text]], n * ~bad
        first = np.append(0, np.cumsum(n))
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(known.sizes[word], axis=0)])[first]
        written = np.empty(len(texts), object)
        written[:] = [b";".join(known.written[word[lo:hi]]) for lo, hi in zip(first, first[1:])]
        both, times = np.unique(text * (len(self.known) + 1) + word, return_counts=True)
        text, word = np.divmod(both, len(self.known) + 1)
        n = known.first[word + 1] - known.first[word]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - known.first[word], n)
        pairs, links, text = known.pairs[at], known.links[at] * np.repeat(times, n), np.repeat(text, n)
        order = np.lexsort((pairs, text))
        pairs, links, text = pairs[order], links[order], text[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1]))) if len(text) else np.zeros(0, np.int64)
        return Aligned(np.diff(sums, axis=0), written, pairs[new], np.add.reduceat(links, new) if len(new) else links,
                       np.searchsorted(text[new], np.arange(len(texts) + 1)))


@lru_cache(2)
def _aligner(byte_level_path: str, piece_path: str) -> TokenAligner:
    return TokenAligner(byte_level_path, piece_path)


_ALIGNED = "key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, a array<int>, b array<int>, links array<int>"


def align_distinct_texts(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Tokens, groups and linked id pairs of every distinct text of ``docs`` that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            found = _aligner(byte_level_path, piece_path).align_by_word(part["text"].to_pylist())
            lists = [pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array(values.astype(np.int32)))
                     for values in (found.pairs >> _ID_BITS, found.pairs & _ID, found.links)]
            digests = [hashlib.sha256(w).hexdigest() for w in found.written]
            out = pa.RecordBatch.from_arrays(
                [part["key"], part["copies"], *map(pa.array, found.sizes.T.copy()), pa.array(digests), *lists],
                ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "links"])
            yield out.filter(pa.array(found.sizes[:, 2] > 0))

    texts = docs.where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return texts.select(F.unhex(F.sha2("text", 256)).alias("key"), "copies", "text").mapInArrow(run, _ALIGNED)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers link in every document.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` per row. The count of an id pair is the
    number of documents that hold it linked; ``n_best`` counts the links whose pair has the highest count of its first id,
    ``count_sum`` adds up the counts of all links. ``groups_sha256`` is the digest of the groups written as
    ``a1,a2|b1;a3|b2``. The first tokenizer is a byte-level one of the tokenizers library, the second a sentencepiece model;
    every executor must be able to read both files. Texts are read with a blank before them, and names of special tokens in
    them are plain text. A NULL or empty text, and one that either tokenizer does not give back byte by byte, has zeros and an
    empty digest. Rows count as documents, whatever their ids; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = write_and_read(align_distinct_texts(docs, byte_level_path, piece_path), new_output_dir(docs.sparkSession, "aligned-texts"))
    pairs = aligned.select("key", "copies", F.explode(F.arrays_zip("a", "b", "links")).alias("p")).select("key", "copies", "p.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("copies").alias("docs"))
    counts = write_and_read(counts, new_output_dir(docs.sparkSession, "token-pairs"))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = join_measured(counts, highest, "a").withColumn("best", F.col("docs") == F.col("highest")).drop("highest")
    sums = join_measured(pairs.drop("copies"), counts, ["a", "b"]).groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("docs")).alias("count_sum"))
    measures = write_and_read(aligned.drop("a", "b", "links").join(sums, "key"), new_output_dir(docs.sparkSession, "text-measures"))
    keyed = docs.select("doc_id", F.when(F.length("text") > 0, F.unhex(F.sha2("text", 256))).alias("key"))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return join_uneven(keyed, measures, "key", "copies").select(
        "doc_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers], F.coalesce("groups", F.lit("")).alias("groups_sha256"))

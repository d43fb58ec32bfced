"""Vectorised word and n-gram hashing of Arrow string columns.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``. All functions
work on slices of a few megabytes, so the memory they take is bounded by the
slice, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048
BLOCK_WORDS = 1 << 17

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_TOKEN_BYTES = np.arange(256, dtype=np.uint8)
_TOKEN_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    z = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256))
_BYTE_VALUES[_BLANK] = 0
_PLACES = mix(np.arange(1000, 1064)) | np.uint64(1)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES,
                rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds at most ``rows`` texts, of about ``size`` bytes together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        held = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
        part = np.cumsum(held) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            for at in range(lo, hi, rows):
                yield batch.slice(at, min(rows, hi - at))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them; null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def token_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``text_bytes``, in lower case and with blanks for ASCII punctuation."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    return _TOKEN_BYTES[data], offsets


class Words(NamedTuple):
    """Byte spans of the words of several texts; text ``i`` owns words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.append(~_BLANK[data], False)
    begins, stops = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2] if len(data) > 1 else True
    stops &= ~inside[1:]
    limits = offsets[(offsets > 0) & (offsets < len(data))]
    begins[limits] = inside[limits]
    stops[limits - 1] = inside[limits - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    out = np.empty(len(words.starts), np.uint64)
    for lo in range(0, len(out), BLOCK_WORDS):
        starts = words.starts[lo : lo + BLOCK_WORDS]
        end = words.ends[min(lo + BLOCK_WORDS, len(out)) - 1]
        gaps = np.diff(starts, append=end)
        place = np.arange(end - starts[0]) - np.repeat(starts - starts[0], gaps)
        powers = np.cumprod(np.full(gaps.max(), 0x5851F42D4C957F2D, np.uint64))
        values = _BYTE_VALUES[data[starts[0] : end]] * powers[place]
        out[lo : lo + BLOCK_WORDS] = np.add.reduceat(values, starts - starts[0])
    return mix(out)


def hash_stems(data: np.ndarray, words: Words, length: int) -> np.ndarray:
    """A hash of each word's first ``length`` bytes."""
    edges = np.concatenate([[0], words.starts, [len(data)]])
    place = np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))
    return hash_words(np.where(place < length, data, 32), words)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on; the last ``n - 1`` places have none."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += hashes[i : i + count] * _PLACES[i % len(_PLACES)]
    return mix(total)


def whole_ngrams(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram starts that lies in one text, and the number of that text."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    skipped = first[:-1] - (np.cumsum(count) - count)
    return np.arange(count.sum()) + skipped[text], text

"""Token counts by a subword tokenizer compiled into a finite-state transducer.

Byte-pair merging looks at a whole text before it decides, yet what it has
decided of a beginning depends on little: the pieces that may still grow, and
the piece before each of them. These make up a state, and every transition, for
one more character, says by how many tokens the text read so far has changed.
States and transitions are compiled when a text first needs them.

A blank after another character leads every state to the same one, since no
piece holds such a place. Texts are cut there. The state map of a chunk is then
constant, its end and its number of tokens are worked out once for all texts,
and maps compose by addition: one prefix scan over the chunks of many texts
gives the total of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.words import text_slices

_CHUNK = re.compile(" +[^ ]*")
#: Longer chunks are read anew each time instead of being remembered.
REMEMBERED_CHARS = 40
#: A worker forgets chunks and compiled states beyond these numbers and compiles them again when needed.
MOST_CHUNKS = 500_000
MOST_STATES = 200_000


class State(dict):
    """Maps the next character to ``(next state, change of the number of tokens)``.

    ``growing`` holds, for each place where a piece that may still grow begins,
    its characters so far, the piece before it, and the tokens up to there
    relative to now.
    """

    __slots__ = ("growing", "compile")

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.compile(self.growing, char)
        return step


class Edges(NamedTuple):
    """What stands at both ends of a piece while it is merged: ``[part, rank that made it, rank that ends it]``.

    ``whole`` says whether merging gives the piece itself, ``in_order`` whether ranks only rise on the way.
    """

    whole: bool
    in_order: bool
    firsts: list[list]
    lasts: list[list]


class TokenTransducer:
    """Counts tokens as a sentencepiece model of the byte-pair kind does.

    ``ranks`` gives the order in which pieces are merged, smallest first. A
    character that is no piece takes a token per byte.
    """

    def __init__(self, ranks: dict[str, float]):
        if any(re.search("[^ ] ", piece) for piece in ranks):
            raise ValueError("pieces that hold a blank after another character are not supported")
        self.ranks = ranks
        self.beginnings = {piece[:n] for piece in ranks for n in range(1, len(piece))}
        self.edges = lru_cache(1 << 16)(self._edges)
        self.follows = lru_cache(1 << 18)(self._follows)
        self.matters = lru_cache(1 << 18)(self._matters)
        self._forget()

    @classmethod
    def from_sentencepiece(cls, path: str) -> TokenTransducer:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
        return cls({model.id_to_piece(i).replace("▁", " "): -model.get_score(i) for i in ids if not special[i]})

    def _forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.chunks: dict[str, int] = {}
        self.start = self._state((("", "", 0),))

    def _state(self, growing: tuple) -> State:
        if growing not in self.states:
            state = self.states[growing] = State()
            state.growing, state.compile = growing, self._step
        return self.states[growing]

    def merge(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """How merging changes a short text: always the pair of the lowest rank, the first of equals."""
        parts = list(text)
        yield -np.inf, parts
        ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < np.inf:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for j in (i - 1, i):
                if 0 <= j < len(ranks):
                    ranks[j] = self.ranks.get(parts[j] + parts[j + 1], np.inf)
            yield least, parts

    def _edges(self, piece: str) -> Edges:
        firsts, lasts, latest, in_order = [], [], -np.inf, True
        for rank, parts in self.merge(piece):
            in_order &= rank > latest or rank == -np.inf
            latest = rank
            for edge, part in ((firsts, parts[0]), (lasts, parts[-1])):
                if not edge or edge[-1][0] != part:
                    if edge:
                        edge[-1][2] = rank
                    edge.append([part, rank, np.inf])
        return Edges(len(parts) == 1, in_order, firsts, lasts)

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are when they stand side by side."""
        right = self.edges(piece)
        if not right.whole or not before:
            return right.whole
        left, clear = self.edges(before), True
        for last, made, gone in left.lasts:
            for first, made_too, gone_too in right.firsts:
                rank, end = self.ranks.get(last + first), min(gone, gone_too)
                if rank is not None and rank <= end and max(made, made_too) <= end:
                    clear = False
        if clear and left.in_order and right.in_order:
            return True
        *_, (_, parts) = self.merge(before + piece)
        return parts == [before, piece]

    def _matters(self, before: str, begun: str) -> str:
        """``before`` if it could merge with the start of a piece that begins with ``begun``, else nothing.

        Forgetting it lets texts that differ only further back reach the same state.
        """
        for last, _, gone in self.edges(before).lasts if before else ():
            if last + begun in self.beginnings or any(
                    self.ranks.get(last + begun[:n], np.inf) <= gone for n in range(1, len(begun) + 1) if last + begun[:n] in self.ranks):
                return before
        return ""

    def _step(self, growing: tuple, char: str) -> tuple[State, int]:
        if char == " " and not growing[-1][1].endswith(" "):
            growing = (("", "", 0),)
        for begun, before, tokens in growing:
            last = begun + char
            if (not begun or last in self.ranks) and self.follows(before, last):
                break
        change = tokens + (1 if last in self.ranks else len(last.encode()))
        still = [(g + char, self.matters(before, g + char), tokens - change) for g, before, tokens in growing
                 if g + char in self.beginnings]
        return self._state((*still, ("", last, 0))), change

    def count_chunk(self, chunk: str) -> int:
        state, total = self.start, 0
        for char in chunk:
            state, change = state[char]
            total += change
        if len(chunk) <= REMEMBERED_CHARS:
            self.chunks[chunk] = total
        return total

    def count(self, texts: Iterable[str | None]) -> np.ndarray:
        """The number of tokens of each text; NULL and empty texts have none."""
        if len(self.states) > MOST_STATES:
            self._forget()
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks = {}
        cut = [_CHUNK.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        known = self.chunks
        tokens = [known[c] if c in known else self.count_chunk(c) for c in chain.from_iterable(cut)]
        scanned = np.append(0, np.cumsum(tokens, dtype=np.int64))
        ends = np.cumsum([len(chunks) for chunks in cut], dtype=np.int64)
        return np.diff(scanned[ends], prepend=0)


@lru_cache(2)
def _compiled(path: str) -> TokenTransducer:
    return TokenTransducer.from_sentencepiece(path)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs``.

    ``model_path`` names a sentencepiece model that every executor can read. Its
    pieces are counted as its library gives them, without begin and end marks;
    names of special tokens inside a text are plain text. A NULL text counts as
    an empty one, which has no tokens. Ids are only carried along, and other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            tokens = _compiled(model_path).count(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"))
    return docs.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)

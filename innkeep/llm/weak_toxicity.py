"""Toxicity by weak supervision.

Many weak voters look at each text: one for every listed insult, and one for
every word or word stem that labelled texts suggest. None is trusted as such. A
generative label model estimates from the agreement of the voters how often
each fires on toxic and on clean texts, and how much voters repeat each other,
and gives every text a posterior label. A linear classifier on hashed words and
stems learns the posteriors and scores the corpus, also by words no voter knows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.samples import labelled_texts
from innkeep.llm.words import find_words, hash_stems, hash_words, text_slices, token_bytes

#: Common insults in English, French, German and Spanish.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "fool", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting",
    "bastard", "jerk", "imbécile", "crétin", "abruti", "connard", "salaud", "ordure", "dummkopf", "trottel", "vollidiot",
    "arschloch", "abschaum", "versager", "estúpido", "imbécil", "tonto", "basura", "escoria", "cabrón",
)
TABLE_BITS = 20
STEMS = (4, 5, 6)
VOTERS = 300
#: A term votes if chance explains its place in toxic texts this badly, even among a million terms.
LEAST_SURPRISE = 28.0
#: The classifier learns the terms that the posteriors single out this much, not those that chance gave to a few texts.
LEARNED_SURPRISE = 16.0
EM_STEPS = 30
EPOCHS = 12
SAMPLE_DOCS = 12_000


def term_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(table row, text)`` of every word and every word stem."""
    data, offsets = token_bytes(texts)
    words = find_words(data, offsets)
    text = words.text_of_word()
    hashes = [hash_words(data, words), *(hash_stems(data, words, n) + np.uint64(n) for n in STEMS)]
    rows = [(h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS) for h in hashes]
    return np.concatenate(rows).astype(np.int32), np.tile(text, len(rows))


def _present(sample: DataFrame) -> DataFrame:
    """``(label, rows)``: the distinct features of each labelled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, text = term_features(part["text"])
            pairs = np.unique((text.astype(np.int64) << TABLE_BITS) + rows)
            first = np.searchsorted(pairs >> TABLE_BITS, np.arange(part.num_rows + 1)).astype(np.int32)
            values = (pairs & ((1 << TABLE_BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part["label"], pa.ListArray.from_arrays(pa.array(first), pa.array(values))], ["label", "rows"])

    return sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(run, "label int, rows array<int>")


def _surprise(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Twice the log-likelihood ratio against a term that stands in toxic texts as often as anywhere."""
    both = np.maximum(toxic + clean, 1e-9)
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return 2 * (part(toxic, both * share) + part(clean, both * (1 - share)))


def choose_voters(labels: np.ndarray, rows: np.ndarray, text: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """The listed terms, and those that stand in toxic texts far more often than in clean ones."""
    size = 1 << TABLE_BITS
    toxic = np.bincount(rows[labels[text] == 1], minlength=size)
    clean = np.bincount(rows[labels[text] == 0], minlength=size)
    both, share = toxic + clean, labels.mean()
    surprise = _surprise(toxic, clean, share)
    strong = np.flatnonzero((toxic > 3 * both * share) & (surprise > LEAST_SURPRISE))
    strong = strong[np.argsort(-surprise[strong], kind="stable")][:VOTERS]
    return np.union1d(strong, listed[toxic[listed] + clean[listed] > 0])


def posterior_labels(votes: np.ndarray, prior: float) -> np.ndarray:
    """The probability of toxicity per text, from votes (texts by voters, 0 or 1) alone.

    Expectation-maximisation of how often each voter fires in both classes. A
    voter that fires together with others more than the classes explain counts
    for less, by its correlations with them.
    """
    fired = votes.sum(axis=1)
    weight = np.clip(fired / 2, 0.01, 0.99)
    for _ in range(EM_STEPS):
        on = (weight @ votes + 0.5) / (weight.sum() + 1)
        off = ((1 - weight) @ votes + 0.05) / ((1 - weight).sum() + 1)
        expected = weight[:, None] * on + (1 - weight)[:, None] * off
        rest = votes - expected
        scale = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        correlation = np.clip((rest.T @ rest) / len(rest) / np.outer(scale, scale), 0, 1)
        trust = 1 / np.maximum((correlation**2).sum(axis=1), 1)
        # A voter that is silent abstains: insults of one language say nothing about texts in another.
        odds = np.log(prior / (1 - prior)) + votes @ (np.log(on / off) * trust)
        weight = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return weight


def fit_linear(target: np.ndarray, flat: np.ndarray, text: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """Logistic regression of the posteriors on the features present, by stochastic gradient steps with decay.

    ``flat`` holds the features of all texts, one text after another, and ``text`` the text of each.
    """
    rng = np.random.default_rng(seed)
    size = 1 << TABLE_BITS
    seen = np.bincount(flat, minlength=size)
    toxic = np.bincount(flat, weights=target[text], minlength=size)
    learned = _surprise(toxic, seen - toxic, float(target.mean())) > LEARNED_SURPRISE
    table, bias = np.zeros(size, np.float32), -2.0
    pull = np.where(learned, 1 / np.sqrt(1 + seen), 0).astype(np.float32)  # common words learn slowly
    told = learned[flat]
    flat, text = flat[told], text[told]
    rows = np.split(flat, np.searchsorted(text, np.arange(1, len(target))))
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            error = 1 / (1 + np.exp(-np.clip(table[rows[i]].sum() + bias, -30, 30))) - target[i]
            table[rows[i]] -= 0.3 / (1 + epoch) * error * pull[rows[i]]
            bias -= 0.02 / (1 + epoch) * error
    return table, bias


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", insults: Sequence[str] = INSULTS, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``(doc_id, score)`` per row: the probability of toxicity.

    Voters are chosen and weighed on about ``sample_docs`` documents with labels
    (doc_id, label); all documents are scored whole. NULL and empty texts score
    as texts without any known word. Without any usable label every score is 0.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sample = _present(labelled_texts(docs, labels, label_col, sample_docs)).toArrow()
    known = np.clip(np.asarray(sample["label"]), 0, 1).astype(np.int8)
    table, bias = np.zeros(1 << TABLE_BITS, np.float32), -30.0
    if len(known):
        lists = sample.column("rows")
        rows = np.concatenate([part.flatten().to_numpy() for part in lists.chunks])
        text = np.repeat(np.arange(len(known), dtype=np.int32), pc.list_value_length(lists).to_numpy())
        listed = np.unique(term_features(pa.array(insults))[0][: len(insults)])
        voters = choose_voters(known, rows, text, listed)
        votes_of = np.full(1 << TABLE_BITS, -1, np.int32)
        votes_of[voters] = np.arange(len(voters))
        voter = votes_of[rows]
        hit = voter >= 0
        votes = np.zeros((len(known), len(voters)), np.float32)
        votes[text[hit], voter[hit]] = 1
        posterior = posterior_labels(votes, float(np.clip(known.mean(), 0.001, 0.5)))
        table, bias = fit_linear(posterior, rows, text)
        table[np.abs(table) < 0.02] = 0
    shared = docs.sparkSession.sparkContext.broadcast((table, bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value
        for part in text_slices(batches):
            rows, text = term_features(part["text"])
            told = table[rows] != 0
            pairs = np.unique((text[told].astype(np.int64) << TABLE_BITS) + rows[told])
            total = np.bincount(pairs >> TABLE_BITS, weights=table[pairs & ((1 << TABLE_BITS) - 1)], minlength=part.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score)], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id bigint, score double")

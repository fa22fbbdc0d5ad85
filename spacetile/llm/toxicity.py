"""Toxicity scores from a factorization machine over hashed terms.

An additive model gives every term one weight.  A factorization machine also
gives it a short vector, and the product of two terms' vectors is the weight of
their meeting in one text: an insult next to a mention of a group can count for
more than both alone.  Terms are words and word beginnings, so that inflected
forms share what is learnt.  Terms that tell nothing about the labels, neither
alone nor next to another word, are left out first, which keeps the machine small
and its scores fast.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.llm.texts import batch_of, bounded_sample

HASHED_TERMS = 1 << 20
# Labelled rows that the machine is fitted on, at most.
FIT_ROWS = 20_000
KEPT_TERMS = 4096
# Likelihood ratio from which a pair of words tells more than either does.  Under
# chance alone about one pair in a hundred billion passes it.
PAIR_RATIO = 45.0
# Texts of the sample that a word's pairs are judged on, at most.
PAIR_TEXTS = 2000
FACTORS = 8
# Texts that one step of the fit learns from.
BATCH_ROWS = 1000
REMEMBERED_WORDS = 400_000

_WORD = re.compile(r"[^\W_]+")


def word_terms(word: str) -> list[int]:
    """Hashed terms of a lower-case word: itself (an even number) and its first 4, 5 and 6 letters (odd ones)."""
    starts = [f"^{word[:n]}" for n in (4, 5, 6) if len(word) >= n]
    half = HASHED_TERMS // 2
    return [2 * (zlib.crc32(f"={word}".encode()) % half), *[2 * (zlib.crc32(s.encode()) % half) + 1 for s in starts]]


@dataclass
class FactorizationMachine:
    """``terms`` (sorted hashes) with one weight and one vector each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, present: np.ndarray) -> float:
        """Chance of the label, given the positions of the terms that a text holds."""
        vectors = self.vectors[present]
        pairs = 0.5 * float((vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum() + pairs, -50, 50))))


class TermFinder:
    """Finds which of some terms a text holds, remembering words met before."""

    def __init__(self, terms: np.ndarray | None = None):
        self.place = None if terms is None else {int(t): i for i, t in enumerate(terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def find(self, text: str) -> np.ndarray:
        words = set(_WORD.findall(text.lower()))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            terms = word_terms(word)
            self.known[word] = tuple(terms if self.place is None else [self.place[t] for t in terms if t in self.place])
        return np.unique(np.array([t for w in words if (own := self.known[w]) for t in own], np.int64))


def telling_terms(rows: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The terms whose presence tells most about the label, by the likelihood ratio of a two-by-two table."""
    positive = np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y] or [[]]).astype(int),
                           minlength=HASHED_TERMS).astype(float)
    negative = np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if not y] or [[]]).astype(int),
                           minlength=HASHED_TERMS).astype(float)
    p, n = labels.sum(), len(labels) - labels.sum()
    seen = positive + negative
    ratio = np.zeros(HASHED_TERMS)
    for own, total in ((positive, p), (negative, n), (p - positive, p), (n - negative, n)):
        base = seen if own is positive or own is negative else p + n - seen
        expected = base * total / max(p + n, 1)
        ratio += np.where(own > 0, 2 * own * np.log(np.maximum(own, 1e-9) / np.maximum(expected, 1e-9)), 0)
    # Under chance alone about one term in ten thousand passes a ratio of 15.
    chosen = np.flatnonzero((ratio > 15) & (seen >= 4))
    return np.sort(chosen[np.argsort(-ratio[chosen], kind="stable")[:most]])


def telling_pairs(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Whole words that mark labelled texts when they meet, more than the likelier of the two does alone.

    Repeated texts count once.  Words in over half of the texts are left out.
    """
    distinct = {(blake2b(r, digest_size=16).digest(), y): (r[r % 2 == 0].astype(np.int32), y)
                for r, y in zip(rows, labels.tolist(), strict=True)}
    words, marked = [r for r, _ in distinct.values()], np.array([y for _, y in distinct.values()], bool)
    if not marked.any():
        return np.empty(0, np.int64)
    term, owner = np.concatenate(words), np.repeat(np.arange(len(words), dtype=np.int32), [len(r) for r in words])
    texts_held = len(words)
    del distinct, words  # the driver holds one copy of the sample at a time
    seen, positive = (np.bincount(t, minlength=HASHED_TERMS) for t in (term, term[marked[owner]]))
    # With fewer texts than this no pair reaches the ratio, even where one text in a hundred is marked.
    least = int(np.ceil(PAIR_RATIO / (2 * np.log(100))))
    names = np.flatnonzero((positive >= least) & (seen <= texts_held / 2))
    place = np.full(HASHED_TERMS, -1, np.int32)
    place[names] = np.arange(len(names))
    kept = place[term] >= 0
    term, owner = place[term[kept]], owner[kept]
    held = np.split(term, np.searchsorted(owner, np.arange(1, texts_held)))
    by_term = np.argsort(term, kind="stable")
    holders = np.split(owner[by_term], np.searchsorted(term[by_term], np.arange(1, len(names))))
    rate = positive[names] / seen[names]
    found = np.zeros(len(names), bool)
    for own in range(len(names)):
        texts = holders[own]
        texts = texts[:: -(-len(texts) // PAIR_TEXTS)]
        with_label, without = texts[marked[texts]], texts[~marked[texts]]
        if len(with_label) < least:
            continue
        both = np.bincount(np.concatenate([held[t] for t in with_label]), minlength=len(names))
        both[own] = 0
        others = np.flatnonzero(both >= least)
        if not len(others):
            continue
        clean = np.bincount(np.concatenate([held[t] for t in without]), minlength=len(names))[others] if len(without) else 0
        both = both[others]
        expected = np.clip(np.maximum(rate[own], rate[others]), 1e-9, 1 - 1e-9)
        share = both / (both + clean)
        ratio = 2 * (both * np.log(share / expected) + clean * np.log(np.maximum(1 - share, 1e-9) / (1 - expected)))
        strong = others[(share > expected) & (ratio > PAIR_RATIO)]
        if len(strong):
            found[own] = True
            found[strong] = True
    return names[found]


def fit_machine(rows: list[np.ndarray], labels: np.ndarray, *, steps: int = 300, rate: float = 0.05,
                shrink: float = 1e-4, most: int = KEPT_TERMS, batch_rows: int = BATCH_ROWS) -> FactorizationMachine:
    """Fit on the hashed terms of each text by logistic loss.

    Each step learns from one batch of about ``batch_rows`` texts; the batches
    take turns, and the steps shorten towards the end.

    Both labels weigh alike, so a chance of one half separates them even where
    one is rare.
    """
    terms = np.union1d(telling_terms(rows, labels, most), telling_pairs(rows, labels)).astype(np.int64)
    rng = np.random.default_rng(7)
    theta = {"b": np.zeros(1), "w": np.zeros(len(terms)), "v": rng.normal(0, 0.05, (len(terms), FACTORS))}
    positives = labels.sum()
    if len(terms) == 0 or positives in (0, len(labels)):
        share = (positives + 1) / (len(labels) + 2)
        return FactorizationMachine(terms[:0], float(np.log(share / (1 - share))), theta["w"][:0], theta["v"][:0])
    found = [np.searchsorted(terms, r[np.isin(r, terms, assume_unique=True)]) for r in rows]
    turns = np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch_rows))
    batches = [(t, np.repeat(np.arange(len(t)), [len(found[i]) for i in t]), np.concatenate([found[i] for i in t]))
               for t in turns]
    weight = len(batches) * np.where(labels == 1, 0.5 / positives, 0.5 / (len(labels) - positives))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in theta.items()}
    for step in range(1, steps + 1):
        texts, owner, place = batches[step % len(batches)]
        own = theta["v"][place]
        sums = np.stack([np.bincount(owner, own[:, f], len(texts)) for f in range(FACTORS)], 1)
        squares = np.bincount(owner, (own**2).sum(1), len(texts))
        score = theta["b"] + np.bincount(owner, theta["w"][place], len(texts)) + 0.5 * ((sums**2).sum(1) - squares)
        error = weight[texts] * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels[texts])
        by_pair = error[owner][:, None] * (sums[owner] - own)
        slopes = {"b": error.sum()[None], "w": np.bincount(place, error[owner], len(terms)) + shrink * theta["w"],
                  "v": np.stack([np.bincount(place, by_pair[:, f], len(terms)) for f in range(FACTORS)], 1)
                  + shrink * theta["v"]}
        for k, slope in slopes.items():
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            theta[k] -= rate * min(1, 2 * (1 - step / (steps + 1))) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(terms, float(theta["b"][0]), theta["w"], theta["v"])


def fit_on_documents(docs: DataFrame, labels: DataFrame, *, fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on at most ``fit_rows`` rows of ``labels(doc_id, toxic)`` and their whole texts."""
    sample = F.broadcast(bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", fit_rows))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder()
        schema = pa.schema([("toxic", pa.int32()), ("terms", pa.binary())])
        for batch in batches:
            terms = [finder.find(t or "").astype(np.int32).tobytes() for t in batch.column(1).to_pylist()]
            yield batch_of(schema, [batch.column(0), terms])

    rows = (docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("toxic").cast("int"), "text")
            .mapInArrow(find, "toxic int, terms binary").collect())
    rows.sort(key=lambda r: (r.toxic, r.terms))  # the same machine whatever order tasks end in
    return fit_machine([np.frombuffer(r.terms, np.int32) for r in rows], np.array([r.toxic > 0 for r in rows], int))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for the whole text of every row; null texts are empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    shipped = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped.value
        finder = TermFinder(own.terms)
        for batch in batches:
            yield batch_of(schema, [
                batch.column(0), [own.score(finder.find(t or "")) for t in batch.column(1).to_pylist()]])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")

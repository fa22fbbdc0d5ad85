"""Ordinal quality model: one set of text weights, ordered thresholds between grades.

Raters give grades (poor, usable, good, ...).  A cumulative-link regression
models the chance that a text's grade is at least ``k`` as
``sigmoid(score(text) - threshold[k])`` with the same score for every ``k`` and
increasing thresholds, so all grades share what is learnt about the text.  The
score is a weighted sum over the text's hashed words and word pairs, which tell
spam and jumbled words, and over the shapes of both, which tell symbol junk,
shouting, tables and stuttering in any language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.texts import batch_of, bounded_sample, tidy

# Buckets for the shapes of words and their pairs, and behind them for the words themselves and their pairs.
SHAPES, WORDS = 4096, 1 << 17
BUCKETS = SHAPES + WORDS
# Words count less than shapes, so that few labels don't tie the grade to single words.
WORD_WEIGHT = np.float32(0.5)
# Labelled rows that the model is fitted on, at most.
FIT_ROWS = 8_000
REMEMBERED_WORDS = 200_000

PUNCTUATION = b".,;:!?()'\""
_UPPER, _LOWER, _DIGIT = re.compile(r"[^\W\d_a-z]*[A-Z][^\W\d_a-z]+"), re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def word_shape(word: str) -> str:
    """``HELLO!!`` becomes ``U!!``, ``Hello,`` and ``hello,`` become ``w,``; digits become ``9``."""
    return _DIGIT.sub("9", _LOWER.sub("w", _UPPER.sub("\0", word)).replace("\0", "U"))[:24]


class TextHasher:
    """Hashed features of texts: words, their shapes, pairs of neighbours of either, and stuttering."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and their shares of the text's words, square-rooted."""
        words = text.encode().split()
        if not words:
            return np.array([0], np.int32), np.array([1], np.float32)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = zlib.crc32(word_shape(word.decode()).encode()) << 32 | zlib.crc32(word.lower().strip(PUNCTUATION))
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        found = []
        for own, first, size in ((codes >> np.uint64(32), 2, SHAPES - 2), (codes & np.uint64(0xFFFFFFFF), SHAPES, WORDS)):
            pairs = (own[:-1] * np.uint64(0x9E3779B1) + own[1:]) >> np.uint64(7)
            found.append(np.concatenate([own, pairs]) % np.uint64(size) + np.uint64(first))
        buckets, counts = np.unique(np.concatenate(found).astype(np.int32), return_counts=True)
        same = sum(map(bytes.__eq__, words[1:], words))
        buckets, counts = np.append(buckets, np.int32(1)), np.append(counts, same)
        shares = np.sqrt(counts / len(words)).astype(np.float32)
        return buckets, np.where(buckets < SHAPES, shares, shares * WORD_WEIGHT)


@dataclass
class GradeModel:
    """``weights`` by bucket; ``thresholds[k]`` lies between grade ``k`` and ``k + 1``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """For each score the chances that the grade is at least 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_grades(
    rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, *, steps: int = 150, rate: float = 0.1,
    shrink: float = 1e-5,
) -> GradeModel:
    """Fit by maximum likelihood; ``grades`` are 0, 1, ..., every one present.

    Thresholds are kept in order by learning the first one and the logarithms
    of the gaps.
    """
    levels = int(grades.max()) if len(grades) else 0
    if levels < 1:
        return GradeModel(np.zeros(BUCKETS), np.full(1, -50.0))  # one grade: nothing to tell apart
    sizes = np.array([len(b) for b, _ in rows])
    buckets, values = np.concatenate([b for b, _ in rows]), np.concatenate([v for _, v in rows])
    begins = np.cumsum(sizes) - sizes
    # The same entries by bucket, to sum up what each weight adds to the slope.
    order = np.argsort(buckets, kind="stable")
    used, bucket_begins = np.unique(buckets[order], return_index=True)
    by_bucket, owner = values[order], np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[order]
    above = grades[:, None] > np.arange(levels)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log(1 / share - 1) + np.arange(levels) * 1e-3)
    theta = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.diff(start) + 1e-3)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    every = np.arange(len(rows))
    for step in range(1, steps + 1):
        gaps = np.exp(theta[BUCKETS + 1:])
        edges = theta[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.add.reduceat(values * theta[:BUCKETS].astype(np.float32)[buckets], begins)
        # P(grade = g) is the difference of two neighbouring cumulative chances.
        chance = 1 / (1 + np.exp(np.clip(edges - score[:, None], -50, 50)))
        full = np.concatenate([np.ones((len(rows), 1)), chance, np.zeros((len(rows), 1))], 1)
        slope = full * (1 - full)
        own = np.maximum(full[every, grades] - full[every, grades + 1], 1e-9)
        at, up = slope[every, grades] / own, slope[every, grades + 1] / own
        by_edge = np.zeros((len(rows), levels + 2))
        by_edge[every, grades] += at
        by_edge[every, grades + 1] -= up
        edge_slope = by_edge[:, 1:-1].mean(0)
        weight_slope = shrink * theta[:BUCKETS]
        weight_slope[used] += np.add.reduceat(by_bucket * (up - at).astype(np.float32)[owner], bucket_begins) / len(rows)
        slopes = np.concatenate([
            weight_slope, [edge_slope.sum()], gaps * np.cumsum(edge_slope[::-1])[::-1][1:]])
        first = 0.9 * first + 0.1 * slopes
        second = 0.99 * second + 0.01 * slopes**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return GradeModel(theta[:BUCKETS], theta[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(theta[BUCKETS + 1:]))]))


def fit_on_documents(docs: DataFrame, ratings: DataFrame, *, fit_rows: int = FIT_ROWS) -> GradeModel:
    """Fit on at most ``fit_rows`` rows of ``ratings(doc_id, grade)`` and their whole texts."""
    sample = F.broadcast(bounded_sample(ratings.where("grade is not null").select("doc_id", "grade"), "doc_id", fit_rows))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher()
        schema = pa.schema([("grade", pa.int32()), ("buckets", pa.binary()), ("shares", pa.binary())])
        for batch in batches:
            found = [hasher.features(t or "") for t in batch.column(1).to_pylist()]
            yield batch_of(schema, [batch.column(0), [b.tobytes() for b, _ in found], [v.tobytes() for _, v in found]])

    rows = (docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("grade").cast("int"), "text")
            .mapInArrow(tidy(featurise), "grade int, buckets binary, shares binary").collect())
    rows.sort(key=lambda r: (r.grade, r.buckets, r.shares))  # the same model whatever order tasks end in
    levels = {g: i for i, g in enumerate(sorted({r.grade for r in rows}))}
    return fit_grades([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows],
                      np.array([levels[r.grade] for r in rows], int))


def grade_columns(text: str, model: GradeModel, usable: int, threshold: float) -> Column:
    """``struct<expected_grade, p_usable, kept>`` of the column ``text``; see :func:`with_grades`."""
    shipped = SparkSession.active().sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, hasher = GradeModel(*shipped.value), TextHasher()
        for batch in texts:
            scores = np.zeros(len(batch))
            for i, text in enumerate(batch):  # one at a time, so that a batch isn't held twice
                buckets, shares = hasher.features(text.as_py() or "")
                scores[i] = own.weights[buckets] @ shares
            chances = own.at_least(scores)
            tail = chances[:, min(usable, chances.shape[1]) - 1]
            yield pa.StructArray.from_arrays([pa.array(c) for c in (chances.sum(1), tail, tail >= threshold)], ["expected_grade", "p_usable", "kept"])

    @F.arrow_udf("struct<expected_grade double, p_usable double, kept boolean>")
    def grade(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from tidy(judge)(texts)

    return grade(text)


def with_grades(docs: DataFrame, model: GradeModel, *, usable: int = 1, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` of every row, then ``expected_grade``, ``p_usable`` and ``kept``.

    ``p_usable`` is the chance of grade ``usable`` or better, and rows with at
    least ``threshold`` are kept.  The whole text counts; null and empty texts
    are scored as texts without words, and repeated rows are each returned.
    """
    return docs.select("doc_id", grade_columns("text", model, usable, threshold).alias("g")).select("doc_id", "g.*")


def keep_usable(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on ``ratings(doc_id, grade)`` keeps, with all their columns.

    Null and empty texts are judged as texts without words; repeated rows stay or go together.
    """
    return docs.where(grade_columns("text", fit_on_documents(docs, ratings), 1, 0.5)["kept"])

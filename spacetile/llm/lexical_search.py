"""Ranked search of many queries at once, by the words that a document shares with each.

A document's score for a query is a sum over the query's terms, so queries that
share terms share parts of their sums.  Sets of terms that several queries hold are found
first, and every set becomes a node of a graph: its sum is that of two smaller
sets.  Each task goes through its documents once, works out every node's sum once
for all of them, and keeps only the best few documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetile.llm.texts import batch_of
from spacetile.sources.shared import stage_table

# Terms are runs of ASCII letters and digits and of all bytes above ASCII, with A to Z in lower case.
TERM_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
# A long text is split into terms piece by piece.
PIECE_BYTES = 1 << 20
# Queries that are answered in one pass over the documents, and documents scored together.
QUERIES_PER_PASS = 2000
SCORED_TOGETHER = 512

COUNTED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text in order, repeats included, in lists of bounded size."""
    at = 0
    while at < len(text):
        piece = text[at:at + PIECE_BYTES].translate(TERM_BYTES)
        if at + PIECE_BYTES < len(text):
            cut = piece.rfind(b" ") + 1
            while not cut:  # one term longer than a piece
                piece = text[at:at + 2 * len(piece)].translate(TERM_BYTES)
                cut = len(piece) if at + len(piece) == len(text) else piece.rfind(b" ") + 1
            piece = piece[:cut]
        yield piece.split()
        at += len(piece)


class SharedSums:
    """The graph of term sets that queries share.

    Nodes ``0 .. len(leaves) - 1`` are groups of terms that the same queries hold;
    node ``len(leaves) + i`` is the union of the two nodes ``pairs[i]``.
    ``parts`` lists for each query the nodes that make it up.
    """

    def __init__(self, queries: list[set[bytes]]):
        holders: dict[bytes, list[int]] = defaultdict(list)
        for i, terms in enumerate(queries):
            for term in terms:
                holders[term].append(i)
        groups: dict[tuple, list[bytes]] = defaultdict(list)
        for term in sorted(holders):
            groups[tuple(holders[term])].append(term)
        # Nodes that many queries hold come first, so that equal ones stand side by side.
        ranked = sorted(groups, key=lambda held: (-len(held), held))
        self.leaves = [groups[held] for held in ranked]
        self.parts: list[list[int]] = [[] for _ in queries]
        for node, held in enumerate(ranked):
            for i in held:
                self.parts[i].append(node)
        self.pairs: list[tuple[int, int]] = []
        while self._share_once():
            pass

    def _share_once(self) -> bool:
        """Join neighbouring nodes that two or more queries hold; false if there are none."""
        shared = {p: n for p, n in Counter(p for own in self.parts for p in pairwise(own)).items() if n > 1}
        nodes: dict[tuple[int, int], int] = {}
        for i, own in enumerate(self.parts):
            joined, at = [], 0
            while at < len(own):
                here = shared.get(tuple(own[at:at + 2]), 0)
                if here and here >= shared.get(tuple(own[at + 1:at + 3]), 0):
                    pair = (own[at], own[at + 1])
                    if pair not in nodes:
                        nodes[pair] = len(self.leaves) + len(self.pairs)
                        self.pairs.append(pair)
                    joined.append(nodes[pair])
                    at += 2
                else:
                    joined.append(own[at])
                    at += 1
            self.parts[i] = joined
        return bool(shared)

    def scores(self, terms: np.ndarray, docs: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
        """One row per query, one column per document, from the ``values`` of terms in documents.

        ``terms`` are numbered through ``leaves`` in order.
        """
        leaf_of = np.repeat(np.arange(len(self.leaves)), [len(leaf) for leaf in self.leaves])
        sums = np.zeros((len(self.leaves) + len(self.pairs), n_docs), np.int64)
        np.add.at(sums.reshape(-1), leaf_of[terms] * n_docs + docs, values)
        for node, (a, b) in enumerate(self.pairs, len(self.leaves)):
            np.add(sums[a], sums[b], out=sums[node])
        return np.array([sums[own].sum(axis=0) for own in self.parts])


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of a document, and how often it holds each wanted one."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shipped.value
        for batch in batches:
            totals, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found, n = Counter(), 0
                for words in terms_of(text or b""):
                    n += len(words)
                    found.update(map(wanted.get, words))
                found.pop(None, None)
                totals.append(n)
                terms += found.keys()
                counts += found.values()
                ends.append(len(terms))
            yield batch_of(COUNTED, [batch.column(0), totals, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms, pa.int32())),
                                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts, pa.int64()))])

    schema = "doc_id long, n long, terms array<int>, counts array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows ``query, score, lacks id, id`` of each query, best first."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, place < k]


def _rank(docs: DataFrame, queries: list[set[bytes]], k: int) -> DataFrame:
    """``query, rank, doc_id, score`` for queries numbered from 0."""
    sums = SharedSums(queries)
    vocabulary = {term: i for i, term in enumerate(term for leaf in sums.leaves for term in leaf)}
    counted = stage_table(_count_terms(docs, vocabulary), "terms")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    shipped = docs.sparkSession.sparkContext.broadcast((sums, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weight = shipped.value
        best, least = np.empty((4, 0), np.int64), np.ones(len(graph.parts), np.int64)
        for batch in batches:
            for at in range(0, len(batch), SCORED_TOGETHER):
                part = batch.slice(at, SCORED_TOGETHER)
                ids, terms, counts = part.column(0), part.column(2), part.column(3)
                own = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                length = np.array([10 + 90 * n * n_docs // n_terms if n else 0 for n in part.column(1).to_pylist()], np.int64)
                term, times = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                values = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[own]))
                scores = graph.scores(term, own, values, len(part))
                query, doc = np.nonzero(scores >= least[:, None])
                new = np.array([query, scores[query, doc], ids.is_null().to_numpy(zero_copy_only=False)[doc], ids.fill_null(0).to_numpy()[doc]], np.int64)
                best = _best(np.concatenate([best, new], axis=1), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield batch_of(FOUND, [best[0], pa.array(best[3], mask=best[2].astype(bool)), best[1]])

    found = counted.where(F.size("terms") > 0).mapInArrow(score, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each row of ``queries(item_id, text)``.

    ``docs`` has ``doc_id`` and ``text``.  A term weighs more the fewer documents hold it,
    counts more the oftener a document holds it, with falling returns, and less in
    long documents; all sums are exact integers.  Only scores above 0 count.  Ties go to the
    smaller ``doc_id``, documents without one last.  Null and empty texts have no
    terms.  Repeated rows of ``queries`` are answered once, rows of one id with different texts
    each; repeated documents count and rank as often as they come.

    Queries are taken in passes of about ``queries_per_pass``, each over all
    documents, so that what is sent to every task is bounded.
    """
    spark = docs.sparkSession
    items = stage_table(queries.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct(), "queries")
    passes = max(1, math.ceil(items.count() / queries_per_pass))
    results = []
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).orderBy("item_id", "text").collect()
        found = _rank(docs, [{t for words in terms_of(r.text.encode()) for t in words} for r in rows], k)
        names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], "query int, item_id long")
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return every

"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are grouped into lists around centroids.  A vector near a border is
stored in each list it is almost as close to, so a search needs few lists.  The
centroids are small enough to sit in memory as a graph; a query walks it to
its nearest lists and keeps those that are not much farther than the nearest
one.  How much farther pays off is measured, not guessed: it is set so that
sample queries find the wanted share of their true neighbours.

Lists and queries meet in a shuffle.  Both sides of a large list are cut into
blocks, so no task ever holds a whole list, however popular it is.  Scores are
computed in double precision on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetile.llm.texts import batch_of, bounded_sample, key_runs
from spacetile.sources.shared import stage_table

# Vectors that the centroids are fitted on, at most.
FIT_ROWS = 20_000
# Lists: one for so many vectors, within these limits.
LIST_ROWS, FEWEST_LISTS, MOST_LISTS = 4000, 64, 4096
# A vector joins further lists up to this many times its least distance, and at most so many.
BORDER, COPIES = 1.03, 3
LINKS = 12
# Queries whose true neighbours set the pruning ratio.
TRIALS = 100
# Vectors, and queries, of a list that one task compares at a time.
BLOCK_ROWS = 20_000


def usable(vector: str) -> Column:
    """Whether an array column holds a vector of finite numbers that is not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def balanced_centroids(points: np.ndarray, lists: int, *, rounds: int = 15, seed: int = 5) -> np.ndarray:
    """k-means in which crowded centroids become less attractive, so that lists get similar sizes."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), lists, replace=False)].copy()
    price = np.zeros(lists)
    for _ in range(rounds):
        distance = ((centroids**2).sum(1) + price)[None] - 2 * points @ centroids.T
        nearest = distance.argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        price += 0.05 * (sizes / (len(points) / lists) - 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
    return centroids


@dataclass
class CentroidGraph:
    """Centroids in memory, each linked to its nearest ones.

    Vectors are scaled by the largest length and get one more component that
    gives them all length one; then the nearest point has the largest product.
    """

    centroids: np.ndarray
    links: np.ndarray
    longest: float

    @staticmethod
    def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
        scaled = vectors / longest
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))])

    @staticmethod
    def aim(queries: np.ndarray) -> np.ndarray:
        return np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        squares = (lifted**2).sum(1)[:, None] + (self.centroids**2).sum(1)[None] - 2 * lifted @ self.centroids.T
        return np.sqrt(np.maximum(squares, 1e-12))

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and lists of every copy of ``vectors``."""
        distance = self.distances(self.lift(vectors, self.longest))
        nearest = np.argpartition(distance, min(COPIES, distance.shape[1]) - 1, axis=1)[:, :COPIES]
        own = np.take_along_axis(distance, nearest, 1)
        row, place = np.nonzero(own <= BORDER * own.min(1, keepdims=True))
        return row, nearest[row, place]

    def search(self, aimed: np.ndarray, ratio: float, sizes: np.ndarray, least: int) -> list[int]:
        """Lists within ``ratio`` times the distance of the nearest, and more until they hold ``least`` vectors."""
        def far(some: np.ndarray) -> np.ndarray:
            return np.sqrt(((self.centroids[some] - aimed) ** 2).sum(1))

        seen = np.zeros(len(self.centroids), bool)
        seen[0] = True
        open_ = [(float(far(np.array([0]))[0]), 0)]
        found: list[tuple[float, int]] = []
        best, held = open_[0][0], 0
        while open_:
            distance, at = heapq.heappop(open_)
            # The way to a near list may lead over slightly farther ones.
            if distance > 1.1 * ratio * best and held >= least:
                break
            found.append((distance, at))
            best = min(best, distance)
            held += int(sizes[at])
            new = self.links[at][~seen[self.links[at]]]
            seen[new] = True
            for d, n in zip(far(new).tolist(), new.tolist(), strict=True):
                heapq.heappush(open_, (d, n))
        chosen, held = [], 0
        for distance, at in sorted(found):
            if distance > ratio * best and held >= least:
                break
            chosen.append(at)
            held += int(sizes[at])
        return chosen


def build_graph(sample: np.ndarray, lists: int, longest: float) -> CentroidGraph:
    lifted = CentroidGraph.lift(sample, longest)
    centroids = balanced_centroids(lifted, min(lists, len(sample)))
    squares = (centroids**2).sum(1)
    distance = squares[:, None] + squares[None] - 2 * centroids @ centroids.T
    near = np.argsort(distance, axis=1, kind="stable")[:, 1:LINKS + 1]
    # One ring through all centroids keeps the graph connected.
    ring = np.roll(np.arange(len(centroids)), -1)[:, None]
    return CentroidGraph(centroids, np.hstack([near, ring]), longest)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """For each query its ``k`` best of ``vectors``: query ids, vector ids and scores; ties go to smaller ids."""
    out: list[tuple] = []
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ vectors.T
        for query_id, query, scores in zip(query_ids[start:start + 256], queries[start:start + 256], rough, strict=True):
            least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
            place = np.flatnonzero(scores >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else ids == ids)
            place = place[ids[place] != query_id]
            # Summed for each pair alone, so that equal vectors have equal scores wherever they lie.
            exact = (vectors[place] * query).sum(1)
            order = np.lexsort((ids[place], -exact))[:k]
            out.append((np.full(len(order), query_id), ids[place][order], exact[order]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.array([], int),) * 2 + (np.array([]),)


FOUND = "query_id long, vec_id long, score double"
FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def exact_neighbours(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """True neighbours of a few queries, by comparing each with every vector of ``vectors(vec_id, v)``."""
    ids, wanted = np.array([q for q, _ in queries]), np.array([v for _, v in queries], float)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch_of(FOUND_ARROW, list(best_of(
                    ids, wanted, batch.column(0).to_numpy(), matrix(batch.column(1)), k)))

    return _top(vectors.select("vec_id", "v").mapInArrow(compare, FOUND), k)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, *, k: int = 20, recall: float = 0.97, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the rows to
    search for among all others.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores are ordered by id.  Rows without an
    id or with a vector that is null, zero, not finite or of another length than
    most take no part; of repeated ids one row counts.  ``recall`` is the share
    of true neighbours that sample queries must find.
    """
    spark = vectors.sparkSession
    valid = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    kinds = valid.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(length).alias("longest"))
    most = kinds.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("v") == most.n)
    sample = [r.v for r in bounded_sample(valid.select("vec_id", "v"), "vec_id", fit_rows).collect()]
    lists = min(max(most.rows // LIST_ROWS, FEWEST_LISTS), MOST_LISTS, max(1, len(sample) // 8))
    graph = spark.sparkContext.broadcast(build_graph(np.array(sample), lists, most.longest))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, home = graph.value.homes(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(home, pa.int32()), *[c.take(pa.array(row)) for c in batch.columns[:2]]],
                                                 names=["list", "vec_id", "v"])

    posted = stage_table(valid.mapInArrow(store, "list int, vec_id long, v array<double>"), "lists")
    sizes = np.zeros(lists, int)
    for r in posted.groupBy("list").count().collect():  # one row per list
        sizes[r["list"]] = r["count"]

    trials = [(r.vec_id, r.v) for r in bounded_sample(valid.where("q").select("vec_id", "v"), "vec_id", TRIALS).collect()]
    if not trials:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ratio = _pruning_ratio(graph.value, trials, exact_neighbours(posted, trials, k), posted, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = graph.value
                found = [own.search(a, ratio, sizes, 8 * k) for a in own.aim(matrix(batch.column(1)))]
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found), pa.int32()), *[c.take(pa.array(row)) for c in batch.columns[:2]]],
                    names=["list", "vec_id", "v"])

    routed = stage_table(valid.where("q").mapInArrow(route, "list int, vec_id long, v array<double>"), "routed")
    # Both sides of a list are dealt into blocks, and every pair of blocks meets in one place.
    blocks = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("vector_blocks")).join(
        routed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks")), "list")
    blocks = F.broadcast(blocks)  # at most MOST_LISTS rows

    def dealt(side: DataFrame, own: str, other: str, kind: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own))
        copies = side.join(blocks, "list").withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = (mine, F.col("other")) if kind else (F.col("other"), mine)
        return copies.select(F.xxhash64("list", *[p.cast("long") for p in pair]).alias("place"), F.lit(kind).alias("kind"), "vec_id", "v")

    meeting = (dealt(posted, "vector_blocks", "query_blocks", 1)
               .unionByName(dealt(routed, "query_blocks", "vector_blocks", 0))
               .repartition("place").sortWithinPartitions("place"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, "place"):
            kind, ids, v = group["kind"].to_numpy(), group["vec_id"].to_numpy(), matrix(group["v"])
            yield batch_of(FOUND_ARROW, list(best_of(ids[kind == 0], v[kind == 0], ids[kind == 1], v[kind == 1], k)))

    return _top(meeting.mapInArrow(compare, FOUND), k)


def _pruning_ratio(
    graph: CentroidGraph, trials: list[tuple[int, list[float]]], truth: DataFrame, posted: DataFrame, recall: float
) -> float:
    """The smallest distance ratio at which the trial queries reach ``recall``."""
    near = truth.join(posted.select("list", "vec_id"), "vec_id").groupBy("query_id", "vec_id").agg(
        F.collect_set("list").alias("lists")).collect()  # k rows per trial
    distance = dict(zip([q for q, _ in trials], graph.distances(graph.aim(np.array([v for _, v in trials], float))), strict=True))
    needed = sorted([distance[r.query_id][r.lists].min() / distance[r.query_id].min() for r in near])
    return float(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1e-9 if needed else 1.0

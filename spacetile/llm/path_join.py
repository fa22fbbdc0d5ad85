"""Near-duplicate documents: a Jaccard join on word shingles along chosen paths.

Two texts are alike if the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  Every set picks a few of its shingles by a
random order that all sets share, so similar sets pick the same ones.  Sets
that share a picked shingle form a group.  Groups that are too large to compare
are split by the next shingles their members pick, and so on along a path;
groups whose members mostly stay together are truly alike and are compared in
blocks.  The whole is repeated with other orders until a pair at the threshold
is found with the wanted probability.

Equal sets are one node from the start.  Small sketches first rule out most
pairs, and only sets that remain are compared shingle by shingle.  A pair that
meets in several groups counts in one of them, so links are counted without
ever listing all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.llm.texts import batch_of, key_runs, tidy
from spacetile.operators.components import connected_components
from spacetile.sources.shared import stage_table

SHINGLE_WORDS = 5
# Shingles a set picks at the first level of a path and at each further one, and the number of levels.
FIRST_PICKS, NEXT_PICKS, LEVELS = 4, 3, 5
# Groups up to this size are compared; larger ones are split.
GROUP_ROWS = 1000
# A group stays whole if this share of it would pick the same next shingle.
ALIKE = 0.7
SKETCH_BINS = 128
REMEMBERED_WORDS = 200_000
# Texts whose descriptions are handed on together.
TEXTS_TOGETHER = 500
# Bits for each id that is looked up while reading, and in all (32 MB).
BITS_PER_ID, MOST_BITS = 32, 1 << 28

_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = values + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingles."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        """Lower-case words, five at a time; a shorter text is one shingle, one without words has none."""
        words = text.lower().encode().split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        count = max(len(codes) - SHINGLE_WORDS + 1, min(len(codes), 1))
        total = np.zeros(count, np.uint64)
        for i in range(min(SHINGLE_WORDS, len(codes))):
            total = mix(total + codes[i:i + count], i + 1)
        return np.unique(total)


def picks(shingles: np.ndarray, run: int, level: int) -> np.ndarray:
    """The first few shingles in the order of one run and level."""
    order = mix(shingles, 100 * run + level + 1)
    count = FIRST_PICKS if level == 0 else NEXT_PICKS
    return np.partition(order, count - 1)[:count] if len(order) > count else order


def sketch(shingles: np.ndarray) -> bytes:
    """One byte for each of ``SKETCH_BINS`` random parts of all shingles: 0 if the set has none there."""
    order = np.sort(mix(shingles))
    parts = (order >> np.uint64(57)).astype(int)
    found, first = np.unique(parts, return_index=True)
    out = np.zeros(SKETCH_BINS, np.uint8)
    out[found] = (mix(order[first], 1) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return out.tobytes()


def runs_for(threshold: float, recall: float) -> int:
    """Repetitions after which a pair at the threshold is found with probability ``recall``.

    Such a pair misses all picks of a level if as many own shingles of one set
    come first; a path at full depth must survive every level.
    """
    own = (1 - threshold) / 2
    def missed(count: int) -> float:
        return min(1.0, 2 * (own / (own + threshold)) ** count)

    found = (1 - missed(FIRST_PICKS)) * (1 - missed(NEXT_PICKS)) ** (LEVELS - 1)
    runs = 1
    while (1 - found) ** runs > 1 - recall:
        runs += 1
    return runs


def describe(docs: DataFrame, runs: int) -> DataFrame:
    """For every row with words its set's fingerprint, size, sketch and picked shingles."""
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.binary()), ("size", pa.int64()), ("sketch", pa.binary()),
                        ("picked", pa.list_(pa.list_(pa.int64())))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                rows = []
                for doc, text in zip(*[c.to_pylist() for c in batch.slice(at, TEXTS_TOGETHER).columns], strict=True):
                    own = shingler.shingles(text or "")
                    if len(own):
                        picked = [picks(own, r, n).astype(np.int64) for r in range(runs) for n in range(LEVELS)]
                        rows.append((doc, hashlib.blake2b(own.tobytes(), digest_size=16).digest(), len(own), sketch(own), picked))
                if rows:
                    yield batch_of(schema, list(zip(*rows, strict=True)))

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        tidy(read), "doc_id long, print binary, size long, sketch binary, picked array<array<long>>")


def groups_of(nodes: DataFrame, run: int) -> DataFrame:
    """``doc_id``, ``group`` and ``rows`` of all groups of two sets or more that one run compares."""
    at = run * LEVELS
    open_ = nodes.select("doc_id", F.explode(F.col("picked")[at]).alias("group"))
    done = []
    for level in range(LEVELS):
        sizes = open_.groupBy("group").agg(F.count("*").alias("rows")).where("rows > 1")
        if level:
            # A group that hardly splits is alike: keep it whole and drop its parts.
            sizes = open_.groupBy("parent", "parent_rows", "group").agg(F.count("*").alias("rows"))
            sizes = stage_table(sizes.where("rows > 1"), "sizes")
            whole = sizes.where(F.col("rows") >= ALIKE * F.col("parent_rows")).select("parent").distinct()
            done.append(parents.join(whole, F.col("group") == F.col("parent"), "left_semi"))
            sizes = sizes.join(whole, "parent", "left_anti").select("group", "rows")
        members = stage_table(open_.select("doc_id", "group").join(sizes, "group"), "members")
        last = level + 1 == LEVELS
        done.append(members if last else members.where(F.col("rows") <= GROUP_ROWS))
        parents = members.where(F.col("rows") > GROUP_ROWS)
        if last or parents.isEmpty():
            break
        step = nodes.select("doc_id", F.col("picked")[at + level + 1].alias("next"))
        open_ = parents.join(step, "doc_id").select(
            "doc_id", F.col("group").alias("parent"), F.col("rows").alias("parent_rows"), F.explode("next").alias("next"))
        open_ = open_.withColumn("group", F.xxhash64("parent", "next")).drop("next")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "group", "rows")


def elsewhere(group: int, groups: list[np.ndarray]) -> np.ndarray | None:
    """Pairs of members that also meet in a group with a smaller number, where they are compared instead."""
    owner = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    every = np.concatenate(groups)
    owner, every = owner[every < group], every[every < group]
    shared, place, count = np.unique(every, return_inverse=True, return_counts=True)
    if not (count > 1).any():
        return None
    together = np.zeros((len(groups), len(groups)), bool)
    for start in range(0, len(shared), 4096):
        part = (place >= start) & (place < start + 4096) & (count[place] > 1)
        held = np.zeros((len(groups), min(4096, len(shared) - start)), np.float32)
        held[owner[part], place[part] - start] = 1
        together |= held @ held.T > 0
    return together


def pairs_to_check(group: int, blocks: np.ndarray, sizes: np.ndarray, groups: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs (row before column) that this group compares, as far as sizes allow a match."""
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    wanted = np.triu(small >= threshold * large, 1)
    if blocks.min() != blocks.max():
        wanted &= blocks[:, None] != blocks[None]  # inside a block, pairs are compared once elsewhere
    if (other := elsewhere(group, groups)) is not None:
        wanted &= ~other
    return wanted


def _group_columns(group: pa.Table) -> tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]:
    groups = [np.array(g) for g in group["groups"].to_pylist()]
    return group["group"][0].as_py(), group["block"].to_numpy(), group["size"].to_numpy(), groups


def dealt(members: DataFrame) -> DataFrame:
    """Give each member a place for every block of its group that its own block is compared with."""
    blocks = F.ceil(F.col("rows") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    spread = members.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    place = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    return spread.withColumn("place", place).drop("other", "rows")


def likely_members(nodes: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """``doc_id``, ``place``, ``group``, ``block`` where a set has a partner that may be similar by their sketches."""
    facts = nodes.select("doc_id", "size", "sketch").join(
        members.groupBy("doc_id").agg(F.collect_set("group").alias("groups")), "doc_id")
    rows = dealt(members).join(facts, "doc_id").repartition("place").sortWithinPartitions("place")
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("group", pa.int64()), ("block", pa.int32())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for table in key_runs(batches, "place"):
            if len(table) < 2:
                continue
            wanted = pairs_to_check(*_group_columns(table), threshold)
            if not wanted.any():
                continue
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_BINS)
            alive = np.zeros(len(table), bool)
            for i in np.flatnonzero(wanted.any(1)):
                others = np.flatnonzero(wanted[i])
                theirs = sketches[others]
                equal = ((theirs == sketches[i]) & (theirs > 0)).sum(1)
                union = ((theirs > 0) | (sketches[i] > 0)).sum(1)
                # Four standard deviations below what a pair at the threshold shows.
                hit = others[equal >= threshold * union - 4 * np.sqrt(threshold * (1 - threshold) * union)]
                alive[hit] = True
                alive[i] |= len(hit) > 0
            if alive.any():
                held += zip(*[table[c].filter(pa.array(alive)).to_pylist() for c in schema.names], strict=True)
            if len(held) > 10_000:
                yield batch_of(schema, list(zip(*held, strict=True)))
                held = []
        if held:
            yield batch_of(schema, list(zip(*held, strict=True)))

    return rows.mapInArrow(tidy(compare), "doc_id long, place long, group long, block int")


def count_links(table: pa.Table, threshold: float) -> list[tuple[int, int, int]]:
    """``(doc_id, smallest connected doc_id, similar documents)`` for the linked members of one place."""
    wanted = pairs_to_check(*_group_columns(table), threshold)
    if not wanted.any():
        return []
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sizes = np.diff(begins)
    inside = np.zeros(int(codes.max()) + 1, np.int32)
    left, right = [], []
    for i in np.flatnonzero(wanted.any(1)):
        own = codes[begins[i]:begins[i + 1]]
        inside[own] = 1
        common = np.add.reduceat(inside[codes[begins[i + 1]:]], begins[i + 1:-1] - begins[i + 1])
        rest = np.arange(i + 1, len(sets))
        hit = rest[wanted[i, i + 1:] & (common >= threshold * (sizes[i] + sizes[rest] - common) - 1e-9)]
        inside[own] = 0
        left.append(np.full(len(hit), i))
        right.append(hit)
    left, right = np.concatenate(left), np.concatenate(right)
    ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        if (before == root).all():
            break
    linked = links > 0
    return list(zip(ids[linked].tolist(), root[linked].tolist(), links[linked].astype(int).tolist(), strict=True))


def roughly_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most rows of ``docs`` whose ``doc_id`` isn't in ``wanted``, where they are read.

    A table of bits, one for every hash of an id and at most ``MOST_BITS`` long, goes to every
    task.  A few other rows stay, so a join must follow; it then moves few texts.
    """
    bits = min(MOST_BITS, 1 << max(16, (BITS_PER_ID * wanted.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    words = wanted.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(p & 63))")).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shipped.value[at >> 6] >> (at & 63)) & 1 == 1)

    return docs.where(marked(place))


def near_duplicates(docs: DataFrame, *, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs(doc_id, text)``.

    Documents linked directly or through others share a class, named after its
    smallest ``doc_id``.  ``n_links`` is the number of other documents at least
    ``threshold`` similar to this one, exact copies included.  Null, empty and
    blank texts are like no other text.  Rows that repeat a ``doc_id`` and its
    text count once; rows without an id get no class.  Other columns are ignored.
    """
    runs = runs_for(threshold, recall)
    described = stage_table(describe(docs, runs), "described")
    prints = described.select("doc_id", "print").distinct()
    # Copies become one node, counted before the shuffle.
    copies = stage_table(prints.groupBy("print").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "copies")
    nodes = described.join(copies.select("print", F.col("node").alias("doc_id")), ["print", "doc_id"], "left_semi")
    nodes = stage_table(nodes.dropDuplicates(["doc_id"]), "nodes")
    members = groups_of(nodes, 0)
    for run in range(1, runs):
        members = members.unionByName(groups_of(nodes, run))
    members = stage_table(members.dropDuplicates(["doc_id", "group"]), "groups")
    likely = stage_table(likely_members(nodes, members, threshold), "likely")

    # Each remaining text is read once more, and its shingles go where they are compared.
    all_groups = members.join(likely.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.collect_set("group").alias("groups"))
    places = likely.groupBy("doc_id").agg(F.collect_list(F.struct("place", "group", "block")).alias("places"))
    work = stage_table(places.join(all_groups, "doc_id").join(
        copies.select(F.col("node").alias("doc_id"), "copies", "print").dropDuplicates(["doc_id"]), "doc_id"), "work")
    schema = pa.schema([("place", pa.int64()), ("group", pa.int64()), ("block", pa.int32()), ("doc_id", pa.int64()),
                        ("copies", pa.int64()), ("size", pa.int64()), ("groups", pa.list_(pa.int64())), ("shingles", pa.binary())])

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            rows, held = [], 0
            for r in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                doc, text, where, groups, count = r
                own = shingler.shingles(text or "")
                for p in where:
                    rows.append((p["place"], p["group"], p["block"], doc, count, len(own), groups, own.tobytes()))
                    held += own.nbytes
                if held > 16 << 20:
                    yield batch_of(schema, list(zip(*rows, strict=True)))
                    rows, held = [], 0
            if rows:
                yield batch_of(schema, list(zip(*rows, strict=True)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])
        for table in key_runs(batches, "place"):
            if len(table) > 1 and (rows := count_links(table, threshold)):
                yield batch_of(found_schema, list(zip(*rows, strict=True)))

    texts = roughly_wanted(docs.select("doc_id", "text"), work.select("doc_id")).join(work.drop("print"), "doc_id").select("doc_id", "text", "places", "groups", "copies")
    sets = texts.mapInArrow(tidy(unfold), "place long, group long, block int, doc_id long, copies long, size long, "
                                    "groups array<long>, shingles binary")
    links = stage_table(sets.repartition("place").sortWithinPartitions("place").mapInArrow(
        tidy(verify), "a long, b long, links long"), "links")

    classes = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes_known = copies.join(classes, "node", "left").join(counts, "node", "left").select(
        "print", F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = prints.join(nodes_known, "print").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_near_duplicates(docs: DataFrame, *, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The rows of ``docs`` without those of all but the smallest ``doc_id`` of each class; rows without an id stay."""
    classes = near_duplicates(docs, threshold=threshold, recall=recall)
    dropped = stage_table(classes.where("class_id < doc_id").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

"""Packing tokenised documents into training sequences of a fixed length.

Every task packs its own documents online in bounded space: it keeps a fixed
number of open windows, puts a document into the one where it fits best and,
when it fits into none, fills the fullest window with the document's head,
emits it and goes on with the rest.  What is left open at a task's end, at most
a few windows, goes with its token ids into one stream over all tasks, which is
cut at the sequence length.  So only the last sequence of all needs padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spacetile.llm.texts import batch_of, tidy, words_of
from spacetile.sources.shared import stage_table

# Distinct words whose ids one Python worker remembers before it forgets those that came up only once.
REMEMBERED_WORDS = 300_000
# Bytes of text tokenised together and new words given to the tokenizer together.
GROUP_BYTES, WORDS_TOGETHER = 1 << 20, 200
# Pieces that a task hands on together.
ROWS_TOGETHER = 500
# Plain words are small Latin letters, which the tokenizer's normalizer leaves as they are, with punctuation behind them.
SPACE, LETTER, SIGN, OTHER = range(4)
CLASS = np.full(256, OTHER, np.uint8)
CLASS[list(b" \t\n\v\f\r")] = SPACE
CLASS[[*range(ord("a"), ord("z") + 1), 0xC3, *range(0x9F, 0xC0)]] = LETTER
CLASS[list(b".,#$%&*!?;:")] = SIGN
DIVISION_SIGN = b"\xc3\xb7"  # the only other character of the letters' bytes
END_OF_WORD = "</w>"
# Sequence numbers: a task's number and a count within it; above them, those of the merged leftovers.
TASK_SHIFT = 32
MERGED = 1 << 60

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECES_ARROW = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PIECES.split(", ")])


def word_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of lower-case bytes, plain ones cut before the punctuation behind them, and where each word begins among the parts."""
    kind = CLASS[data]
    kind[:-1][(data[:-1] == DIVISION_SIGN[0]) & (data[1:] == DIVISION_SIGN[1])] = OTHER
    begins = np.zeros(len(data), bool)
    begins[starts] = True
    inside = ~begins[1:]
    resumed = (kind[:-1] == SIGN) & (kind[1:] == LETTER) & inside
    odd = kind == OTHER
    odd[1:] |= resumed
    odd = np.logical_or.reduceat(odd, starts)
    cuts = np.flatnonzero((kind[:-1] == LETTER) & (kind[1:] == SIGN) & inside) + 1
    cuts = cuts[~odd[np.searchsorted(starts, cuts, "right") - 1]]
    begins[cuts] = True
    at = np.flatnonzero(begins)
    lengths = np.sort(np.concatenate([ends, cuts])) - at
    held = data[kind != SPACE]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    parts = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(held)])
    return parts, np.searchsorted(at, starts)


def only_letters(words: pa.Array) -> np.ndarray:
    """Which parts of words hold nothing but letters."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    kind = CLASS[data]
    kind[:-1][(data[:-1] == DIVISION_SIGN[0]) & (data[1:] == DIVISION_SIGN[1])] = OTHER
    return np.logical_and.reduceat(kind == LETTER, offsets[:-1] - offsets[0])


class WordTokenizer:
    """Token ids of texts by a byte-level BPE tokenizer whose tokens never reach over the end of a word.

    It lowers case, takes a run of letters as one word and a run of punctuation as
    another, and marks tokens that end a word by ``</w>``.  Only distinct words go through
    the tokenizer.  They are remembered for a while, in a few arrays for all of them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # For plain words the same model does without the search for characters to change and places to cut.
        own = json.loads(definition)
        cuts = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        self.model = Tokenizer.from_str(json.dumps(own | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": cuts}}))
        vocabulary = own["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(END_OF_WORD)]] = True
        # Remembered words, the ids of all of them in a row, how many each has, and whether it came up again.
        self.known = pa.array([], pa.large_binary())
        self.ids, self.counts, self.again = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, bool)

    def _forget(self) -> None:
        self.known = self.known.filter(pa.array(self.again))
        self.ids = self.ids[np.repeat(self.again, self.counts)]
        self.counts = self.counts[self.again]
        self.again = np.zeros(len(self.counts), bool)

    def _learn(self, plain: pa.Array, others: pa.Array) -> None:
        ids, counts = [self.ids], [self.counts]
        for i in range(0, len(plain), WORDS_TOGETHER):
            (code,) = self.model.encode_batch_fast(
                [b" ".join(plain.slice(i, WORDS_TOGETHER).to_pylist()).decode()], add_special_tokens=False)
            ids.append(np.array(code.ids, "<u4"))
            counts.append(np.diff(np.flatnonzero(self.ends_word[ids[-1]]), prepend=-1))
        codes = self.tokenizer.encode_batch_fast([w.decode() for w in others.to_pylist()], add_special_tokens=False)
        own = [c.ids for c in codes]
        ids.append(np.fromiter(chain.from_iterable(own), "<u4"))
        counts.append(np.array(list(map(len, own)), np.int64))
        self.known = pa.concat_arrays([self.known, plain, others])
        self.ids, self.counts = np.concatenate(ids), np.concatenate(counts)
        self.again = np.append(self.again, np.zeros(len(plain) + len(others), bool))

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the remembered ones, learning new ones."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        number = np.array(pc.fill_null(pc.index_in(words, self.known), -1), np.int64)
        new = np.flatnonzero(number < 0)
        self.again[number[number >= 0]] = True
        if len(new):
            plain = only_letters(words)[new]
            groups = new[plain], new[~plain]
            number[np.concatenate(groups)] = len(self.known) + np.arange(len(new))
            self._learn(*[words.take(pa.array(g)) for g in groups])
        return number

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """For each text its ids, as little-endian unsigned 32-bit numbers; null is an empty text."""
        for data, words, starts, ends in words_of(texts, GROUP_BYTES):
            if not len(starts):
                yield from [b""] * len(words)
                continue
            parts, first = word_parts(data + 32 * ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8), starts, ends)
            coded = parts.dictionary_encode()
            number = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
            counts = self.counts[number]
            done = np.concatenate([[0], np.cumsum(counts)])
            begins = np.cumsum(self.counts) - self.counts
            ids = self.ids[np.repeat(begins[number] - done[:-1], counts) + np.arange(done[-1])]
            borders = done[np.append(first, len(parts))[np.concatenate([[0], np.cumsum(words)])]].tolist()
            yield from [ids[a:b].tobytes() for a, b in pairwise(borders)]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return WordTokenizer(definition)


class OpenWindows:
    """A fixed number of partly filled windows of ``size`` tokens."""

    def __init__(self, size: int, slots: int):
        self.size, self.slots = size, slots
        self.open: list[tuple[int, list]] = []  # tokens used, pieces

    def add(self, doc, ids: bytes) -> Iterator[list]:
        """Place a document; yields the pieces of every window that is full or given up for it.

        A piece is ``(doc, start, ids, offset)``.
        """
        total, at = len(ids) // 4, 0
        while total - at >= self.size:
            yield [(doc, at, ids[4 * at:4 * (at + self.size)], 0)]
            at += self.size
        while at < total:
            rest = total - at
            fitting = [i for i, (used, _) in enumerate(self.open) if used + rest <= self.size]
            if fitting:
                best = max(fitting, key=lambda i: self.open[i][0])
            elif len(self.open) < self.slots:
                self.open.append((0, []))
                best = len(self.open) - 1
            else:
                best = max(range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open[best]
            taken = min(rest, self.size - used)
            pieces.append((doc, at, ids[4 * at:4 * (at + taken)], used))
            at += taken
            self.open[best] = (used + taken, pieces)
            if used + taken == self.size:
                yield self.open.pop(best)[1]


def pack_documents(
    docs: DataFrame, tokenizer: str, *, size: int = 4096, end_id: int = 2, windows: int = 32
) -> DataFrame:
    """Pack the whole text of every row of ``docs(doc_id, text)`` into sequences of ``size`` tokens.

    ``tokenizer`` is the JSON definition of a tokenizer that treats ASCII white
    space as a border between words; each document ends with ``end_id``, so null and
    empty texts are one token long.  Returns one row per piece of a document:
    where the piece starts in it and how long it is, its token ids as
    little-endian unsigned 32-bit numbers, the document's length, its sequence and the offset there.  Each token lies in
    exactly one piece and sequences have no gaps.  Repeated rows and rows
    without an id are packed like any other; other columns are ignored.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    held = f"{PIECES}, task int"
    schema = PIECES_ARROW.append(pa.field("task", pa.int32()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        space, words, number = OpenWindows(size, windows), _tokenizer(shipped.value), 0
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1)), strict=True):
                ids += end
                for pieces in space.add((key, len(ids) // 4), ids):
                    for (doc, tokens), start, own, offset in pieces:
                        rows.append((doc, start, len(own) // 4, own, tokens, (task << TASK_SHIFT) + number, offset, None))
                    number += 1
                if len(rows) >= ROWS_TOGETHER:
                    yield batch_of(schema, list(zip(*rows, strict=True)))
                    rows = []
            if rows:
                yield batch_of(schema, list(zip(*rows, strict=True)))
        rows, at = [], 0
        for _, pieces in space.open:
            for (doc, tokens), start, own, _ in pieces:
                rows.append((doc, start, len(own) // 4, own, tokens, None, at, task))
                at += len(own) // 4
        if rows:
            yield batch_of(schema, list(zip(*rows, strict=True)))

    packed = stage_table(docs.select("doc_id", "text").mapInArrow(tidy(pack), held), "packed")
    left = packed.where("task is not null")
    # One row per task: where its leftovers begin in the stream of all leftovers.
    sums = left.groupBy("task").agg(F.sum("length").alias("tokens"))
    begins = sums.select("task", (F.sum("tokens").over(Window.orderBy("task")) - F.col("tokens")).alias("begin"))
    stream = left.join(begins, "task").select(
        "doc_id", "start", "doc_tokens", (F.col("begin") + F.col("offset")).alias("at"), "ids")
    return packed.where("task is null").drop("task").unionByName(
        stream.mapInArrow(lambda batches: _cut(batches, size), PIECES))


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut pieces of one gapless stream wherever a multiple of ``size`` is passed."""
    for batch in batches:
        rows = []
        for doc, start, tokens, at, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            done, length = 0, len(ids) // 4
            while done < length:
                offset = (at + done) % size
                taken = min(length - done, size - offset)
                own = ids[4 * done:4 * (done + taken)]
                rows.append((doc, start + done, taken, own, tokens, MERGED + (at + done) // size, offset))
                done += taken
        if rows:
            yield batch_of(PIECES_ARROW, list(zip(*rows, strict=True)))

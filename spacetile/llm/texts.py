"""Helpers that the text operators share."""

from __future__ import annotations

import ctypes
import gc
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of bytes other than ASCII white space.  All other bytes of a
# UTF-8 text lie above or between these, so the byte form splits like the text form.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one fold of a split by the CRC-32 of its key's text.

    Rows without a key are in no fold.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def bounded_sample(labels: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled rows, the same ones on every run, spread evenly by a hash of the key."""
    order = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    return labels.where(F.col(key).isNotNull()).orderBy(order, *labels.columns).limit(rows)


def words_of(texts: pa.Array, group_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Where the words of texts lie, for a few texts at a time; null is an empty text.

    Yields the bytes of texts that hold ``group_bytes`` together (or one longer text),
    the number of words of each, and where every word starts and ends in the bytes.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    borders = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    held = texts.buffers()[2]
    everything = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + group_bytes, "right")) - 1)
        data, own = everything[borders[at]:borders[to]], borders[at:to + 1] - borders[at]
        in_word = (data != 32) & ((data < 9) | (data > 13))
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = in_word[:-1], in_word[1:]
        inner = own[1:-1]
        before[inner[inner < len(data)]] = False  # a word ends with its text
        after[inner[inner > 0] - 1] = False
        starts, ends = np.flatnonzero(in_word & ~before), np.flatnonzero(in_word & ~after) + 1
        yield data, np.diff(np.searchsorted(starts, own)), starts, ends
        at = to


def distinct_words(texts: pa.Array, group_bytes: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Words with A-Z in lower case, for a few texts at a time as ``words_of`` takes them.

    Yields the number of words of each text, the distinct words, and for every word its number among these.
    """
    for data, counts, starts, ends in words_of(texts, group_bytes):
        held = data[(data != 32) & ((data < 9) | (data > 13))]
        held = held + 32 * ((held >= ord("A")) & (held <= ord("Z"))).view(np.uint8)
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(held)])
        coded = words.dictionary_encode()
        yield counts, coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def _give_back_memory() -> None:
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # in the GNU C library only
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Make a task return freed memory to the system, as Spark keeps its Python workers for later tasks."""

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _give_back_memory()
        yield from work(batches)
        _give_back_memory()

    return tidied


@contextmanager
def no_garbage_search() -> Iterator[None]:
    """Spare work on very many small objects, none of which refer to each other in cycles, the search for such cycles."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def batch_of(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A record batch from one list or array per column."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema)


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of equal values of ``key`` in sorted batches, across batch borders."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        start = 0
        for i in range(len(keys) + 1):
            if i < len(keys) and i > start and keys[i] == keys[start] or i == start < len(keys):
                continue
            if start < i:
                piece = batch.slice(start, i - start)
                if held and keys[start] != held_key:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(piece)
                held_key = keys[start]
                start = i
    if held:
        yield pa.Table.from_batches(held)

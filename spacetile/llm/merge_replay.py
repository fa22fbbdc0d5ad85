"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A text is cut into pieces by the tokenizer's split pattern; equal pieces get
equal ids.  Each task therefore collects the distinct pieces of a block of
documents and encodes them together: an inverted index holds, for every merge
that is possible somewhere, the positions of its left part, and the merges are
applied in rank order, each time updating only the neighbours of the merged
positions.  The ids are those that encoding each piece alone would give.
Nothing is shuffled, and each task keeps a bounded number of pieces.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from spacetile.llm.texts import batch_of

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces that one Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 400_000

_BYTES = [bytes([i]) for i in range(256)]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file: base64 token and rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Encode every word of ``words`` (none empty) by one replay of all merges."""
    part: list[bytes | None] = []
    for word in words:
        part.extend([_BYTES[b] for b in word])
        part.append(None)  # no pair crosses a word's end
    total = len(part)
    after = list(range(1, total + 1))
    before = list(range(-1, total - 1))
    places: dict[int, list[int]] = {}
    rank_of = ranks.get
    for i in range(total - 1):
        left, right = part[i], part[i + 1]
        if left is not None and right is not None and (rank := rank_of(left + right)) is not None:
            places.setdefault(rank, []).append(i)
    order = list(places)
    heapq.heapify(order)
    token_of = {}
    while order:
        rank = heapq.heappop(order)
        found = places.pop(rank, None)
        if found is None:
            continue
        found.sort()
        for n, i in enumerate(found):
            left = part[i]
            if left is None:
                continue
            j = after[i]
            right = part[j]
            if right is None:
                continue
            token = token_of.get(rank)
            if token is None:
                token = left + right
                if rank_of(token) != rank:
                    continue
                token_of[rank] = token
            elif left + right != token:
                continue
            part[i] = token
            part[j] = None
            k = after[i] = after[j]
            before[k] = i
            lower = False
            if (right := part[k]) is not None and (new := rank_of(token + right)) is not None:
                if new not in places:
                    places[new] = []
                    heapq.heappush(order, new)
                places[new].append(i)
                lower = new < rank
            h = before[i]
            if h >= 0 and (left := part[h]) is not None and (new := rank_of(left + token)) is not None:
                if new not in places:
                    places[new] = []
                    heapq.heappush(order, new)
                places[new].append(h)
                lower |= new < rank
            if lower and n + 1 < len(found):  # an earlier merge has become possible: it comes first
                places.setdefault(rank, []).extend(found[n + 1:])
                heapq.heappush(order, rank)
                break
    ids = []
    at = 0
    for word in words:
        own = []
        end = at + len(word)
        while at < end:
            own.append(ranks[part[at]])
            at = after[at]
        ids.append(own)
        at = end + 1
    return ids


class PieceCoder:
    """Encodes and decodes texts piece by piece, remembering pieces met before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def pieces(self, texts: list[str]) -> list[list[str]]:
        """The pieces of each text; afterwards all of them are known."""
        cut = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        for piece, ids in zip(new, replay_merges([p.encode() for p in new], self.ranks), strict=True):
            self.known[piece] = (np.array(ids, np.int32).tobytes(), b"".join([self.tokens[i] for i in ids]))
        return cut

    def encode(self, text: str) -> list[int]:
        """The token ids of one text."""
        (cut,) = self.pieces([text])
        return [i for p in cut for i in np.frombuffer(self.known[p][0], np.int32).tolist()]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def _coder(ranks: bytes, pattern: str) -> PieceCoder:
    return PieceCoder(parse_ranks(ranks), pattern)


# Characters of text that a task encodes together.
BLOCK_CHARS = 8_000_000


def encode_documents(docs: DataFrame, rank_file: bytes, *, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode the whole text of every row, and decode the ids again.

    ``docs`` has ``doc_id`` and ``text``; ``rank_file`` is the content of the
    vocabulary's rank file.  Returns, for each row, ``doc_id``, ``ids`` and
    ``decoded``, the bytes that the ids stand for.  Null and empty texts have no
    tokens; repeated rows are each returned; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])
    shipped = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shipped.value, pattern)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            start, chars = 0, 0
            for i, text in enumerate(texts):
                chars += len(text)
                if chars >= BLOCK_CHARS or i + 1 == len(texts):
                    yield batch_of(schema, [keys[start:i + 1], *_encoded(coder, texts[start:i + 1])])
                    start, chars = i + 1, 0

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def _encoded(coder: PieceCoder, texts: list[str]) -> tuple[pa.Array, list[bytes]]:
    """Ids and decoded bytes of each text."""
    ids, decoded = [], []
    for cut in coder.pieces(texts):
        codes = [coder.known[p] for p in cut]
        ids.append(b"".join([c[0] for c in codes]))
        decoded.append(b"".join([c[1] for c in codes]))
    ends = np.cumsum([0, *[len(i) // 4 for i in ids]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))), decoded

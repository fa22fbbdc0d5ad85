"""Short fingerprints of texts that tell how alike two texts are.

One-permutation MinHash over word shingles: every shingle is hashed once, the
hash range is cut into ``BINS`` bins, and each bin keeps its smallest hash.  A
bin that stays empty copies a filled one, chosen by an order that is random but the
same for all texts (optimal densification), so that a bin of two texts agrees with
a chance equal to their Jaccard similarity.  Only the ``BITS`` lowest bits of each
bin are stored; the share of bins that then agree by accident is taken out again
when two fingerprints are compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from spacetile.llm.texts import words_of

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
EMPTY = np.uint64(2**64 - 1)
# Bytes of text whose shingles are binned together.
GROUP_BYTES = 1 << 20


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, powers of an odd number, and the bins' search orders."""
    letters = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    letters[ord("A"):ord("Z") + 1] = letters[ord("a"):ord("z") + 1]  # case doesn't count
    pairs = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
    orders = np.argsort(_mixed((pairs + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)), axis=1, kind="stable")
    return letters, _powers(GROUP_BYTES), orders


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, 0x5851F42D4C957F2D, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``, a polynomial in its letters."""
    letters, powers, _ = _tables()
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # a long text passes in windows of bounded size
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + GROUP_BYTES, "right")))
        window = letters[data[starts[at]:ends[to - 1]]]
        offsets = starts[at:to] - starts[at]
        lengths = ends[at:to] - starts[at:to]
        longest = int(lengths.max())
        own = powers if longest <= len(powers) else _powers(longest)
        # Letters take the power of their place in the word; gaps between words take part in none.
        place = np.arange(len(window)) - np.repeat(offsets, np.diff(np.append(offsets, len(window))))
        sums = np.cumsum(window * own[np.minimum(place, longest - 1)])
        hashes[at:to] = sums[offsets + lengths - 1] - np.where(offsets > 0, sums[offsets - 1], np.uint64(0))
        at = to
    return _mixed(hashes)


def _shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle and the text that it is from.

    A text of fewer words than a shingle is one shingle, an empty text too.
    """
    text_of = np.repeat(np.arange(len(counts)), counts)
    factors = _mixed(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
    whole = max(0, len(words) - SHINGLE_WORDS + 1)
    hashes = sum((words[k:k + whole] * factors[k] for k in range(SHINGLE_WORDS)), np.zeros(whole, np.uint64))
    inside = text_of[:whole] == text_of[len(text_of) - whole:]
    ends = np.cumsum(counts)
    short = np.flatnonzero(counts < SHINGLE_WORDS)
    rest = [int(np.sum(words[ends[i] - counts[i]:ends[i]] * factors[:counts[i]])) % 2**64 for i in short]
    return (_mixed(np.concatenate([hashes[inside], np.array(rest, np.uint64)])),
            np.concatenate([text_of[:whole][inside], short]))


def _filled(bins: np.ndarray) -> np.ndarray:
    """Give every empty bin the value of the first filled bin in its search order."""
    orders = _tables()[2]
    full = bins.copy()
    text, own = np.nonzero(bins == EMPTY)
    for step in range(BINS):
        if not len(text):
            break
        found = bins[text, orders[own, step]]
        full[text, own] = found
        still = found == EMPTY
        text, own = text[still], own[still]
    return full


def fingerprints_of(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text; null is an empty text."""
    found: list[bytes] = []
    for data, counts, starts, ends in words_of(texts, GROUP_BYTES):
        hashes, text_of = _shingles(_word_hashes(data, starts, ends), counts)
        bins = np.full((len(counts), BINS), EMPTY)
        own = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
        np.minimum.at(bins.reshape(-1), text_of * BINS + own, hashes)
        low = (_filled(bins) & np.uint64(2**BITS - 1)).astype(np.uint8)
        bits = np.unpackbits(low[:, :, None], axis=2)[:, :, 8 - BITS:]
        packed = np.packbits(bits.reshape(len(counts), -1), axis=1)
        found += [row.tobytes() for row in packed]
    return found


def likeness_of(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two fingerprints, from 0 to 1; NaN for null."""
    size = BINS * BITS // 8
    known = [a is not None and b is not None for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)]
    out = np.full(len(known), np.nan)
    a, b = [np.frombuffer(b"".join(c.filter(pa.array(known)).to_pylist()), np.uint8).reshape(-1, size) for c in (left, right)]
    same = ~np.unpackbits(a ^ b, axis=1).reshape(len(a), BINS, BITS).any(axis=2)
    by_chance = 2.0**-BITS
    out[known] = np.clip((same.mean(axis=1) - by_chance) / (1 - by_chance), 0, 1)
    return out


@F.arrow_udf(BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a text, ``BINS * BITS / 8`` bytes.

    Words are split at ASCII white space and the case of A to Z doesn't count.  Equal
    texts have equal fingerprints.  Null counts as an empty text; texts of
    fewer than five words are alike only if all their words are the same.
    """
    return pa.array(fingerprints_of(text), pa.binary())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column function: how alike two fingerprinted texts are, from 0 to 1; null if one is null.

    The estimate of the Jaccard similarity of their five-word shingles has a standard
    error of about 0.02.
    """
    return pa.array(likeness_of(left, right), pa.float64(), from_pandas=True)

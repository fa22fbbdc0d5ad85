import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from spacetile.llm import fingerprints
from spacetile.llm.fingerprints import fingerprint, fingerprints_of, likeness, likeness_of


def similarity(a, b):
    sets = []
    for text in (a, b):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def made_up_pairs():
    """Texts of all lengths, each with a copy in which some words are others."""
    rng = random.Random(8)
    pairs = []
    for _ in range(300):
        words = [f"W{rng.randrange(10**6)}é" for _ in range(rng.choice([6, 30, 200, 2000]))]
        edited = list(words)
        for _ in range(rng.randrange(0, 1 + len(words) // 8)):
            edited[rng.randrange(len(words))] = "other"
        pairs.append((" ".join(words), "\n".join(edited).lower()))
    return pairs


def test_likeness_is_close_to_the_jaccard_similarity():
    left, right = (pa.array(side) for side in zip(*made_up_pairs()))
    got = likeness_of(pa.array(fingerprints_of(left)), pa.array(fingerprints_of(right)))
    errors = got - [similarity(a, b) for a, b in made_up_pairs()]
    assert abs(errors.mean()) < 0.01
    assert np.sqrt((errors**2).mean()) < 0.04
    # Texts of nothing in common.
    assert likeness_of(pa.array(fingerprints_of(left)[:-1]), pa.array(fingerprints_of(left)[1:])).mean() < 0.02


def test_fingerprint_depends_on_the_text_alone(monkeypatch):
    texts = [t for pair in made_up_pairs()[:40] for t in pair] + ["", None, " ", "a", "a b", "x" * 5000, "one two three four five"]
    together = fingerprints_of(pa.array(texts))
    assert together == [fingerprints_of(pa.array([t], pa.string()))[0] for t in texts]
    assert {len(f) for f in together} == {fingerprints.BINS * fingerprints.BITS // 8}
    monkeypatch.setattr(fingerprints, "GROUP_BYTES", 100)  # long texts then pass in many windows
    fingerprints._tables.cache_clear()
    assert fingerprints_of(pa.array(texts)) == together
    fingerprints._tables.cache_clear()
    assert fingerprints_of(pa.array([], pa.string())) == []


def test_columns(spark):
    rows = [(1, "a b c"), (2, "A  b\tc"), (3, ""), (4, None), (5, "a b d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("own", fingerprint("text"))
    first, empty = [frame.where(f"doc_id = {i}").select("own").first()[0] for i in (1, 3)]
    near = {r.doc_id: (r.a, r.b) for r in frame.select(
        "doc_id", likeness("own", F.lit(first)).alias("a"), likeness("own", F.lit(empty)).alias("b")).collect()}
    assert near[1][0] == near[2][0] == near[3][1] == near[4][1] == 1
    assert max(near[3][0], near[5][0], near[1][1]) < 0.1
    assert frame.select(likeness("own", F.lit(None).cast("binary")).alias("x")).first().x is None

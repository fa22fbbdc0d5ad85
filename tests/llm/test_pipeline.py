"""The whole way from documents to sequences, on made-up documents."""

import os
import random

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_documents_become_sequences(spark, scratch):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("stone", "river", "light", "paper") for b in ("ing", "er", "s", "ly", "less", "")]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "."]) for _ in range(n))
    good = [prose(rng.randrange(40, 200)) for _ in range(300)]
    junk = [" ".join("#$%" * rng.randrange(1, 4) + rng.choice(words) for _ in range(60)) for _ in range(60)]
    copies = good[:20] + [t + " end" for t in good[20:40] if len(t.split()) > 60]
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate([*good, *junk, *copies, None, ""])]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(0, 360, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(300))  # junk, copies and empty texts are gone, nothing else
    assert all(len(p.ids) == 4 * p.length for p in pieces)
    for doc in (0, 150, 299):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4")
        assert len(ids) == own[0].doc_tokens and ids[-1] == 2
    filled = {}
    for p in pieces:
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert max(filled.values()) <= 4096 and sum(n < 4096 for n in filled.values()) <= 1

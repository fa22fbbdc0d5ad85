import random

import pytest

from spacetile.llm import path_join
from spacetile.llm.path_join import near_duplicates, roughly_wanted, runs_for, without_near_duplicates


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows if i is not None}
    links = {i: {j for j in sets if j != i and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            low = min([label[i], *[label[j] for j in links[i]]])
            changed |= low != label[i]
            label[i] = low
    return {i: (label[i], len(links[i])) for i in sets}


def made_up_texts():
    """Copies, near copies at all distances, a passage that many texts share, and short texts."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(20, 300))]
        texts += [" ".join(base)] * rng.randrange(1, 4)
        for _ in range(rng.randrange(6)):
            edited = list(base)
            for _ in range(rng.randrange(1, 8)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    texts += [" ".join([word() for _ in range(30)] + passage + [word() for _ in range(30)]) for _ in range(40)]
    texts += ["a b", "A  b", "a b c", "", " \n", None, "one two three four five six", "é " * 50]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("group_rows", [1000, 8])
def test_equals_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(path_join, "GROUP_ROWS", group_rows)  # 8: nearly all groups are split or dealt into blocks
    rows = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows, rows[5], (None, "a b")]],
                                  "doc_id long, text string, print string, size int")
    got = near_duplicates(frame, recall=0.99999).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.class_id, r.n_links) for r in got if r.doc_id is not None} == brute_force(rows)
    kept = without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {c for c, _ in brute_force(rows).values()}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_more_runs_for_more_recall():
    assert runs_for(0.8, 0.9) == 1
    assert runs_for(0.8, 0.99999) > runs_for(0.8, 0.9)


def test_unwanted_rows_are_dropped_where_they_are_read(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    wanted = docs.where("doc_id % 100 = 7")
    kept = {r.doc_id for r in roughly_wanted(docs, wanted).collect()}
    assert kept >= {r.doc_id for r in wanted.collect()} and len(kept) < 1500
    assert roughly_wanted(docs, wanted.limit(0)).collect() == []

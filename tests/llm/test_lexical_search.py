import math
import random
import re

import pytest

from spacetile.llm.lexical_search import SharedSums, rank_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    """Every document's score for every query, straight from the definition."""
    counted = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in counted), sum(len(w) for _, w in counted)
    holding = {}
    for _, words in counted:
        for w in set(words):
            holding[w] = holding.get(w, 0) + 1
    found = []
    for item, text in queries:
        scores = []
        for i, words in counted:
            length = 10 + 90 * len(words) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * length)) for t in set(terms(text)) if t in words)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "the", "THE", "x_y", "a-b", "7"]
    text = lambda n: " ".join(rng.choice(words[:rng.randrange(1, len(words))]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(700)]
    docs += [(700, ""), (701, None), (702, "..."), (None, "w1 w2 w3"), (703, "w1 w2 w3"), (704, "w1 w2 w3"), (704, "w1 w2 w3"), (705, "w5 " * 3000)]
    queries = [(i, text(rng.randrange(1, 25))) for i in range(30)] + [(30, None), (31, ""), (32, "unseen"), (None, "w3 the"), (5, "w1 w2 w3")]
    return docs, queries


@pytest.mark.parametrize("per_pass", [1000, 12])
def test_equals_brute_force(spark, per_pass):
    docs, queries = made_up_rows()
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, score int")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    got = rank_documents(frame, asked, queries_per_pass=per_pass)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, queries, 10)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    none_asked = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert rank_documents(nothing, some.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert rank_documents(some, none_asked).collect() == []


def test_shared_sets_save_sums():
    queries = [{b"a", b"b", b"c", bytes([100 + i])} for i in range(8)] + [{b"a", b"b"}, {b"a", b"b"}]
    graph = SharedSums(queries)
    held = {i: set(leaf) for i, leaf in enumerate(graph.leaves)}
    for i, (a, b) in enumerate(graph.pairs, len(graph.leaves)):
        assert not held[a] & held[b]
        held[i] = held[a] | held[b]
    assert [set().union(*(held[n] for n in own)) for own in graph.parts] == queries
    assert len(graph.pairs) + sum(len(own) - 1 for own in graph.parts) < sum(len(q) - 1 for q in queries)


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr("spacetile.llm.lexical_search.PIECE_BYTES", 7)
    text = "Aé bb, ccc dddddddddddddddddddddddd e  " + "f" * 40
    assert [t.decode() for words in terms_of(text.encode()) for t in words] == terms(text)

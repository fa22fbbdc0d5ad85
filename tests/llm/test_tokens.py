"""BPE replay and packing against the tokenizer libraries."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from spacetile.llm import jobs, packing
from spacetile.llm.merge_replay import SPLIT_PATTERN, encode_documents, parse_ranks, replay_merges
from spacetile.llm.packing import pack_documents

# Texts made up for these tests.
TEXTS = ["The cat sat.", "", None, "aaaaaaa aaa  aaaa\t\n b", "日本語 🎉🎉 é é, don't <|endoftext|>", "x" * 3000,
         "word, word. A.B., 1.5 " * 900, "\x01 \x1c b", "The cat sat."]


@pytest.fixture(scope="module")
def docs_schema():
    return "doc_id long, text string, n_tokens string, ids int"


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def test_bpe_equals_library(spark, docs_schema):
    raw = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(raw), special_tokens={})
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)]
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, docs_schema), raw).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[doc].ids == ids
        assert got[doc].decoded == (text or "").encode()


def test_jobs_give_digests(spark, docs_schema, scratch):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, docs_schema).write.parquet(f"{scratch}/documents.parquet")
    raw = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(raw), special_tokens={})
    got = {r.doc_id: r for r in jobs.encode_documents(spark, scratch).collect()}
    for doc, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[doc].n_tokens == len(ids)
        assert got[doc].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    pieces = pack_documents(spark.read.parquet(f"{scratch}/documents.parquet"), tokenizer_file("word_bpe_49k.json").decode()).collect()
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in jobs.pack_documents(spark, scratch).collect()) == sorted(
        (r.doc_id, r.start, zlib.crc32(r.ids)) for r in pieces)


def test_merge_that_becomes_possible_late_comes_first():
    # "bc" (rank 6) opens the way for "abc" (rank 4), which must precede the second "bc".
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"d": 3, b"abc": 4, b"abcb": 5, b"bc": 6}
    assert replay_merges([b"abcbc"], ranks) == [[5, 2]]
    assert replay_merges([b"abcd", b"bcbc"], ranks) == [[4, 3], [6, 6]]


def test_every_token_lies_in_one_piece(spark, docs_schema):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS * 3)], docs_schema).repartition(4)
    pieces = pack_documents(docs, definition, size=64, windows=3).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, text in enumerate(TEXTS * 3):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids == np.array(ids[at:at + p.length], "<u4").tobytes()
            at += p.length
        assert at == len(ids)
    lengths = []
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        lengths.append(at)
    assert sorted(lengths)[1:] == [64] * (len(lengths) - 1)  # only one sequence needs padding


def test_nothing_to_pack(spark, docs_schema):
    empty = spark.createDataFrame([], docs_schema)
    assert pack_documents(empty, tokenizer_file("word_bpe_49k.json").decode()).collect() == []
    assert encode_documents(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect() == []


class CountingModel:
    """Passes texts on to a tokenizer and counts their words."""

    def __init__(self, model):
        self.model, self.words = model, 0

    def encode_batch_fast(self, texts, **options):
        self.words += sum(len(t.split()) for t in texts)
        return self.model.encode_batch_fast(texts, **options)


def test_words_go_through_the_tokenizer_once(monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 100_000)  # so that the same words come back many groups later
    coder = packing.WordTokenizer(tokenizer_file("word_bpe_49k.json").decode())
    coder.model = CountingModel(coder.model)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters[:15]]
    texts = pa.array([" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)])
    first = list(coder.encode(texts))
    assert list(coder.encode(texts)) == first
    assert coder.model.words == len(words)


def test_forgotten_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(packing, "GROUP_BYTES", 20)
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = [*TEXTS, "A÷b ÷ a÷", "a.b a. .a ...", "end", ".start", " ", "Éa É éÉ. a,é ", "ß ÿ. a\u0301.", "the end. the end. The cat"] * 2
    got = list(packing.WordTokenizer(definition).encode(pa.array(texts)))
    assert got == [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]

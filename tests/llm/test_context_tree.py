import collections
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import context_tree


def test_scores_of_documents(spark, sf001):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in text}
    tokens = {i: t.encode().lower().split() + [None] for i, t in text.items()}
    count = collections.Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(count.values())
    got = context_tree.score_corpus(spark, sf001).collect()
    assert len(got) == len(text)
    for r in got:
        own = tokens[r.doc_id]
        want = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(want, rel=1e-9)
    unseen = [r for r in got if r.held_out]
    size = sum(len(text[r.doc_id].encode()) for r in unseen)
    assert -sum(r.score for r in unseen) / math.log10(2) < 2.7 * size   # bits per byte


def test_next_byte_probabilities_add_up():
    data = np.random.default_rng(0).integers(97, 101, 5000)
    grams, n = np.unique(data[:-2] << 16 | data[1:-1] << 8 | data[2:], return_counts=True)
    seen = np.unique(grams >> 8)
    every = (np.append(seen, 5)[:, None] << 8 | np.arange(256)).ravel()   # one context is new
    every.sort()
    counts = np.zeros(len(every))
    counts[np.searchsorted(every, grams)] = n
    _, _, scores = context_tree.weigh(every, counts, 0, 2)
    assert np.allclose((10 ** scores).reshape(-1, 256).sum(axis=1), 1, atol=1e-9)


def test_weights_equal_direct_formula():
    """One decision, one split: the mixture is (estimate + product of the children) / 2."""
    grams = np.array([0, 255, 255 << 8, 255 << 8 | 255])
    _, mixture, _ = context_tree.weigh(grams, np.array([6, 0, 0, 4]), 0, 1)

    def kt(zeros, ones):
        p, a, b = 1.0, 0, 0
        for bit in [0] * zeros + [1] * ones:
            p *= ((b if bit else a) + 0.5) / (a + b + 1)
            a, b = a + (not bit), b + bit
        return p
    whole, split = kt(6, 4), kt(6, 0) * kt(0, 4)
    first = (whole * 6.5 / 11 + split * 6.5 / 7) / (whole + split)
    assert 1 - mixture[2, 0] == pytest.approx(first, abs=1e-9)


def test_subtrees_weighed_apart_equal_the_whole_tree(spark):
    texts = [b"one two three two one " * 9, b"two owls went to one tower", b"towns"]
    grams, n = context_tree.count_byte_strings(texts, [False, False, True])
    want = context_tree.weigh(grams, n, 0, context_tree.DEPTH)[2]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("doc_id") == 2).collect()}
    for i, score in enumerate(context_tree.log_probabilities(texts, grams, want)):
        assert got[i] == pytest.approx(score, rel=1e-5)


def test_rare_contexts_count_in_a_large_corpus(spark):
    # Random letters made up for the test: each long context occurs once in a text.
    text = "".join(chr(48 + x) for x in np.random.default_rng(1).integers(0, 64, 150_000))
    docs = spark.createDataFrame([(k, text) for k in range(3)], "doc_id long, text string")
    score = context_tree.score_documents(docs, F.col("doc_id") == 2).where("held_out").first().score
    assert -score / math.log10(2) < 4 * len(text)   # six bits a letter without long contexts


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "One one", 3), (3, "One one", 3), (None, "two", 4)],
                                 "doc_id long, text string, held_out long")
    got = context_tree.score_documents(docs, F.col("doc_id") == 1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [
        (0, 2, 2), (1, 1, 1), (2, 1, 1), (3, 3, 3), (3, 3, 3)]
    assert context_tree.score_documents(docs.limit(0), F.lit(False)).count() == 0
    alone = context_tree.score_documents(docs, F.lit(True)).where("doc_id = 3").first()
    assert alone.n_known == 0 and alone.score < 0


def test_groups_use_both_bytes_and_grow(spark, monkeypatch):
    endings = np.arange(1 << 16) << 8
    for size in (0, 10 << 30, 100 << 40):
        groups = context_tree._groups(size)
        assert set(np.bincount(context_tree._group_of(endings, groups))) == {(1 << 16) // groups}
    assert context_tree._groups(0) == 256 < context_tree._groups(100 << 30) < context_tree._groups(100 << 40) == 1 << 16
    letters = np.arange(97, 123)
    text = ((letters[:, None] << 8 | letters) << 8).ravel()
    assert np.bincount(context_tree._group_of(text, 256), minlength=256).max() < 10   # of 676 endings

    docs = spark.createDataFrame([(i, f"one {i} two three two one " * 9) for i in range(9)], "doc_id long, text string")
    few = {r.doc_id: r.score for r in context_tree.score_documents(docs, F.col("doc_id") == 2).collect()}
    monkeypatch.setattr(context_tree, "LEAST_GROUPS", 4096)
    for r in context_tree.score_documents(docs, F.col("doc_id") == 2).collect():
        assert r.score == pytest.approx(few[r.doc_id], rel=1e-5)

import hashlib

import numpy as np
import pytest

from reelhouse.llm import periodic


def plain_runs(words):
    """Compares the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= 12:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts():
    rng = np.random.default_rng(5)
    for case in range(700):
        letters = rng.integers(1, 5)
        text = rng.integers(0, letters, rng.integers(0, 60)).tolist()
        for _ in range(rng.integers(0, 4)):   # repeat stretches, also stretches that repeat already
            if text:
                a, b = sorted(rng.integers(0, len(text) + 1, 2).tolist())
                text = text[:b] + text[a:b] * int(rng.integers(1, 5)) + text[b - (b - a) // 2:]
        yield [f"w{x}".encode() for x in text[:700]]
    yield [b"same"] * 900
    broken = [b"a", b"b"] * 40 + [b"a"]
    yield broken * 4                          # many periods meet where the pattern breaks
    yield [b"a", b"b", b"c"] * 50 + [b"a", b"b"] * 50 + [b"a", b"b", b"c"] * 50


def test_runs_equal_those_of_a_full_comparison():
    texts = list(made_up_texts())
    found = periodic.runs_of_texts(texts)
    longest = 0
    for text, runs in zip(texts, found):
        assert [tuple(r) for r in runs.tolist()] == plain_runs(text)
        longest = max([longest, *runs[:, 2].tolist()])
    assert longest > 100


def test_collapsed_text_keeps_one_period(spark):
    loop = " ".join(f"w{k}" for k in range(30))
    rows = [(1, f"start {loop} {loop}\t{loop} w0 w1 end", 7), (2, None, 7), (3, " \n", 7), (None, "é " * 40, 7),
            (2, None, 7), (4, "no loop here", 7), (5, "x y " * 12, 7), (6, " ".join(["a b c d"] * 40_000), 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic.collapse_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) and periodic.collapse_runs(docs.limit(0)).count() == 0
    assert got[1].collapsed == f"start {loop} end"
    assert [tuple(r) for r in got[1].runs] == [(1, 92, 30)]
    assert (got[2].collapsed, got[2].n_words, got[2].runs) == ("", 0, [])
    assert got[None].collapsed == "é" and got[4].collapsed == "no loop here"
    assert got[5].collapsed == "x y" and got[6].collapsed == "a b c d"

    digest = {r.doc_id: r for r in periodic.digest_runs(found).collect()}
    assert digest[1][1:6] == (1, 1, 92, 30, 3066)
    assert digest[1].runs_sha256 == hashlib.sha256(b"1,92,30\n").hexdigest()
    assert digest[2][1:6] == (0, None, None, None, None)
    assert digest[2].runs_sha256 == digest[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()

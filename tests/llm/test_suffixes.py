import hashlib
import random

import numpy as np
import pytest

from reelhouse.llm import suffixes

L = suffixes.LENGTH


def plain_removal(texts):
    """Covered bytes of each document, window by window."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - L + 1):
            window = text[i:i + L]
            if window in seen:
                gone[i:i + L] = b"\1" * L
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[doc_id] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    passage = " ".join(word() for _ in range(60))
    line = "".join(rng.choice("xyz ") for _ in range(75))
    texts = {0: None, 1: "", 2: "short", 3: "a" * 99, 4: "a" * 100, 5: "a" * 450, 6: "ab " * 200}
    for i in range(7, 90):
        parts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(3)]
        kind = rng.randrange(5)
        if kind == 0:
            parts.insert(1, passage[rng.randrange(50):][:rng.randint(90, 300)])
        elif kind == 1:
            parts.insert(1, line)
        elif kind == 2:
            old = texts[rng.randrange(i)] or ""
            at = rng.randrange(len(old) + 1)
            parts = [old[:at] + "!" + old[at + 1:]]
        elif kind == 3:
            parts = [texts[rng.randrange(i)]]
        texts[i] = None if parts[0] is None else " ".join(parts)
    return texts


@pytest.mark.parametrize("busy", [2_000, 3])
def test_documents_equal_brute_force(spark, monkeypatch, tmp_path, busy):
    monkeypatch.setattr(suffixes, "BUSY_LEAST", busy)
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in texts.items()]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3).write.parquet(path)
    got = suffixes.remove_repeated_passages(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_removal(texts)


def test_long_text_is_cut_in_blocks(monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_BITS", 8)
    suffixes._powers.cache_clear()
    text = bytes(np.random.default_rng(1).integers(97, 100, 2000, dtype=np.uint8))
    windows = [(f, n) for _, _, first, count in suffixes.segments(text, np.zeros(0, np.uint64))
               for f, n in zip(first, count)]
    assert [i for f, n in windows for i in range(f, f + n)] == list(range(2000 - L + 1))
    suffixes._powers.cache_clear()


def test_suffix_array_equals_plain_sort():
    rng = random.Random(2)
    for _ in range(400):
        s = np.array([rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 60))],
                     dtype=np.int64)
        assert suffixes.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_repeated_row_and_empty_table(spark):
    rng = random.Random(3)
    text = "".join(rng.choice("abc ") for _ in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.kept.decode() for r in suffixes.remove_repeats(docs).collect()] == [text] * 3
    assert suffixes.remove_repeats(docs.limit(0)).count() == 0

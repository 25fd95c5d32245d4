import collections
import math
import re

from reelhouse.llm import quality

SPACE = r"[\x20\x09-\x0D]"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.sub(SPACE, "", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_ones_and_junk_goes(spark, tmp_path):
    good = [" ".join(f"w{(i * 7 + k * k) % 997}" for k in range(90)) for i in range(60)]
    odd = [None, "", " \n\t", "a b", "a b c a b c a b", "x\x0by\x0cz\n\nx\n x\nx", "é 日本 é 日本 é 日本", "one " * 80,
           " | ".join(good[0].split())]
    rows = [(i, t, None if i % 9 == 0 else "en", "s", i) for i, t in enumerate(odd + good)] + [(1, "", "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = quality.judge_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    text = {r[0]: r[1] for r in rows}
    for r in got:
        want = plain_counts(text[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (r.doc_id >= len(odd))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.judge(docs.limit(0)).count() == 0


def test_good_documents_without_id_stay(spark):
    good = [" ".join(f"w{(i * 7 + k * k) % 997}" for k in range(90)) for i in range(9)]
    docs = spark.createDataFrame([(None, t, "en", None) for t in [*good, "too short"]] + [(1, good[0], None, "s"), (1, "", None, "s")],
                                 "doc_id long, text string, lang string, source string")
    assert sorted(r.text for r in quality.keep_good(docs).collect()) == sorted([*good, good[0]])


def test_limits_equal_those_of_sorted_values(spark):
    import random
    rng = random.Random(2)
    # Made-up counts: three groups, of which one is large and full of symbols.
    rows = [("en", source, rng.randrange(40, 900), rng.randrange(400, 5000), rng.randrange(most), 20, rng.randrange(2 + most // 4), rng.randrange(30))
            for source, size, most in (("a", 90, 4), ("b", 20, 9), (None, 30, 60)) for _ in range(size)]
    names = "lang source n_words word_chars n_symbols n_lines n_dup_lines n_repeat_words".split()
    table = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{n} long" for n in names[2:]))
    got = {r.source: r for r in quality.usual_ranges(table).collect()}

    good = [dict(zip(names, r)) for r in rows if r[2] >= 50 and 100 * r[7] <= 50 * r[2]]
    measures = {"symbols_per_word": lambda r: (r["n_symbols"] + 1) / (r["n_words"] + 1),
                "repeated_lines": lambda r: r["n_dup_lines"] / r["n_lines"],
                "repeated_words": lambda r: r["n_repeat_words"] / r["n_words"],
                "word_length": lambda r: r["word_chars"] / r["n_words"]}

    def limit(group, value, share, times):
        ordered = sorted(map(value, group))
        at = lambda q: ordered[math.ceil(round(q * len(ordered), 9)) - 1]
        return at(0.5) + times * (at(share) - at(0.5))

    for source in ("a", "b", None):
        group = [r for r in good if r["source"] == source]
        own = len(group) / (len(group) + 200)
        for name, value in measures.items():
            share, times = quality.REACH[name]
            want = own * limit(group, value, share, times) + (1 - own) * limit(good, value, share, times)
            assert math.isclose(got[source][f"high_{name}"], want)
        want = own * limit(group, value, 0.1, 6.0) + (1 - own) * limit(good, value, 0.1, 6.0)
        assert math.isclose(got[source].low_word_length, want)
    for name in measures:
        assert len({r[f"high_{name}"] for r in got.values()}) == 3

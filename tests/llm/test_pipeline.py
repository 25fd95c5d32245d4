import random

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, tmp_path):
    # Made-up documents: plain ones, copies, near copies, shared passages, leaks and junk.
    rng = random.Random(6)
    words = [a + b + c for a in "bdfgklmnprst" for b in ("a", "e", "io", "u") for c in ("n", "rt", "l", "s", "ma")]
    text = lambda size: " ".join(rng.choice(words) for _ in range(size))
    item = text(22)
    good = {i: text(200) for i in range(1, 41)}
    long = {i: text(3000) for i in range(100, 120)}
    near = {i + 100: t.replace(" ", "  ", 1).replace(t.split()[1500], "changed", 1) for i, t in long.items()}
    passage = text(70)
    shared = {300: f"{text(90)} {passage} {text(90)}", 301: f"{text(90)} {passage} {text(90)}"}
    leaks = {400: f"{text(90)} {item} {text(40)}", None: f"{text(80)} {item.upper()} {text(40)}"}
    junk = {500: None, 501: "", 502: "too short", 503: "again and " * 90, 504: " # | $ ".join(text(90).split())}
    rows = [(i, t, "en", "web", 7) for part in (good, long, near, shared, leaks, junk) for i, t in part.items()]
    rows += [(None, text(120), None, "web", 7), (600, good[5], "en", "web", 7), rows[3]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, windows int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    caught = len(near) - len(set(near) & set(got))
    assert caught >= 0.8 * len(near)     # fingerprints of some copies differ in more than two bits
    assert sorted(i or 0 for i in got if i not in near) == [0, *sorted({**good, **long, **shared})]

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0

import random

import xxhash

from reelhouse.llm import simhash
from reelhouse.llm.components import smallest_reachable


def plain_fingerprint(text):
    """The same fingerprint, counted bit by bit."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = ([words] if len(words) < 3 else
                [words[k:k + 3] for k in range(len(words) - 2)])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_documents_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \t", 3: "One", 4: "one TWO", 5: "É one two three"}
    for i in range(6, 120):
        base = texts[rng.randrange(6, i)] if i > 30 and rng.random() < 0.5 else None
        words = base.split() if base else [f"W{rng.randrange(300)}" for _ in range(rng.randint(3, 80))]
        if base and rng.random() < 0.7:
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, component_id string")
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(prints, 2)
    got = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{prints[i]:016x}", want[i]) for i in texts}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    rng = random.Random(8)
    prints = {}
    for centre in range(4):
        value = rng.getrandbits(64)
        for _ in range(60):
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
            prints[value] = len(prints)
    nodes = {i: f for f, i in prints.items()}
    rows = [(i, f - (1 << 64) if f >> 63 else f) for i, f in nodes.items()]
    table = spark.createDataFrame(rows, "node long, fingerprint long")
    simhash.ensure_checkpoint_dir(spark)
    for bits in (0, 2):
        want = plain_components(nodes, bits)
        for limit in (1, 5, 1000):
            monkeypatch.setattr(simhash, "BUCKET_PAIRS", limit)
            roots = {r.node: r.root for r in
                     smallest_reachable(simhash.links(table, bits)).collect()}
            assert {i: roots.get(i, i) for i in nodes} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(300, 301)] * 2, "a long, b long")
    got = {r.node: r.root for r in smallest_reachable(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 301: 300}


def test_rows_without_id_and_rows_delivered_twice(spark):
    texts = [" ".join(f"w{(i * 131 + k * k) % 997}" for k in range(80)) for i in range(4)]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]),
                                  (None, texts[2]), (2, texts[3])], "doc_id long, text string")
    got = [(r.doc_id, texts.index(r.text)) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(got, key=lambda x: x[1]) == [(1, 0), (None, 1), (None, 2), (2, 3)]

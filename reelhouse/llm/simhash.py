"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each text becomes a 64-bit fingerprint; two texts are linked when their fingerprints
differ in a few bits only. To find such pairs, the Hamming distances of every fingerprint
to fixed reference fingerprints (the pivots) are tabled once. Bits are a metric, so two
fingerprints whose distances to any pivot differ by more than the allowed bits cannot be
linked: within a bucket most pairs fall on that test, and the survivors are verified bit
by bit.

Buckets hold fingerprints that agree in two of ``max_bits + 2`` equal blocks of bits, which any
linked pair does for some choice of blocks. A bucket that is too large for pairs takes
another exact way: its members list all fingerprints half way to a possible partner, and
meet those partners there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import smallest_reachable
from reelhouse.llm.text import as_bytes, broadcast_if_small, id_and_text, read_table, small_batches
from reelhouse.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 16
BUCKET_PAIRS = 100   # buckets with more fingerprints take the way over half-way points
MOST_KEYS = 1_000_000   # keys of rows to drop (16 bytes each) up to which they are broadcast
BLOCK = 1 << 13      # shingles whose bits are counted at once


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingle hashes have it."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), SEED)
    total, ones = len(tokens) - words + 1, np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = tokens[start:start + BLOCK + words - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED)
                           for s in zip(*(part[k:] for k in range(words)))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = np.array([fingerprint(t, words) for t in as_bytes(batch.column("text"))],
                             dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "fingerprint": found.view(np.int64)})

    return id_and_text(documents).mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def _distance(a: Column | str, b: Column) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(b) if isinstance(a, str) else a.bitwiseXOR(b))


def _buckets(max_bits: int) -> Column:
    """Keys of the buckets a fingerprint falls in: each choice of two blocks of its bits."""
    n = max_bits + 2
    edges = [64 * k // n for k in range(n + 1)]
    keys = []
    for number, (i, j) in enumerate(combinations(range(n), 2)):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in (i, j))
        mask = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).alias("blocks"),
                             F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``node`` whose fingerprints are linked.

    ``nodes``: distinct ``fingerprint`` values, each with its ``node``. Every pair within
    ``max_bits`` (0, 2 or 4) ends up connected, over other linked nodes at most.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    pivots = [xxhash.xxh64_intdigest(b"pivot %d" % k, SEED) for k in range(PIVOTS)]
    table = F.array(*[_distance("fingerprint", F.lit(p - (1 << 64) if p >= 1 << 63 else p))
                      .cast("byte") for p in pivots])
    keyed = nodes.select("node", "fingerprint", F.explode(_buckets(max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(sizes, "key").checkpoint()

    few = shared.where(F.col("members") <= BUCKET_PAIRS).select(
        "key", "node", "fingerprint", table.alias("distances"))
    left = few.select("key", *[F.col(c).alias(f"{c}_a") for c in few.columns[1:]])
    right = few.select("key", *[F.col(c).alias(f"{c}_b") for c in few.columns[1:]])
    apart = F.greatest(*[F.abs(F.col("distances_a")[k] - F.col("distances_b")[k])
                         for k in range(PIVOTS)])
    near = (left.join(right, "key").where(F.col("node_a") > F.col("node_b"))
            .where(apart <= max_bits)
            .where(_distance("fingerprint_a", F.col("fingerprint_b")) <= max_bits)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))

    # Two fingerprints are within 2k bits if and only if some value is within k of both.
    flips = [sum(1 << bit for bit in bits) for k in range(max_bits // 2 + 1)
             for bits in combinations(range(64), k)]
    flips = F.array(*[F.lit(f - (1 << 64) if f >= 1 << 63 else f) for f in flips])
    halfway = (shared.where(F.col("members") > BUCKET_PAIRS).select("node", "fingerprint")
               .distinct().select("node", F.explode(F.transform(
                   flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("point")))
    # At most as many fingerprints as flips meet at one point, so the lists are short.
    met = halfway.groupBy("point").agg(F.min("node").alias("b"), F.collect_list("node").alias("all"))
    return near.unionByName(met.where(F.size("all") > 1)
                            .select(F.explode("all").alias("a"), "b").where("a <> b"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. Texts without words (NULL and empty ones too) have the fingerprint zero and are linked
    like any other; repeated rows give repeated results; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = smallest_reachable(links(nodes.where("node IS NOT NULL"), max_bits))
    found = nodes.join(roots, "node", "left").select(
        F.col("fingerprint").alias("value"), F.coalesce("root", "node").alias("component_id"))
    return prints.join(found, F.col("fingerprint") == F.col("value")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component, with all its columns.

    Documents without ``doc_id`` come after most others: a hash of the text, from 2^62 on,
    stands in for it. Of rows with the same ``doc_id`` and text one is kept.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    stand_in = text.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = documents.withColumns({"__key": F.coalesce("doc_id", stand_in), "__text": text})
    ids = ["__key", "__text"]
    others = (near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
              .where("doc_id <> component_id").select(F.col("doc_id").alias("__key")).distinct().checkpoint())
    twice = keyed.groupBy(*ids).count().where("count > 1").select(*ids).checkpoint()
    # Only rows that occur more than once are shuffled with their texts.
    kept = keyed.join(broadcast_if_small(others, MOST_KEYS), "__key", "left_anti")
    twice = broadcast_if_small(twice, MOST_KEYS)
    return (kept.join(twice, ids, "left_anti").select(*keyed.columns)
            .unionByName(kept.join(twice, ids, "left_semi").select(*keyed.columns).dropDuplicates(ids))
            .select(*documents.columns))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the corpus."""
    return near_duplicates(read_table(spark, source, "documents"))

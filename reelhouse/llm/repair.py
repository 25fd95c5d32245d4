"""Token ids in files compressed by a grammar, with random access.

Documents are encoded and written in ascending ``doc_id`` order. A shard holds the ids of a
run of documents. Re-Pair compression shortens it: the most frequent pairs of neighbouring
ids are replaced by new symbols, again and again, until no pair occurs ``LEAST`` times. Besides the shortened
sequence the shard stores the rules and how many ids each symbol stands for, so the
ids of any document can be decoded without the rest of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.bpe import default_vocabulary, encode_text, encoding
from reelhouse.llm.text import id_and_text, read_table, small_batches
from reelhouse.session import fresh_location

NO_ID = -(1 << 63)       # stands for a NULL doc_id in a shard
END = 2                   # closes each document
SHARD_TEXT = 4 << 20      # bytes of text in a shard, unless one document has more
LEAST = 8                 # a pair is replaced while it occurs this often in its shard
SHARD_COLUMNS = ("part int, before bigint, n_ids bigint, doc_ids binary, ends binary, sequence binary, rules binary, "
                 "lengths binary")


def _chosen_pairs(keys: np.ndarray, least: int) -> np.ndarray:
    """Frequent pairs, most frequent first, none beginning with what another ends with, so
    that replacing all of them at once is the same as one after the other."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    n = np.diff(starts, append=len(keys))
    found, n = keys[starts[n >= least]], n[n >= least]
    found = found[np.argsort(-n, kind="stable")]
    begins, ends, chosen = set(), set(), []
    for pair in found.tolist():
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if a != b and a not in ends and b not in begins:
            begins.add(a)
            ends.add(b)
            chosen.append(pair)
        elif a == b and a not in begins and a not in ends:
            begins.add(a)
            ends.add(a)
            chosen.append(pair)
    return np.array(chosen, dtype=np.int64)


def compress(ids: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, rules and lengths. Symbols from ``symbols`` on stand for the pairs in
    ``rules``, in order; ``lengths`` says how many ids each of them expands to."""
    sequence, rules, lengths = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64)
    while len(sequence) > 1:
        keys = sequence[:-1] << 32 | sequence[1:]
        pairs = _chosen_pairs(keys, LEAST)
        if not len(pairs):
            break
        # Most places fail on one of two small tables; only the rest are searched for.
        own = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)
        begins, ends = np.zeros((2, symbols + len(lengths)), bool)
        begins[own[:, 0]] = ends[own[:, 1]] = True
        places = np.flatnonzero(begins[sequence[:-1]] & ends[sequence[1:]])
        order = np.argsort(pairs)
        at = np.minimum(np.searchsorted(pairs[order], keys[places]), len(pairs) - 1)
        hit = pairs[order][at] == keys[places]
        places, at = places[hit], at[hit]
        # In a run of one symbol repeated, every other pair is replaced.
        run = np.cumsum(np.concatenate([[True], np.diff(places) > 1])[:len(places)])
        head = np.concatenate([[0], np.cumsum(np.bincount(run)[1:])])[:-1]
        taken = (np.arange(len(places)) - head[run - 1]) % 2 == 0
        places, at = places[taken], at[taken]
        new = symbols + len(lengths)
        sequence[places] = new + order[at]
        keep = np.ones(len(sequence), bool)
        keep[places + 1] = False
        sequence = sequence[keep]
        known = np.concatenate([np.ones(symbols, np.int64), lengths])
        lengths = np.concatenate([lengths, known[own].sum(axis=1)])
        rules.append(own)
    return sequence, np.concatenate(rules), lengths


class Shard:
    """Decodes any stretch of a compressed shard."""

    def __init__(self, sequence: bytes, rules: bytes, lengths: bytes, symbols: int):
        self.sequence = np.frombuffer(sequence, "<u4").astype(np.int64)
        rules = np.frombuffer(rules, "<u4").reshape(-1, 2).astype(np.int64)
        self.lengths = np.concatenate([np.ones(symbols, np.int64),
                                       np.frombuffer(lengths, "<u4").astype(np.int64)])
        self.ends = np.cumsum(self.lengths[self.sequence])
        # What each symbol stands for, one after the other; parts come before wholes.
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.expanded = np.empty(int(self.lengths.sum()), np.uint32)
        self.expanded[:symbols] = np.arange(symbols)
        for k, (a, b) in enumerate(rules.tolist(), symbols):
            at, middle = self.starts[k], self.starts[k] + self.lengths[a]
            for part, to in ((a, at), (b, middle)):
                begin = self.starts[part]
                self.expanded[to:to + self.lengths[part]] = self.expanded[begin:begin + self.lengths[part]]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the uncompressed shard."""
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        part = self.sequence[first:last + 1] if stop > start else self.sequence[:0]
        size = self.lengths[part]
        at = np.repeat(self.starts[part] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        skip = start - (self.ends[first - 1] if first else 0) if stop > start else 0
        return self.expanded[at[skip:skip + stop - start]]


def write_shards(documents: DataFrame, path: str, vocabulary: bytes) -> None:
    """Encode all documents and write them to ``path``, a Parquet table with a row per shard.

    ``part`` numbers ranges of ascending ``doc_id``; ``before`` counts the ids of earlier shards of
    the same part. NULL and empty texts
    hold their end id only; rows without ``doc_id`` come first; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    ordered = (id_and_text(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("part", F.spark_partition_id()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, before = encoding(shared.value), 0
        for batch in small_batches(batches, "text", SHARD_TEXT):
            ids = [np.append(encode_text(codec, t), np.uint32(END))
                   for t in batch.column("text").to_pylist()]
            if ids:
                size = np.cumsum([len(x) for x in ids])
                packed = compress(np.concatenate(ids), codec.size)
                yield pa.RecordBatch.from_pydict({
                    "part": batch.column("part")[:1], "before": [before], "n_ids": [int(size[-1])],
                    "doc_ids": [np.array(batch.column("doc_id").fill_null(NO_ID)).astype("<i8").tobytes()],
                    "ends": [size.astype("<i8").tobytes()],
                    **{name: [x.astype("<u4").tobytes()]
                       for name, x in zip(("sequence", "rules", "lengths"), packed)}})
                before += int(size[-1])

    ordered.mapInArrow(write, SHARD_COLUMNS).write.mode("overwrite").option(
        "compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit integers) of each document.

    ``start`` counts the ids of all documents before it.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    # One total per part comes to the driver, as many as there were tasks that wrote.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    first = dict(zip([p.part for p in parts], np.cumsum([0, *[p.n for p in parts]]).tolist()))
    symbols = encoding(vocabulary).size

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                ids = Shard(row["sequence"], row["rules"], row["lengths"], symbols).ids(0, row["n_ids"])
                ends = np.frombuffer(row["ends"], "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID),
                    "start": starts + (first[row["part"]] + row["before"]),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return shards.mapInArrow(expand, "doc_id bigint, start bigint, ids binary")


def write_and_read_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Write the token ids of all documents, read them back and describe each document's.

    ``start``, ``n_tokens`` (its end id included) and ``ids_crc32`` over the stored ids.
    """
    vocabulary, path = default_vocabulary(), fresh_location(spark, "token-shards")
    write_shards(read_table(spark, source, "documents"), path, vocabulary)
    return read_shards(spark, path, vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

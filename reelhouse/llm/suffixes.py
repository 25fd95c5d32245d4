"""Removal of long passages that occur earlier in the corpus, by sorted suffixes.

A byte goes when a string of ``LENGTH`` bytes covers it that also starts earlier: in a
document with a smaller ``doc_id``, or earlier in the same one.

Sorting every suffix of a large corpus is out of reach, so texts are first cut where
their content says: of the short strings in each window of ``LENGTH`` bytes, the one with
the smallest hash is the window's anchor, and neighbouring windows with one anchor form a
segment. Equal windows have equal anchors, hence

- segments with equal content need no sorting: the first stays, later ones go;
- only segments that differ around an equal anchor can still share windows. Their texts
  are brought together by anchor, and their suffixes sorted with the difference-cover
  algorithm: two thirds of the suffixes are sorted by their first three symbols, then by
  the names of those triples, recursively; the remaining third is merged in. Equal
  windows are then neighbours.

An anchor that very many segments share would gather them all in one place. The windows
of such segments are instead compared one by one, by their own hash, which spreads them
evenly and loses none. Hashes have 64 bits.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import as_bytes, id_and_text, read_table, small_batches
from reelhouse.session import ensure_checkpoint_dir

LENGTH = 100               # bytes of a string whose repeats are removed
ANCHOR = 50                # bytes of an anchor
BLOCK_BITS = 17            # windows hashed at once: 2 ** BLOCK_BITS
BUSY_LEAST = 2_000         # an anchor is busy if more segments than this share it,
BUSY_SHARE = 1 / 500_000   # and more than this share of all: at most 500,000 anchors are
SORTED_BYTES = 1 << 20     # text sorted at once, unless one anchor has more
BATCH_BYTES = 32 << 20


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values for the 256 bytes, and powers of an odd number and of its inverse."""
    size = (1 << BLOCK_BITS) + LENGTH + 1
    base = 0x9E3779B97F4A7C15
    out = [np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)]
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return tuple(out)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _block_segments(data: np.ndarray, busy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of each segment."""
    values, powers, inverse = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    grams = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(sums) - ANCHOR])
    # The smallest hash of each window, the leftmost of equal ones: positions fill the low
    # bits, and minima over growing spans are combined.
    low = np.uint64((1 << BLOCK_BITS + 1) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, len(at)))
    anchor = grams[at[first]]

    def content(first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        end = first + count + (LENGTH - 1)
        return _mix((sums[end] - sums[first]) * inverse[first]
                    + np.asarray(count).astype(np.uint64))

    if len(busy) and (hot := np.isin(anchor, busy)).any():
        # One segment for each window of a busy anchor, anchored at its own content.
        skip = np.repeat(np.cumsum(count[hot]) - count[hot], count[hot])
        single = np.repeat(first[hot], count[hot]) + np.arange(count[hot].sum()) - skip
        own = content(single, 1)
        return (np.concatenate([anchor[~hot], own]),
                np.concatenate([content(first[~hot], count[~hot]), own]),
                np.concatenate([first[~hot], single]),
                np.concatenate([count[~hot], np.ones(len(single), np.int64)]))
    return anchor, content(first, count), first, count


def segments(text: bytes, busy: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of a text, in blocks; texts shorter than ``LENGTH`` have none."""
    data, block = np.frombuffer(text, np.uint8), 1 << BLOCK_BITS
    for start in range(0, len(data) - LENGTH + 1, block):
        anchor, content, first, count = _block_segments(
            data[start:start + block + LENGTH - 1], busy)
        yield anchor, content, first + start, count


def _batch_segments(batch: pa.RecordBatch, busy: np.ndarray) -> list[np.ndarray]:
    """Anchor, content, document, first window and count of a batch, in document order."""
    ids = np.array(batch.column("doc_id").to_pylist(), dtype=np.int64)
    texts = as_bytes(batch.column("text"))
    parts = [[np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]
    for k in np.argsort(ids, kind="stable"):
        for anchor, content, first, count in segments(texts[k], busy):
            for part, x in zip(parts, (anchor, content, np.full(len(anchor), ids[k]), first, count)):
                part.append(x)
    return [np.concatenate(p) for p in parts]


def busy_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors that so many segments share that they are worth splitting.

    Every text is read. A batch reports only anchors that it holds more than once, which
    any truly busy one is in some batch; a missed one costs time, not results.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            anchor = _batch_segments(batch, np.zeros(0, np.uint64))[0]
            found, n = np.unique(anchor, return_counts=True)
            many = n > max(1, BUSY_SHARE * len(anchor))
            yield pa.RecordBatch.from_pydict({
                "anchor": np.append(found[many].view(np.int64), 0),
                "n": np.append(n[many], 0), "total": np.append(0 * n[many], len(anchor))})

    counts = (texts.mapInArrow(count, "anchor bigint, n bigint, total bigint")
              .groupBy("anchor").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
              .where((F.col("n") > BUSY_LEAST) | (F.col("total") > 0)).checkpoint())
    total = counts.agg(F.sum("total")).first()[0] or 0
    rows = counts.where(F.col("n") > max(BUSY_LEAST, BUSY_SHARE * total)).select("anchor").collect()
    return np.sort(np.array([r.anchor for r in rows], dtype=np.int64).view(np.uint64))


def _later(doc: np.ndarray, start: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Which rows come strictly after the first row of their run (``new`` starts a run)."""
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc > doc[head]) | (start > start[head])


def _keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Numbers in the order of the pairs (high, low), both not negative."""
    bound = int(low.max(initial=0)) + 1
    if (int(high.max(initial=0)) + 1) * bound >= 1 << 62:
        high = np.unique(high, return_inverse=True)[1]
    return high.astype(np.int64) * bound + low


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order; symbols are positive integers."""
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    # The sample: positions 1 and 2 modulo 3. One more position may end the first half, so
    # that a name of its own closes it.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    values, names = np.unique(_keys(_keys(s[sample], s[sample + 1]), s[sample + 2]),
                              return_inverse=True)
    names = names.astype(np.int64) + 1
    if len(values) < len(sample):
        order = suffix_array(names)
        names = np.empty(len(sample), np.int64)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    ordered = np.empty(len(sample), np.int64)
    ordered[names - 1] = sample
    ordered = ordered[ordered < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_keys(s[rest], rank[rest + 1]))]
    # Merge: how many sampled suffixes of either kind precede each remaining one.
    before = np.zeros(len(rest), np.int64)
    for kind in (1, 2):
        own = ordered[ordered % 3 == kind]
        both = np.concatenate([own, rest])
        keys = (_keys(s[both], rank[both + 1]) if kind == 1 else
                _keys(_keys(s[both], s[both + 1]), rank[both + 2]))
        before += np.searchsorted(keys[:len(own)], keys[len(own):])
    out = np.empty(n, np.int64)
    at = before + np.arange(len(rest))
    out[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    out[free] = ordered
    return out


def repeated_windows(contexts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple:
    """Document and start of each window in ``contexts`` that also starts earlier in them.

    ``doc`` and ``start`` say where each context lies.
    """
    size = np.array([len(c) for c in contexts])
    data = np.frombuffer(b"".join(contexts) + bytes(LENGTH + 8), np.uint8)
    order = suffix_array(data[:size.sum()].astype(np.int64) + 1)
    home = np.repeat(np.arange(len(size)), size)
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    order = order[offset[order] + LENGTH <= size[home[order]]]
    # Compare each suffix with its neighbour, eight bytes at a time.
    words = np.ndarray(len(data) - 8, "<u8", data.tobytes(), strides=(1,))
    same = np.ones(max(0, len(order) - 1), bool)
    for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same &= words[order[1:] + k] == words[order[:-1] + k]
    group = np.cumsum(np.concatenate([[True], ~same])[:len(order)])
    where, begin = doc[home[order]], start[home[order]] + offset[order]
    by = np.lexsort((begin, where, group))
    group, where, begin = group[by], where[by], begin[by]
    later = _later(where, begin, np.concatenate([[True], group[1:] != group[:-1]])[:len(by)])
    return where[later], begin[later]


def _spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple:
    """Spans of each document, overlapping and touching ones joined."""
    by = np.lexsort((start, doc))
    doc, start, stop = doc[by], start[by], stop[by]
    if not len(doc):
        return doc, start, stop
    # Spans have few lengths, so a running maximum of the ends within a document suffices.
    turn = np.concatenate([[True], doc[1:] != doc[:-1]])
    lift = np.cumsum(turn) * (int(stop.max()) + 1)
    reach = np.maximum.accumulate(stop + lift)
    new = turn | np.concatenate([[True], (start + lift)[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
    return doc[new], start[new], (reach - lift)[last]


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``stop``: bytes that strings starting earlier cover. Spans
    may overlap."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = id_and_text(documents).where("doc_id IS NOT NULL")
    busy = spark.sparkContext.broadcast(busy_anchors(texts))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = {"anchor": "<u8", "content": "<u8", "doc": "<i8", "first": "<i4", "n": "<i4"}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            columns = _batch_segments(batch, busy.value)
            anchor, content, doc, first, n = columns
            by = np.argsort(content, kind="stable")
            new = np.concatenate([[True], content[by][1:] != content[by][:-1]])[:len(by)]
            later = by[_later(doc[by], first[by], new)]
            done = _spans(doc[later], first[later], first[later] + n[later] + (LENGTH - 1))
            keep = np.sort(by[new])
            bucket = (anchor[keep] % np.uint64(buckets)).astype(np.int64)
            keep = keep[np.argsort(bucket, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
            share = np.linspace(0, len(done[0]), buckets + 1).astype(int)
            rows = {"bucket": np.arange(buckets, dtype=np.int32)}
            for (name, kind), x in zip(kinds.items(), columns):
                x = x[keep].astype(kind)
                rows[name] = [x[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            for name, x in zip(("done_doc", "done_start", "done_stop"), done):
                rows[name] = [x[a:b].astype("<i8").tobytes() for a, b in zip(share[:-1], share[1:])]
            yield pa.RecordBatch.from_pydict(rows)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, content, doc, first, n = (np.frombuffer(b"".join(rows[c]), k)
                                          for c, k in kinds.items())
        done = [np.frombuffer(b"".join(rows[c]), "<i8")
                for c in ("done_doc", "done_start", "done_stop")]
        by = np.lexsort((first, doc, content, anchor))
        anchor, content, doc, first, n = (x[by] for x in (anchor, content, doc, first, n))
        other = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(by)]
        new = other | np.concatenate([[True], content[1:] != content[:-1]])[:len(by)]
        later = _later(doc, first, new)
        stop = first.astype(np.int64) + n + (LENGTH - 1)
        spans = _spans(*(np.concatenate([a, b]) for a, b in
                         zip(done, (doc[later], first[later], stop[later]))))
        # Anchors with more than one content: the first segment of each is looked at again.
        group = np.cumsum(other) - 1
        again = new & (np.bincount(group[new], minlength=1)[group] > 1 if len(by) else new)
        return pd.DataFrame({
            "doc_id": np.concatenate([spans[0], doc[again]]),
            "start": np.concatenate([spans[1], first[again]]),
            "stop": np.concatenate([spans[2], stop[again]]),
            "anchor": pd.array([None] * len(spans[0]), "Int64").tolist()
            + anchor[again].view(np.int64).tolist()}).astype({"anchor": "Int64"})

    found = (texts.mapInArrow(cut, "bucket int, anchor binary, content binary, doc binary, "
                                   "first binary, n binary, done_doc binary, done_start binary, "
                                   "done_stop binary")
             .groupBy("bucket").applyInPandas(
                 compare, "doc_id bigint, start bigint, stop bigint, anchor bigint").checkpoint())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = {"doc_id": [], "start": [], "anchor": [], "context": []}
            for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(),
                                            as_bytes(batch.column("text")),
                                            batch.column("wanted").to_pylist()):
                for w in wanted:
                    for name, value in zip(rows, (doc_id, w["start"], w["anchor"],
                                                  text[w["start"]:w["stop"]])):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("doc_id", pa.int64()), ("start", pa.int64()), ("anchor", pa.int64()),
                 ("context", pa.binary())]))

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("anchor", kind="stable")
        size = rows["context"].str.len().to_numpy().cumsum()
        anchor = rows["anchor"].to_numpy()
        # Anchors are sorted together up to SORTED_BYTES of text, never split.
        part = np.maximum.accumulate(np.where(
            np.concatenate([[True], anchor[1:] != anchor[:-1]]), size // SORTED_BYTES, 0))
        out = []
        for _, own in rows.groupby(part, sort=False):
            doc, start = repeated_windows(list(own["context"]), own["doc_id"].to_numpy(),
                                          own["start"].to_numpy())
            out.append(_spans(doc, start, start + LENGTH))
        return pd.DataFrame(dict(zip(("doc_id", "start", "stop"),
                                     (np.concatenate(x) for x in zip(*out)))))

    wanted = found.where("anchor IS NOT NULL").groupBy("doc_id").agg(
        F.collect_set(F.struct("anchor", "start", "stop")).alias("wanted"))
    sorted_spans = (texts.join(wanted.hint("shuffle_hash"), "doc_id")
                    .mapInArrow(fetch, "doc_id bigint, start bigint, anchor bigint, context binary")
                    .withColumn("bucket", F.pmod("anchor", F.lit(buckets)))
                    .groupBy("bucket").applyInPandas(sort, "doc_id bigint, start bigint, stop bigint"))
    return found.where("anchor IS NULL").drop("anchor").unionByName(sorted_spans)


def _apply(documents: DataFrame, passed: list[str]) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` and ``kept``, and the ``passed`` columns as ``row``."""
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("spans_of")).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            removed, kept = [], []
            texts = as_bytes(batch.column("text"))
            for text, spans in zip(texts, batch.column("spans").to_pylist()):
                own = np.array([(s["start"], s["stop"]) for s in spans or ()],
                               dtype=np.int64).reshape(-1, 2)
                _, start, stop = _spans(np.zeros(len(own), np.int64), own[:, 0], own[:, 1])
                removed.append([{"start": a, "stop": b} for a, b in zip(start.tolist(), stop.tolist())])
                edges = [0, *np.stack([start, stop], 1).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()),
                                                                 ("stop", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in passed]).alias("row"), "doc_id",
                            F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return (rows.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("spans_of"), "left")
            .select("row", "text", "spans")
            .mapInArrow(remove, f"row {kind}, n_bytes bigint, "
                                "removed array<struct<start:bigint,stop:bigint>>, kept binary"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (maximal spans of bytes) and ``kept`` (bytes).

    A NULL text is empty. Rows that repeat a ``doc_id`` with the same text are one document:
    neither removes the other. A row without ``doc_id`` is kept whole. ``kept`` can begin or
    end inside a character.
    """
    return _apply(documents, ["doc_id"]).select("row.doc_id", "n_bytes", "removed", "kept")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, repeated passages cut from ``text``.

    A character of which only a part is left becomes U+FFFD. ``n_chars``, where there is such a
    column, follows the text. NULL texts become empty.
    """
    others = [c for c in documents.columns if c not in ("text", "n_chars")]
    rows = _apply(documents, others).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return rows.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document once repeated passages are gone, as a digest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

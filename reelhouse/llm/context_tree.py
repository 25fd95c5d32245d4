"""Scores of texts under a context-tree weighting model of their bytes.

A byte is eight binary decisions. For each decision, in each context of up to ``DEPTH``
preceding bytes, the Krichevsky-Trofimov estimate gives a probability from the zeros and
ones seen there. Context-tree weighting mixes the estimates of all depths by how well
each has described the training texts, so no depth has to be chosen.

Every context of the corpus is kept, however rare, so the model grows with its training
texts. Contexts that end in the same two bytes form a subtree; subtrees are weighed apart
from each other, and only what they add up to for each single byte is brought together.
Each batch of texts asks for the scores of its own distinct byte strings.

A token baseline comes with the scores: add-one smoothed frequencies of whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import as_bytes, read_table, small_batches
from reelhouse.session import ensure_checkpoint_dir

DEPTH = 5
BATCH_BYTES = 32 << 20
PART_BYTES = 1 << 20   # text whose byte strings are listed one by one at a time
MOST_UNMERGED = 1 << 20   # listed byte strings after which equal ones are merged
LEAST_GROUPS = 256     # groups of subtrees, by the two bytes that end their contexts;
GROUP_TEXT = 32 << 20  # more of them in a corpus of more than 256 times so many bytes
PAIRS = 1 << 16        # places in a table by last byte and decision (or next byte)


def _positions(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each after ``DEPTH`` zero bytes and ended by another, and the
    positions to code: the bytes of the texts and their ends."""
    data = np.frombuffer(b"".join(bytes(DEPTH) + t + b"\0" for t in texts), np.uint8)
    size = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    return data, np.arange(size.sum()) + np.repeat(DEPTH * np.arange(1, len(texts) + 1), size)


def _byte_strings(texts: list[bytes]) -> np.ndarray:
    """The last ``DEPTH + 1`` bytes up to each position to code, as one number each."""
    data, at = _positions(texts)
    eight = np.ndarray(len(data) + 1, ">u8", bytes(8) + data.tobytes(), strides=(1,))
    return eight[1:].astype(np.int64)[at] & ((1 << 8 * (DEPTH + 1)) - 1)


def _parts(texts: list[bytes]) -> Iterator[slice]:
    """Runs of texts of about ``PART_BYTES``, one text at least."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > PART_BYTES:
            yield slice(start, k)
            start, size = k, 0
        size += len(text) + 1
    if size:
        yield slice(start, len(texts))


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte strings in order, with the sums of their counts."""
    found, at = np.unique(np.concatenate([np.zeros(0, np.int64), *grams]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([np.zeros(0), *counts]), len(found)).astype(np.int64)


def count_byte_strings(texts: list[bytes], held: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """All distinct byte strings and how often each occurs in texts that are not ``held``."""
    grams, counts = [], []
    for part in _parts(texts):
        for out in (False, True):
            own = [t for t, h in zip(texts[part], held[part]) if h == out]
            if own:
                found, n = np.unique(_byte_strings(own), return_counts=True)
                grams.append(found)
                counts.append(n * (not out))
        if sum(map(len, grams)) > 2 * len(grams[0]) + MOST_UNMERGED:
            grams, counts = ([x] for x in _merged(grams, counts))
    return _merged(grams, counts)


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _unpacked_grams(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(_unpacked(data), np.int64))   # stored as differences


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series above 6."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of each decision's whole sequence."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1) - np.log(np.pi))


def weigh(grams: np.ndarray, counts: np.ndarray, low: int, high: int, below: np.ndarray | None = None,
          above: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context-tree weighting over the contexts of ``low`` to ``high`` bytes.

    ``grams``: distinct strings of ``high`` context bytes and the next byte, in order, with
    their ``counts`` in training. ``below`` has the log weights of longer contexts and
    ``above`` the mixture of shorter ones, by last byte and decision. Returns the log
    weights of the contexts of ``low`` bytes summed up by last byte and decision, the
    mixture down to ``high`` bytes by the same, and the log10 probability of each string's
    last byte. Decisions that a context never saw are left to the shorter contexts.
    """
    keys, number, up = {high: grams}, {high: counts.astype(float)}, {}
    for d in range(high - 1, low - 1, -1):
        keys[d], up[d + 1] = np.unique(keys[d + 1] & ((1 << 8 * (d + 1)) - 1), return_inverse=True)
        number[d] = np.bincount(up[d + 1], number[d + 1], len(keys[d]))
    weights, mixture, scores = np.zeros(PAIRS), np.zeros((3, PAIRS)), np.zeros(len(grams))
    for k in range(8):   # decisions on different bits of the byte do not meet
        start, node, one, seen, stays, place = {}, {}, {}, {}, {}, {}
        for d in range(high, low - 1, -1):
            new = np.diff(keys[d] >> (8 - k), prepend=-1) != 0
            start[d], node[d] = np.flatnonzero(new), np.cumsum(new) - 1
            total = np.bincount(node[d], number[d], len(start[d]))
            ones = np.bincount(node[d], number[d] * (keys[d] >> (7 - k) & 1), len(start[d]))
            key = keys[d][start[d]]
            place[d] = (key & 0xFF00) + (1 << k) - 1 + ((key & 0xFF) >> (8 - k))
            one[d], seen[d] = (ones + 0.5) / (total + 1), total > 0
            own = _log_estimate(total - ones, ones)
            if d == high and below is None:
                weighted, stays[d] = own, np.ones(len(own))
                continue
            split = below[place[d]] if d == high else np.bincount(
                node[d][up[d + 1][start[d + 1]]], weighted, len(own))
            both = np.logaddexp(own, split)
            weighted, stays[d] = both - np.log(2), np.exp(own - both)
        weights += np.bincount(place[low], weighted, PAIRS)
        for d in range(low, high + 1):
            if d > low:
                mixed = mixed[:, node[d - 1][up[d][start[d]]]]
            elif above is None:
                mixed = np.repeat([[0.0], [1.0], [0.5]], len(start[d]), axis=1)
            else:
                mixed = above[:, place[d]]
            gathered, passed, final = mixed
            mixed = np.where(seen[d], [gathered + passed * stays[d] * one[d], passed * (1 - stays[d]),
                                       gathered + passed * one[d]], mixed)
        mixture[:, place[high]] = mixed
        final = mixed[2][node[high]]
        scores += np.log10(np.where(grams >> (7 - k) & 1, final, 1 - final))
    return weights, mixture, scores


def score_byte_strings(lists: DataFrame) -> DataFrame:
    """``batch``, ``grams`` and ``scores`` for each list of byte strings in ``lists``.

    ``lists`` has ``batch``, ``part`` (the group of subtrees), ``grams`` and ``counts``; all
    lists of a part together hold the whole of its subtrees.
    """
    def whole(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for k in range(0, len(rows), 64):   # few lists at a time, for the sake of memory
            some = rows.iloc[k:k + 64]
            grams, counts = _merged([grams, *map(_unpacked_grams, some["grams"])], [
                counts, *[np.frombuffer(_unpacked(c), np.int64) for c in some["counts"]]])
        return grams, counts

    def subtree(rows: pd.DataFrame) -> pd.DataFrame:
        grams, counts = whole(rows)
        weights = weigh(grams, counts, 2, DEPTH)[0]
        n = np.bincount(grams & (PAIRS - 1), counts, PAIRS).astype(np.int64)
        present = np.bincount(grams & (PAIRS - 1), minlength=PAIRS) > 0
        at = np.flatnonzero(present | (weights != 0))
        return pd.DataFrame({"at": at, "weight": weights[at], "n": n[at], "present": present[at]})

    # By last byte and decision or next byte: 65,536 rows at most, whatever the corpus.
    top = (lists.groupBy("part").applyInPandas(subtree, "at int, weight double, n bigint, present boolean")
           .groupBy("at").agg(F.sum("weight").alias("weight"), F.sum("n").alias("n"),
                              F.max("present").alias("present")).orderBy("at").toPandas())
    below = np.zeros(PAIRS)
    below[top["at"]] = top["weight"]
    top = top[top["present"].astype(bool)]
    above = weigh(top["at"].to_numpy(np.int64), top["n"].to_numpy(np.int64), 0, 1, below)[1]

    def rate(rows: pd.DataFrame) -> pd.DataFrame:
        grams, counts = whole(rows)
        scores = weigh(grams, counts, 2, DEPTH, above=above)[2].astype(np.float32)
        return pd.DataFrame({"batch": rows["batch"], "grams": rows["grams"], "scores": [
            scores[np.searchsorted(grams, _unpacked_grams(own))].tobytes() for own in rows["grams"]]})

    return lists.groupBy("part").applyInPandas(rate, "batch bigint, grams binary, scores binary")


def log_probabilities(texts: list[bytes], grams: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """log10 probability of each text, its end included, from the scores of its byte strings."""
    index, out = pd.Index(grams), [np.zeros(0)]
    for part in _parts(texts):
        size = np.array([len(t) + 1 for t in texts[part]], dtype=np.int64)
        found = scores[index.get_indexer(_byte_strings(texts[part]))].astype(np.float64)
        out.append(np.add.reduceat(found, np.cumsum(size) - size))
    return np.concatenate(out)


def _groups(text_bytes: int) -> int:
    """Number of groups of subtrees for a corpus: a power of two, at most one for each ending."""
    return min(PAIRS, max(LEAST_GROUPS, 1 << (text_bytes // GROUP_TEXT).bit_length()))


def _group_of(grams: np.ndarray, groups: int) -> np.ndarray:
    """Deal byte strings out by both bytes that end their context. The odd factor maps endings
    to places one to one, and the upper bits of a place depend on all bits of the ending."""
    return (grams >> 8 & 0xFFFF) * 40503 % PAIRS // (PAIRS // groups)


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _word_codes(texts: list[bytes]) -> tuple[list[np.ndarray], _Codes]:
    """The numbers of the words of each text, and the words numbered."""
    codes = _Codes()
    return [np.fromiter(map(codes.__getitem__, t.lower().split()), np.int32) for t in texts], codes


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every whole text under models of the documents that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (add-one smoothed token
    frequencies) and ``score`` (the context tree), both log10 probabilities of the text.
    A NULL text is empty; repeated rows count and are scored each; other columns are
    ignored. Without training documents every estimate is that of an empty model.

    Batches of texts are stored with lists of their distinct words and byte strings, so only
    these meet the counts of the whole corpus, not each word of each text. There a word is
    its 64-bit hash.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    flagged = documents.withColumn("__held", F.coalesce(held_out, F.lit(False)))
    ends, text_bytes = flagged.agg(F.count_if(~F.col("__held")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = _groups(text_bytes)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            texts, held = as_bytes(batch.column("text")), batch.column("held").to_pylist()
            coded, codes = _word_codes(texts)
            seen = np.concatenate([np.zeros(0, np.int32), *[c for c, h in zip(coded, held) if not h]])
            grams, n = count_byte_strings(texts, held)
            group = _group_of(grams, groups)
            lists = [{"part": int(g), "grams": _packed(np.diff(grams[group == g], prepend=0).tobytes()),
                      "counts": _packed(n[group == g].tobytes())} for g in np.unique(group)]
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "held": pa.array([held], pa.list_(pa.bool_())), "texts": [_packed(b"".join(texts))],
                "sizes": [np.array([len(t) for t in texts], dtype=np.int64).tobytes()],
                "lists": pa.array([lists], pa.list_(pa.struct(
                    {"part": pa.int32(), "grams": pa.binary(), "counts": pa.binary()}.items()))),
                "words": pa.array([np.fromiter(map(xxhash.xxh3_64_intdigest, codes), np.uint64)
                                   .view(np.int64)], pa.list_(pa.int64())),
                "counts": pa.array([np.bincount(seen, minlength=len(codes))], pa.list_(pa.int64()))})

    columns = ("doc_ids array<bigint>, held array<boolean>, texts binary, sizes binary, lists array<struct<"
               "part: int, grams: binary, counts: binary>>, words array<bigint>, counts array<bigint>")
    coded = (flagged.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            F.col("__held").alias("held")).mapInArrow(number, columns)
             .withColumn("batch", F.monotonically_increasing_id()).checkpoint())
    words = coded.select("batch", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "batch", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    corpus = words.groupBy("word").agg(F.sum("n").alias("c")).where("c > 0").checkpoint()
    known, total = corpus.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    total, known = total + ends, known + (ends > 0)

    def score(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = rows.iloc[0]
        data, cuts = _unpacked(row["texts"]), np.cumsum([0, *np.frombuffer(row["sizes"], np.int64)])
        texts = [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        lists, words = found[found["at"].isna()], found[found["at"].notna()]
        scores = log_probabilities(texts, np.concatenate([*map(_unpacked_grams, lists["grams"])]),
                                   np.concatenate([np.frombuffer(x, np.float32) for x in lists["scores"]]))
        coded, codes = _word_codes(texts)
        count = np.zeros(len(codes) + 1)
        count[words["at"].to_numpy(np.int64)] = words["c"].to_numpy(np.int64)
        sizes, codes = np.array([len(c) for c in coded]), np.concatenate(coded)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        log_sum, n_known = (np.diff(np.concatenate([[0.0], np.cumsum(x[codes])])[edges])
                            for x in (np.log10(count + 1), (count > 0).astype(float)))
        n = sizes + 1
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_ids"]), "Int64"), "held_out": list(row["held"]),
            "n_tokens": n, "n_known": n_known.astype(np.int64) + (ends > 0), "train_tokens": total,
            "base_score": log_sum + np.log10(ends + 1) - n * np.log10(total + known + 1),
            "score": scores})

    lists = score_byte_strings(coded.select("batch", F.inline("lists")))
    found = (words.join(corpus, "word").select("batch", "at", "c")
             .unionByName(lists, allowMissingColumns=True).withColumnRenamed("batch", "home"))
    return (coded.drop("words", "counts", "lists").groupBy("batch").cogroup(found.groupBy("home"))
            .applyInPandas(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                  "train_tokens bigint, base_score double, score double"))


def score_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by ``doc_id``, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, source, "documents"), held_out)

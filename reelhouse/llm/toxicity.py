"""Toxicity scores from a small convolutional network over hashed words.

Words are embedded by hashing (the whole word twice, its beginning once), filters of one
to three words slide over the text, and the strongest response of each filter anywhere in
the text gives the score. The network is trained in numpy on a bounded, balanced sample of
labelled documents and then applied to every whole text in parallel. The best threshold
differs by language, so one is calibrated for each, on all labelled documents that the
network was not trained on; scores never see the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import as_bytes, read_table, small_batches
from reelhouse.session import ensure_checkpoint_dir

ROWS = 1 << 16          # rows of the embedding table
SIZE = 8                # numbers in an embedding
FILTERS = 8             # filters of each width
WIDTHS = (1, 2, 3)
PADDING = 3             # empty words after each text
PER_CLASS = 3_000       # most training documents of each label
EPOCHS = 10
BATCH = 32
STEP = 0.08
KEPT_BACK = 5           # one labelled document in so many is never trained on
BINS = 100              # steps of the score histograms in one unit of the logit
LEAST_TO_CALIBRATE = 30  # documents of each label that a language needs for its own threshold
STRIPPED = b".,;:!?\"'()[]"


def word_rows(words: list[bytes]) -> np.ndarray:
    """Rows of the embedding table for each word: two for the word, one for its beginning."""
    out = np.empty((len(words), 3), np.int64)
    for k, word in enumerate(words):
        word = word.strip(STRIPPED)
        h = xxhash.xxh64_intdigest(word)
        out[k] = h % ROWS, (h >> 32) % ROWS, xxhash.xxh64_intdigest(word[:5], 1) % ROWS
    return out


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of the distinct words, the number of each word in turn, and where each
    text starts. Number 0 is the padding."""
    codes = _Codes({b" ": 0})
    coded = [np.fromiter(chain(map(codes.__getitem__, t.lower().split()), (0,) * PADDING), np.int64)
             for t in texts]
    starts = np.cumsum([0, *[len(c) for c in coded]])[:-1]
    return word_rows(list(codes)[1:]), np.concatenate(coded), starts


class Network:
    """Embeddings, filters and output weights, with one gradient step and one forward pass."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (ROWS, SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0.3, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(-1)
        self.past = [np.full(p.shape, 1e-6, np.float32) for p in (self.words, *self.filters, self.out)]

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Embeddings of distinct words, after the zero vector of the padding."""
        return np.concatenate([np.zeros((1, SIZE), np.float32), self.words[rows].sum(axis=1)])

    def respond(self, vectors: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Responses of the filters of each width at each word; none may start in padding,
        but for that of an empty text."""
        closed = np.ones(len(codes), bool)
        closed[codes > 0] = False
        closed[starts] = False
        out = []
        for width, filters in zip(WIDTHS, self.filters):
            response = (vectors @ filters[0])[codes]
            for k in range(1, width):
                response[:-k] += (vectors @ filters[k])[codes[k:]]
            response[closed] = -np.inf
            out.append(response)
        return out

    def logits(self, texts: list[bytes]) -> np.ndarray:
        rows, codes, starts = number_words(texts)
        best = [np.maximum.reduceat(r, starts) for r in self.respond(self.embed(rows), codes, starts)]
        return np.maximum(np.concatenate(best, axis=1), 0) @ self.out + self.bias

    def learn(self, rows: np.ndarray, codes: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
        """One Adagrad step on a batch."""
        # Number the batch's own words; the padding, which ends every text, stays number 0.
        used, local = np.unique(codes, return_inverse=True)
        vectors = self.embed(rows[used[1:] - 1])
        ends = [*starts[1:], len(codes)]
        responses = self.respond(vectors, local, starts)
        places = [np.array([a + r[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
                  for r in responses]
        best = np.concatenate([np.take_along_axis(r, p, 0) for r, p in zip(responses, places)], axis=1)
        hidden = np.maximum(best, 0)
        error = 1 / (1 + np.exp(-(hidden @ self.out + self.bias))) - labels
        back = error[:, None] * self.out * (best > 0)
        self._step(-1, self.out, hidden.T @ error / len(labels))
        self.bias -= np.float32(STEP * error.mean())
        touched, change = [], []
        for k, (width, place) in enumerate(zip(WIDTHS, places)):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            slope = np.empty_like(self.filters[k])
            for j in range(width):
                at = local[np.minimum(place + j, len(local) - 1)]
                slope[j] = np.einsum("dfi,df->if", vectors[at], part) / len(labels)
                touched.append(used[at].ravel())
                change.append((part[:, :, None] * self.filters[k][j].T).reshape(-1, SIZE))
            self._step(k + 1, self.filters[k], slope)
        touched, change = np.concatenate(touched), np.concatenate(change)
        change, touched = change[touched > 0], rows[touched[touched > 0] - 1]
        own, at = np.unique(touched, return_inverse=True)
        total = np.zeros((len(own), SIZE), np.float32)
        for k in range(touched.shape[1]):
            np.add.at(total, at.reshape(touched.shape)[:, k], change)
        total /= len(labels)
        self.past[0][own] += total ** 2
        self.words[own] -= STEP * total / np.sqrt(self.past[0][own])

    def _step(self, k: int, value: np.ndarray, slope: np.ndarray) -> None:
        self.past[k] += slope ** 2
        value -= STEP * slope / np.sqrt(self.past[k])


def _best_threshold(counts: pd.DataFrame) -> float:
    """The threshold with the fewest errors, half way between two steps of the histogram."""
    counts = counts.groupby("step")[["clean", "toxic"]].sum().sort_index()
    logits, clean, toxic = counts.index.to_numpy() / BINS, counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    best = np.flatnonzero(np.isclose(errors, errors.min()))
    return float(edges[best[len(best) // 2]])


def train(texts: list[bytes], labels: np.ndarray) -> Network:
    """Fit the network on the texts."""
    network, rng = Network(), np.random.default_rng(6)
    if not texts:
        return network
    rows, codes, starts = number_words(texts)
    ends = np.append(starts[1:], len(codes))
    for _ in range(EPOCHS):
        shuffled = rng.permutation(len(texts))
        for k in range(0, len(shuffled), BATCH):
            part = shuffled[k:k + BATCH]
            pieces = [codes[starts[i]:ends[i]] for i in part]
            network.learn(rows, np.concatenate(pieces), np.cumsum([0, *map(len, pieces)])[:-1], labels[part])
    return network


def training_labels(known: DataFrame) -> DataFrame:
    """At most ``PER_CLASS`` rows of each label, chosen by hash; a fifth of all is kept back."""
    place = F.xxhash64("doc_id")
    free = known.where(F.pmod(place, F.lit(KEPT_BACK)) != 0)
    chosen = [free.where(F.col("toxic") == label).orderBy(place, "doc_id").limit(PER_CLASS) for label in (0, 1)]
    return chosen[0].unionByName(chosen[1])


def calibrate(scored: DataFrame, known: DataFrame, chosen: DataFrame) -> tuple[float, dict[str, float]]:
    """The best threshold of the logit over all languages, and by language where enough
    documents are labelled, from all ``known`` labels that were not ``chosen`` for training.

    Each label weighs as much as in all known ones, so its share does not depend on how many were chosen.
    """
    left = known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    counts = scored.join(left, "doc_id").groupBy(
        "lang", F.round(F.greatest(F.least("logit", F.lit(30)), F.lit(-30)) * BINS).cast("int").alias("step")).agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toPandas()
    if not counts["clean"].sum() or not counts["toxic"].sum():
        return 0.0, {}
    every, rest = ({r.toxic: r.n for r in t.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
                   for t in (known, left))
    enough = counts.groupby("lang")[["clean", "toxic"]].sum().min(axis=1) >= LEAST_TO_CALIBRATE
    for label, name in enumerate(("clean", "toxic")):
        counts[name] = counts[name] * (every[label] / rest[label])
    return _best_threshold(counts), {lang: _best_threshold(counts[counts["lang"] == lang])
                                     for lang in enough.index[enough]}


def score_documents(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every whole text.

    ``predicted`` is 1 from a score of 0.5 on; ``flagged`` applies the ``threshold`` of the
    document's language (0.5 where it has none). ``held_out`` is an expression of ``doc_id``; labels of
    such rows are never read. NULL and empty texts get the score of a text without any
    toxic word. Repeated rows are scored alike; other columns are ignored. Without labels
    the scores carry no meaning but are still returned.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1) & ~F.coalesce(held_out, F.lit(True))).select(
        "doc_id", "toxic").distinct()
    chosen = training_labels(known).checkpoint()
    # A bounded sample: PER_CLASS whole texts of each label.
    sample = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    network = train([t.encode() for t in sample["text"]], sample["toxic"].to_numpy(np.float32))
    network.past = None
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            logits = shared.value.logits(as_bytes(batch.column("text"))).astype(np.float64)
            kept = {n: batch.column(n) for n in ("doc_id", "held_out", "lang")}
            yield pa.RecordBatch.from_pydict(kept | {"logit": logits})

    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang",
                              F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        score, "doc_id bigint, held_out boolean, lang string, logit double").checkpoint()
    # Logits are shifted so that a score of 0.5 is the best threshold over all languages.
    shift, thresholds = calibrate(scored, known, chosen)
    threshold = F.lit(0.5)
    for lang, edge in sorted(thresholds.items()):
        threshold = F.when(F.col("lang") == lang, float(1 / (1 + np.exp(shift - edge)))).otherwise(threshold)
    scored = scored.withColumn("score", 1 / (1 + F.exp(shift - F.col("logit"))))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         threshold.alias("threshold"), (F.col("score") >= threshold).alias("flagged"))


def score_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of all documents; labels of a fifth of them, chosen by ``doc_id``, are held out."""
    return score_documents(read_table(spark, source, "documents"), read_table(spark, source, "labels"),
                           F.crc32(F.col("doc_id").cast("string")) % 5 == 0)

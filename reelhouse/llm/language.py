"""Language of web pages from all the evidence that a page carries.

Three kinds of evidence are fused by Bayes' rule: how likely the page's bytes are in each
language, what its markup declares, and which languages its host usually serves. Host
priors are counts by group, smoothed towards those of the address suffix, and these towards
the whole crawl, so a host with few pages borrows from its kind. The languages and their
byte statistics come from the pages themselves: declarations are right often enough to
learn from, and the fusion then corrects the wrong ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import as_bytes, read_table, small_batches
from reelhouse.session import ensure_checkpoint_dir

BUCKETS = 1 << 15        # hashed strings of three bytes
LEAST_PAGES = 10         # declaring pages that a language needs in a crawl of any size;
LEAST_SHARE = 1 / 500    # in a small crawl this share of them is enough
TEXT_WEIGHT = 0.1        # neighbouring strings overlap, so each counts for a part only
SMOOTHING = 10           # pages that the wider group's prior is worth
MARKUP = re.compile(rb"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>", re.I | re.S)
DECLARED = re.compile(rb"<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", re.I)


def _grams(html: bytes) -> np.ndarray:
    """Hashes of all strings of three bytes in the visible text."""
    text = np.frombuffer(MARKUP.sub(b" ", html).lower(), np.uint8).astype(np.uint32)
    if len(text) < 3:
        return np.zeros(0, np.int64)
    key = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761)
    return (key >> np.uint32(17)).astype(np.int64)


def _declared(html: bytes) -> str | None:
    found = DECLARED.search(html)
    return found[1].decode().lower() if found else None


def byte_statistics(pages: DataFrame) -> tuple[list[str], np.ndarray]:
    """The declared languages and the log probability of each hashed string in them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html", 32 << 20):
            counts: dict[str, np.ndarray] = {}
            for html in as_bytes(batch.column("html")):
                if lang := _declared(html):
                    own = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    own[:BUCKETS] += np.bincount(_grams(html), minlength=BUCKETS)
                    own[BUCKETS] += 1
            for lang, own in counts.items():
                at = np.flatnonzero(own)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "at": at, "n": own[at]})

    counts = (pages.select("html").mapInArrow(count, "lang string, at bigint, n bigint")
              .groupBy("lang", "at").agg(F.sum("n").alias("n")).checkpoint())
    declared = counts.where(F.col("at") == BUCKETS)
    total = declared.agg(F.sum("n")).first()[0] or 0
    langs = [r.lang for r in declared.where(F.col("n") >= min(LEAST_PAGES, LEAST_SHARE * total)).select("lang")
             .orderBy("lang").collect()]
    table = np.full((len(langs), BUCKETS), 0.5)
    if langs:
        found = counts.where(F.col("lang").isin(langs) & (F.col("at") < BUCKETS)).toPandas()
        table[found["lang"].map({lang: k for k, lang in enumerate(langs)}), found["at"]] += found["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _shares(table: DataFrame, key: str, wider: Column, langs: int) -> Column:
    """Counts of each language in a group, smoothed towards the shares of the ``wider`` group."""
    counts = F.coalesce(F.col(f"{key}_counts"), F.array_repeat(F.lit(0).cast("bigint"), langs))
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, n: a + n)
    return F.zip_with(counts, wider, lambda n, w: (n + SMOOTHING * w) / (total + SMOOTHING))


def identify(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``declared``, ``lang`` and ``confidence`` of each page.

    A page without text or address is judged by what it has; a NULL page has the usual language of the crawl.
    If no page declares a language, none can be told and ``lang`` is NULL. Repeated rows
    are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#:]*)", 1))
    pages = pages.select("page_id", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    langs, table = byte_statistics(pages)
    if not langs:
        return pages.select("page_id", "host", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("declared", "string"), ("lang", "string"), ("confidence", "double"))])
    shared = spark.sparkContext.broadcast(table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = as_bytes(batch.column("html"))
            likely = [shared.value[:, _grams(t)].sum(axis=1, dtype=np.float64) * TEXT_WEIGHT for t in texts]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "host": batch.column("host"),
                "declared": pa.array([_declared(t) for t in texts], pa.string()),
                "text": pa.array([x.tolist() for x in likely], pa.list_(pa.float64())),
                "best": pa.array([int(x.argmax()) if x.any() else None for x in likely], pa.int32())})

    known = pages.mapInArrow(read, "page_id bigint, host string, declared string, text array<double>, "
                                   "best int").withColumn(
        "suffix", F.substring_index("host", ".", -1)).checkpoint()

    def counts(*keys: str) -> DataFrame:
        each = [F.count_if(F.col("best") == k) for k in range(len(langs))]
        return known.groupBy(*keys).agg(F.array(*each).alias(f"{(*keys, 'all')[0]}_counts"))

    everywhere = counts().first()[0]
    usual = F.array(*[F.lit((n + 1) / (sum(everywhere) + len(langs))) for n in everywhere])
    # How often pages in each language declare each language, one more of every kind assumed.
    said = {(r.best, r.declared): r.n for r in known.where(F.col("declared").isin(langs) & F.col("best").isNotNull())
            .groupBy("best", "declared").agg(F.count("*").alias("n")).collect()}
    claim = F.array(*[F.lit(0.0)] * len(langs))
    for name in langs:
        fits = [(said.get((k, name), 0) + 1) / (sum(said.get((k, x), 0) for x in langs) + len(langs))
                for k in range(len(langs))]
        claim = F.when(F.col("declared") == name, F.array(*[F.lit(float(np.log(x))) for x in fits])).otherwise(claim)

    joined = known.join(counts("suffix"), "suffix", "left").join(counts("host"), "host", "left")
    prior = _shares(joined, "host", _shares(joined, "suffix", usual, len(langs)), len(langs))
    fused = joined.select("page_id", "host", "declared", F.zip_with(
        F.zip_with("text", claim, lambda a, b: a + b), prior, lambda a, p: a + F.log(p)).alias("score"))
    top = F.array_max("score")
    mass = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    names = F.array(*[F.lit(x) for x in langs])
    return fused.select("page_id", "host", "declared",
                        F.get(names, F.array_position("score", top).cast("int") - 1).alias("lang"),
                        (1 / mass).alias("confidence"))


def identify_pages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every page of the crawl."""
    return identify(read_table(spark, source, "pages"))

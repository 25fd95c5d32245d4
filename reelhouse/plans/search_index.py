"""A stored word index of the catalogue, kept current by the film_text mirror.

The index holds how often each film's text contains each token. Every merge of the mirror adds
one segment with the counts that it changed, 0 for a word that left a text; the count of
the last segment holds. So an update reads only the films that the merge touched, and old
segments are never written again.

Segments are sorted by token. A search asks for its terms' rows, and the statistics in the
Parquet files let it skip all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import word_tokens
from reelhouse.plans.mirror import FilmTextMirror
from reelhouse.plans.search import film_documents, query_terms, rank_postings
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource

KEY = ["token", "film_id"]


def count_tokens(films: DataFrame) -> DataFrame:
    """(token, film_id, occurrences) of the films' texts."""
    return (film_documents(films).select(F.explode(word_tokens(F.col("text"))).alias("token"),
                                         F.col("doc_id").alias("film_id"))
            .groupBy(*KEY).agg(F.count("*").alias("occurrences")))


class FilmSearchIndex:
    """The index of ``mirror``, stored under ``root``: ``segments/number=<n>`` and
    ``films/number=<n>``, by how much the number of films grew. Segment 0 holds the starting
    films, segment n + 1 the changes of merge n."""

    def __init__(self, mirror: FilmTextMirror, root: str):
        self.mirror, self.root, self.spark = mirror, root, mirror.spark

    def _store(self, counts: DataFrame, grown: int, number: int) -> None:
        counts.orderBy(*KEY).write.mode("overwrite").parquet(f"{self.root}/segments/number={number}")
        (self.spark.range(1).select(F.lit(grown).cast("long").alias("grown"))
         .write.mode("overwrite").parquet(f"{self.root}/films/number={number}"))

    def build(self) -> None:
        """Index the films that the mirror started from."""
        films = self.spark.read.parquet(f"{self.mirror.root}/start")
        self._store(count_tokens(films), films.count(), 0)

    def update(self) -> None:
        """Take over all merges of the mirror since the last update."""
        done = self.spark.read.parquet(f"{self.root}/films").agg(F.max("number")).first()[0]
        for merge in range(done, self.mirror.last_merge() + 1):
            changes = self.mirror.changes_of(merge)
            if changes is None:
                continue
            old, new = count_tokens(changes[0]), count_tokens(changes[1])
            counts = (old.withColumnRenamed("occurrences", "before").join(new, KEY, "full")
                      .select(*KEY, F.coalesce("occurrences", F.lit(0)).alias("occurrences"), "before")
                      .where(~F.col("occurrences").eqNullSafe(F.col("before"))).drop("before"))
            self._store(counts, changes[1].count() - changes[0].count(), merge + 1)

    def postings(self, terms: list[str] | None = None) -> DataFrame:
        """(token, film_id, occurrences) now, of all tokens or only of ``terms``."""
        rows = self.spark.read.parquet(f"{self.root}/segments")
        if terms is not None:
            rows = rows.where(F.col("token").isin(*terms))
        return (rows.groupBy(*KEY).agg(F.max_by("occurrences", "number").alias("occurrences"))
                .where(F.col("occurrences") > 0))

    def search(self, terms: str) -> DataFrame:
        """As ``search_film_text`` over the current films, from the index alone."""
        films = self.spark.read.parquet(f"{self.root}/films").agg(F.sum("grown")).first()[0]
        found = self.postings(query_terms(self.spark, terms))
        return rank_postings(found.select(F.col("film_id").alias("doc_id"), F.col("token").alias("term"),
                                          F.col("occurrences").alias("tf")), films)


def film_search_index(spark: SparkSession, source: str, target: str | None = None,
                      terms: str = "harbor lantern") -> DataFrame:
    """Index the films, bring the index up to date with the change feed, store the answer to a
    search under ``answer`` and return the whole index."""
    s, target = RentalSource(spark, source), target or fresh_location(spark, "search-index")
    mirror = FilmTextMirror(spark, f"{target}/mirror")
    mirror.initialise(s.film)
    index = FilmSearchIndex(mirror, f"{target}/index")
    index.build()
    mirror.merge_new(s.film_changes)
    index.update()
    index.search(terms).write.mode("overwrite").parquet(f"{target}/answer")
    return index.postings()

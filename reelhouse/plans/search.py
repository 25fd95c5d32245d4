"""Keyword search over film titles and descriptions, ranked by TF-IDF.

A document is a film's title, a space and its description. Tokens are maximal runs of
Unicode letters and digits, lower-cased. The inverted index is built only for the query
terms: postings are filtered to the terms right after tokenising, so whole texts are
tokenised but only matching postings are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import word_tokens
from reelhouse.operators.ranking import rank_within
from reelhouse.sources import RentalSource


def film_documents(film: DataFrame) -> DataFrame:
    """(doc_id, text) with the title, a space and the description (NULL as empty)."""
    return film.select(F.col("film_id").alias("doc_id"),
                       F.concat(F.coalesce("title", F.lit("")), F.lit(" "),
                                F.coalesce("description", F.lit(""))).alias("text"))


def query_terms(spark: SparkSession, terms: str) -> list[str]:
    """Distinct query tokens, tokenised exactly as the documents are."""
    row = spark.range(1).select(F.array_distinct(word_tokens(F.lit(terms))).alias("t")).first()
    return list(row["t"])


def search(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, score, rank) for documents holding at least one term.

    score = sum over terms of tf * ln(N / df); rank 1 is the best score, ties by the
    smaller doc_id. N counts every document, matching or not.
    """
    n_docs = docs.count()
    if not terms or n_docs == 0:
        return docs.sparkSession.createDataFrame([], "film_id long, score double, rank int")
    postings = (docs.select("doc_id", F.explode(word_tokens(F.col("text"))).alias("term"))
                .where(F.col("term").isin(*terms)))
    return rank_postings(postings.groupBy("doc_id", "term").agg(F.count("*").alias("tf")), n_docs)


def rank_postings(tf: DataFrame, n_docs: int) -> DataFrame:
    """The result of a search from ``tf``, how often each document holds each term."""
    df = tf.groupBy("term").agg(F.count("*").alias("df"))
    scored = (tf.join(df, "term")
              .groupBy("doc_id")
              .agg(F.sum(F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score")))
    ranked = rank_within(scored, [], [F.desc("score"), F.col("doc_id")], out="rank")
    return ranked.select(F.col("doc_id").alias("film_id"), "score", F.col("rank").cast("int"))


def build_search_film_text(film: DataFrame, terms: str = "harbor lantern") -> DataFrame:
    return search(film_documents(film), query_terms(film.sparkSession, terms))


def search_film_text(spark: SparkSession, source: str, terms: str = "harbor lantern") -> DataFrame:
    return build_search_film_text(RentalSource(spark, source).film, terms)


SEARCH_FILM_TEXT_SQL = r"""
WITH docs AS (SELECT film_id, lower(COALESCE(title, '') || ' ' || COALESCE(description, ''))
                     AS text FROM film),
n AS (SELECT COUNT(*) AS n FROM docs),
tok AS (SELECT film_id, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS term FROM docs),
tf AS (SELECT film_id, term, COUNT(*) AS tf FROM tok WHERE term IN ('harbor', 'lantern')
       GROUP BY film_id, term),
dfs AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
s AS (SELECT tf.film_id, SUM(tf.tf * ln((SELECT n FROM n) / dfs.df)) AS score
      FROM tf JOIN dfs USING (term) GROUP BY tf.film_id)
SELECT film_id, score, CAST(row_number() OVER (ORDER BY score DESC, film_id) AS INTEGER) AS rank
FROM s
"""

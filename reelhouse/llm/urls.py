"""URL filter: a short list of rules, and a classifier for the addresses that none fits.

The classifier is a logistic regression on hashed character trigrams of host and path. It
learns from a small table of labelled addresses, by default the made-up ones in
``url_examples``. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import url_examples
from reelhouse.llm.text import read_table
from reelhouse.session import ensure_checkpoint_dir

# Host and path that a rule fits, subdomains and longer paths included, and its verdict.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"))
FEATURES = 1 << 14
LABELLED_ROWS = 5_000   # the most labelled addresses that the classifier learns from


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)"))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")),
            F.coalesce(path, F.lit("")))


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; else NULL."""
    rule = verdict = F.lit(None).cast("string")
    for host, path, action in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                & F.col("path").startswith(path))
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _trigrams(table: DataFrame) -> DataFrame:
    def grams(name: str) -> Column:
        marked = F.concat(F.lit("^"), F.col(name), F.lit("$"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - 2, F.lit(1))),
                           lambda i: F.concat(F.lit(name), F.substr(marked, i, F.lit(3))))
    return table.withColumn("grams", F.array_union(grams("host"), grams("path")))


def train(labelled: DataFrame, most_rows: int = LABELLED_ROWS) -> PipelineModel | None:
    """Fit the classifier on ``host``, ``path`` and ``label`` (1: block), at most
    ``most_rows`` distinct addresses, chosen by hash; None if there is none."""
    rows = (labelled.select("host", "path", F.col("label").cast("double")).distinct()
            .orderBy(F.xxhash64("host", "path", "label"), "host", "path").limit(most_rows).checkpoint())
    if rows.isEmpty():
        return None
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(maxIter=30, regParam=0.01).fit(hashing.transform(_trigrams(rows)))
    return PipelineModel([hashing, model])


def example_addresses(spark: SparkSession) -> DataFrame:
    """``host``, ``path`` and ``label`` (1: block) of the addresses in ``url_examples``."""
    rows = [(f"http://{address}", label) for label, addresses in
            ((1, url_examples.BLOCK), (0, url_examples.ALLOW)) for address in addresses]
    host, path = split_url(F.col("url"))
    return spark.createDataFrame(rows, "url string, label int").select(host.alias("host"), path.alias("path"), "label")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each page.

    The longest fitting rule decides. Other addresses go to the classifier, which learns
    from ``labelled``, by default the example addresses; with nothing to learn from it
    allows all. A NULL address or one without ``://`` has an empty host and path. Repeated
    rows are judged alike; other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    rule, decided = matching_rule(rules)
    known = (pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
             .withColumns({"rule": rule, "decided": decided}))
    model = train(example_addresses(pages.sparkSession) if labelled is None else labelled)
    judged = (model.transform(_trigrams(known)) if model
              else known.withColumn("prediction", F.lit(0.0)))
    guess = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("decided", guess).alias("verdict"))


def judge_pages(spark: SparkSession, source: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read_table(spark, source, "pages"))

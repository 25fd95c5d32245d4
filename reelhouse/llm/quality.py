"""Quality rules with thresholds that the corpus itself sets.

Each text gets a few counts (words, symbols, repeated lines, repeated word windows). How
much of each is normal differs by language and source, so no cutoff is fixed: mergeable
quantile sketches per language and source give the median and an upper quantile of each
measure, and a document several times as far from the median is rejected. Groups lean on
their language the more, the fewer documents they have. Everything runs as built-in SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import SPACES, broadcast_if_small, read_table, word_array, word_windows
from reelhouse.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# For each measure the upper quantile that shows how far usual documents reach, and how many
# times that distance from the median is still accepted. Most texts repeat nothing, so
# only the last two in a hundred tell how much repetition is usual.
REACH = {"symbols_per_word": (0.9, 10.0), "repeated_lines": (0.98, 2.5),
         "repeated_words": (0.98, 2.5), "word_length": (0.9, 6.0)}
TWO_SIDED = ("word_length",)
BORROWED = 200       # a group of so many documents counts half, its language the other half
MOST_REJECTED = 1_000_000   # rejected documents (8 bytes each) up to which they are broadcast
FEW_GROUPS = 20_000  # up to here the table of ranges (100 bytes a row) is broadcast


def _repeated_window_words(words: Column, starts: Column) -> Column:
    """Words covered by windows of three whose first positions are ``starts`` (ascending)."""
    covered = F.transform(starts, lambda p, k: F.least(
        F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda a, n: a + n)


def _row_key() -> Column:
    """Hash of all that a verdict depends on, so that rows without ``doc_id`` have a key too."""
    return F.xxhash64(*[F.struct(name) for name in ("doc_id", "lang", "source", "text")])


def measure(documents: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``lang``, ``source`` and the counts of every whole text (NULL: no words).

    ``n_repeat_words`` counts the words that lie in a window of three words found at
    least twice in the text; ``n_dup_lines`` counts lines with a word that equal an
    earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        _row_key().alias("row_key"), "doc_id", "lang", "source", word_array(text).alias("words"),
        F.filter(F.split(text, "\n"),
                 lambda line: F.trim(line, F.lit(SPACES)) != "").alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    n = F.size("words")
    # (hash, position) of each window of three, sorted so that equal windows are neighbours.
    rows = rows.withColumn("windows", F.sort_array(F.transform(
        F.slice(word_windows(F.col("words"), 3), 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))))
    windows = F.col("windows")
    same = lambda w, k: w["h"] == F.get(windows, k)["h"]
    rows = rows.withColumn("starts", F.array_sort(F.transform(
        F.filter(windows, lambda w, k: F.coalesce(same(w, k - 1), F.lit(False))
                 | F.coalesce(same(w, k + 1), F.lit(False))), lambda w: w["i"])))
    return rows.select(
        "row_key", "doc_id", "lang", "source", n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_window_words(F.col("words"), F.col("starts")),
                   F.lit(0)).cast("long").alias("n_repeat_words"))


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    # One symbol more than seen: a short text without symbols says less than a long one.
    return {"symbols_per_word": (F.col("n_symbols") + 1) / (words + 1),
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_words": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def _failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def usual_ranges(measured: DataFrame) -> DataFrame:
    """The accepted range of each measure, ``low_`` and ``high_``, per ``lang`` and ``source``.

    Documents that fail the fixed rules don't count. One quantile sketch per group and
    measure; the sketches of a language's sources are merged for the language.
    """
    values = measured.where(~_failed()).select("lang", "source", *[v.cast("double").alias(k) for k, v in _shares().items()])
    own = values.groupBy("lang", "source").agg(F.count("*").alias("n"),
                                               *[F.kll_sketch_agg_double(k).alias(k) for k in REACH])
    language = own.groupBy(F.col("lang").alias("all_lang")).agg(
        *[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in REACH])
    weight = F.col("n") / (F.col("n") + BORROWED)

    def limit(name: str, share: float, times: float) -> Column:
        def of(sketch: str) -> Column:
            middle, far = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, share))
            return middle + times * (far - middle)
        return of(f"all_{name}") + weight * (of(name) - of(f"all_{name}"))

    limits = [limit(k, share, times).alias(f"high_{k}") for k, (share, times) in REACH.items()]
    limits += [limit(k, round(1 - REACH[k][0], 6), REACH[k][1]).alias(f"low_{k}") for k in TWO_SIDED]
    return own.join(language, F.col("lang").eqNullSafe(F.col("all_lang"))).select("lang", "source", *limits)


def judge(documents: DataFrame) -> DataFrame:
    """The counts of each document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. Such a
    document is not kept; any other is kept unless a measure lies outside the accepted
    range of its language and source. NULL languages and sources form groups of their own.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    measured = measure(documents).checkpoint()
    ranges = broadcast_if_small(usual_ranges(measured).checkpoint(), FEW_GROUPS).withColumnsRenamed(
        {"lang": "range_lang", "source": "range_source"})
    usual = F.lit(True)
    for name, value in _shares().items():
        usual = usual & (value <= F.col(f"high_{name}"))
        if name in TWO_SIDED:
            usual = usual & (value >= F.col(f"low_{name}"))
    joined = measured.join(ranges, F.col("lang").eqNullSafe(F.col("range_lang"))
                           & F.col("source").eqNullSafe(F.col("range_source")), "left")
    return joined.select(*measured.columns, _failed().alias("base_failed"),
                         (~_failed() & F.coalesce(usual, F.lit(True))).alias("kept"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with or without ``doc_id``, with all their columns."""
    rejected = judge(documents).where("NOT kept").select("row_key").distinct().checkpoint()
    return documents.withColumn("row_key", _row_key()).join(
        broadcast_if_small(rejected, MOST_REJECTED), "row_key", "left_anti").select(*documents.columns)


def judge_documents(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return judge(read_table(spark, source, "documents")).drop("row_key", "lang", "source", "n_lines")

"""Benchmark passages in documents, also when their numbers, names or units were changed.

Texts are turned into templates: a number, a name or a unit becomes a placeholder of its
type, every other word is lower-cased and loses its punctuation. Neighbouring words of a name
are one placeholder, and a unit counts as such next to its number, too (``5 km``, ``7km``, ``$4``).
Capital letters tell names, so a second form of each text leaves names as lower-cased words:
copies in other case keep that form. An item counts as found when either form is.

Windows of five template words are joined by hash with those of the benchmark; items of three
or four words are one window, compared word for word. A document becomes a candidate for an
item by one of the item's rarest windows: as many of them as leave too few others. So a
phrase that many items share brings up none of them, and items that differ only in their
values are looked for once.

Where most windows of an item occur in a document, the slots behind the placeholders are
compared: a re-parameterised question replaces each value by one other value throughout,
chance matches do not. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import broadcast_if_small, read_table, word_array, word_windows
from reelhouse.session import ensure_checkpoint_dir

WINDOW = 5
LEAST_WORDS = 3    # shorter items are everyday words, not questions
SIMILARITY = 0.8   # share of an item's windows that a document must hold
CONSISTENT = 0.8   # share of slot values that must keep to one replacement
MOST_WINDOWS = 2_000_000   # benchmark windows (40 bytes each) up to which they are broadcast
MOST_MATCHES = 100_000     # keys of matched texts (8 bytes each) up to which they are broadcast
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hours hour minutes minute "
         "seconds second days day weeks week years year meter meters metre metres kilometers "
         "kilometres grams kilograms liters litres miles mile feet inches pounds dollars euros "
         "cents percent % km/h mph °c °f").split()
CURRENCIES = "$€£"
UNIT_WORDS = "|".join(sorted(UNITS, reverse=True))
NUMBER, UNIT, NAME, JOINT = "\x01", "\x02", "\x03", "\x04"
# Put a currency behind its number, and a unit that is written together with its number apart.
APART = (
    (rf"([{CURRENCIES}])\s?([0-9][0-9.,]*)", "$2 $1"),
    (rf"(?i)(?<=[0-9])({UNIT_WORDS})(?![\p{{L}}\p{{N}}/])", " $1"),
)
# Join the words of a name. A capital letter marks a name unless the word begins a sentence.
JOINED = (r"(\p{Lu}(?<=[^.!?:\s]\s\p{Lu})[^\s.,;:!?]*)\s(?=\p{Lu})", f"$1{JOINT}")
# ``*+`` never goes back, so a name of any number of words fits the stack.
NAMES = (r"\p{Lu}(?<=[^.!?:\s]\s\p{Lu})(?:[^\s.,;:!?]*\s\p{Lu})*+\S*", NAME)   # joined or not
VALUES = (
    (r"[0-9]\S*", NUMBER),
    (rf"(?i){NUMBER}(\s+)({UNIT_WORDS}|[{CURRENCIES}])(?![\p{{L}}\p{{N}}/])", f"{NUMBER}$1{UNIT}"),
)


def _replaced(text: Column, *rules: tuple[str, str]) -> Column:
    for pattern, new in rules:
        text = F.regexp_replace(text, pattern, new)
    return text


def _words(text: Column) -> Column:
    """Words in lower case without punctuation."""
    return word_array(F.regexp_replace(F.lower(text), r"""[.,;:!?"'()\[\]]+""", ""))


def _forms(text: Column) -> tuple[Column, Column]:
    """The text with names joined, and with names left as they are."""
    plain = _replaced(F.coalesce(text, F.lit("")), *APART)
    return _replaced(plain, JOINED), plain


def _written(text: Column) -> Column:
    """The words of each form."""
    return F.array(*[_words(form) for form in _forms(text)])


def _templates(text: Column) -> Column:
    """The words of each form with typed placeholders, in the places of ``_written``."""
    joined, plain = _forms(text)
    return F.array(_words(_replaced(joined, VALUES[0], NAMES, VALUES[1])), _words(_replaced(plain, *VALUES)))


def _windows(words: Column, size: int, form: Column) -> Column:
    """(at, window) of all windows of ``size`` words; none if there are fewer words."""
    full = F.slice(word_windows(words, size), 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(full, lambda w, at: F.struct(at.alias("at"), F.xxhash64(form, w).alias("window")))


def document_windows(texts: DataFrame, short: list[int]) -> DataFrame:
    """``row_key``, ``at`` and ``window`` of all template windows of both forms, and of all
    word-for-word windows of the ``short`` sizes."""
    def windows(words: DataFrame, size: int) -> DataFrame:
        rows = words.select("row_key", "form", F.posexplode(word_windows(F.col("words"), size)).alias("at", "w"))
        return rows.where(F.col("w").getField(str(size - 1)).isNotNull()).select(
            "row_key", "at", F.xxhash64("form", "w").alias("window"))

    # Step by step, so that what both forms share is computed once.
    plain = texts.select("row_key", _replaced(F.coalesce("text", F.lit("")), *APART).alias("plain"))
    typed = plain.select("row_key", _replaced(F.col("plain"), VALUES[0]).alias("typed")).select(
        "row_key", F.posexplode(F.array(*[_words(_replaced(F.col("typed"), *rules, VALUES[1])) for rules in ((NAMES,), ())]))
        .alias("form", "words"))
    found = windows(typed, WINDOW)
    for size in short:
        found = found.unionByName(windows(plain.select("row_key", F.lit(2).alias("form"), _words(F.col("plain")).alias("words")), size))
    return found


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``form``, ``item_at`` and ``window`` of all windows to look for. Items that
    have the same template and repeat their values in the same places are one, under the
    smallest ``item_id``. Form 2 holds the short items."""
    text = F.col("text")
    forms = benchmark.select("item_id", F.posexplode(F.arrays_zip(_templates(text).alias("typed"), _written(text).alias("words"))).alias("form", "f"))
    forms = forms.select("item_id", "form", "f.typed", "f.words")
    forms = (forms.where(F.size("typed") >= WINDOW)
             .groupBy("form", "typed", F.transform("words", lambda w: F.array_position("words", w)).alias("repeats"))
             .agg(F.min("item_id").alias("item_id"))
             .select("item_id", "form", F.explode(_windows(F.col("typed"), WINDOW, F.col("form"))).alias("w")))
    words = F.col("words")
    short = (benchmark.select("item_id", _words(_forms(text)[1]).alias("words"))
             .where(F.size(words).between(LEAST_WORDS, WINDOW - 1))
             .groupBy("words").agg(F.min("item_id").alias("item_id"))
             .select("item_id", F.lit(2).alias("form"), F.struct(F.lit(0).alias("at"), F.when(
                 F.size(words) == 3, F.get(_windows(words, 3, F.lit(2)), F.lit(0))["window"]).otherwise(
                 F.get(_windows(words, 4, F.lit(2)), F.lit(0))["window"]).alias("window")).alias("w"),
                 F.size(words).alias("size")))
    return (forms.withColumn("size", F.lit(WINDOW)).unionByName(short)
            .select("item_id", "form", F.col("w.at").alias("item_at"), "w.window", "size"))


def _row_key() -> Column:
    """Hash of id and text: rows without ``doc_id`` have one, too."""
    return F.xxhash64(F.struct("doc_id"), F.struct("text"))


def _leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``item_id`` and ``similarity``, see ``find_leaks``."""
    ensure_checkpoint_dir(documents.sparkSession)
    items = benchmark_windows(benchmark).checkpoint()
    short = sorted(r["size"] for r in items.where("form = 2").select("size").distinct().collect())
    items = items.drop("size")
    item = ["item_id", "form"]
    sizes = items.groupBy(*item).agg(F.count_distinct("window").alias("windows"))
    texts = documents.select(_row_key().alias("row_key"), "doc_id", "text")
    known = items.select("window").distinct()
    hits = (document_windows(texts, short).join(broadcast_if_small(known, MOST_WINDOWS), "window").distinct().checkpoint())

    # The rarest windows of each item, one more than a document may lack.
    spread = items.groupBy("window").agg(F.count_distinct(*item).alias("items"))
    rarest = Window.partitionBy(*item).orderBy("items", "window")
    rare = (items.select(*item, "window").distinct().join(spread, "window").join(sizes, item)
            .withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.col("windows") - F.ceil(F.col("windows") * SIMILARITY - 1e-9) + 1))
    # The hits grow with the documents, so they are never the side to broadcast. Spark would choose
    # them, as it expects more rows of the benchmark's joins than there are.
    candidates = hits.select("row_key", "window").join(
        broadcast_if_small(rare.select(*item, "window"), MOST_WINDOWS), "window").select("row_key", *item).distinct()
    found = candidates.join(items, item).join(hits.hint("merge"), ["row_key", "window"])

    # Windows at one distance from the item's belong together; an inserted word starts
    # another such run.
    runs = found.groupBy("row_key", *item, (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", "window")).alias("hits"))
    whole = runs.groupBy("row_key", *item).agg(F.collect_list(F.struct("shift", "hits")).alias("runs"))
    share = lambda hits: F.size(F.array_distinct(F.transform(hits, lambda h: h["window"]))) / F.col("windows")
    likely = (whole.join(sizes, item)
              .where(share(F.flatten(F.transform("runs", lambda r: r["hits"]))) >= SIMILARITY)
              .checkpoint())

    # Fetch the words of both texts and compare what stands in the slots.
    originals = benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
    # Only keys of matched texts are broadcast; the matches, which grow with the texts, are shuffled.
    matched = broadcast_if_small(likely.select("row_key").distinct(), MOST_MATCHES)
    pairs = (texts.join(matched, "row_key", "left_semi").join(likely.hint("merge"), "row_key")
             .join(originals, "item_id"))
    form = F.least("form", F.lit(1))
    pairs = pairs.select("row_key", "doc_id", "item_id", "form", "runs", "windows", F.get(_written(F.col("text")), form).alias("doc_words"),
                         F.get(_written(F.col("item_text")), form).alias("item_words"),
                         F.get(_templates(F.col("item_text")), form).alias("item_typed"))

    def consistent(run: Column) -> Column:
        places = F.array_distinct(F.flatten(F.transform(run["hits"], lambda h: F.sequence(
            h["item_at"], h["item_at"] + (WINDOW - 1)))))
        slots = F.filter(places, lambda p: F.get("item_typed", p).isin(NUMBER, UNIT, NAME))
        value = lambda p: F.struct(F.get("item_typed", p), F.get("item_words", p))
        values = F.array_distinct(F.transform(slots, value))
        changes = F.array_distinct(F.transform(slots, lambda p: F.struct(
            value(p), F.get("doc_words", p + run["shift"]))))
        return (F.col("form") == 2) | (F.size(values) >= CONSISTENT * F.size(changes))

    kept = F.flatten(F.transform(F.filter("runs", consistent), lambda r: r["hits"]))
    return (pairs.select("row_key", "doc_id", "item_id", share(kept).alias("similarity"))
            .where(F.col("similarity") >= SIMILARITY)
            .groupBy("row_key", "doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of each benchmark item that a document holds.

    ``similarity`` is the share of the item's template windows found with consistent slots,
    0.8 or more. Of items that differ only in their values the smallest ``item_id`` is named.
    Items of one or two words, NULL and empty texts match nothing. Repeated rows count once;
    documents without ``doc_id`` are found under NULL, once for each text. Other columns are
    ignored.
    """
    return _leaks(documents, benchmark).drop("row_key")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with or without ``doc_id``, with all their columns."""
    leaks = _leaks(documents, benchmark).select("row_key").distinct().checkpoint()
    return documents.withColumn("row_key", _row_key()).join(
        broadcast_if_small(leaks, MOST_MATCHES), "row_key", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))

"""Shared helpers: reading text tables and handing text to Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: the characters that end a word in every operator of this package.
# ``bytes.split()`` splits on exactly these.
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The text table stored as ``{source}/{name}.parquet``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def id_and_text(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``; a NULL text becomes the empty text."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each (one row at least).

    Working memory then depends on the longest text, not on the number of rows that
    happen to travel together.
    """
    for batch in batches:
        size = max(1, batch.column(column).nbytes)   # of a slice, only its own part
        step = max(1, batch.num_rows * limit // size)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def word_array(text: Column) -> Column:
    """Words of a text: maximal runs of characters other than ASCII white space."""
    for space in SPACES[1:]:  # replace() searches bytes; translate() looks up each character
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def word_windows(words: Column, size: int) -> Column:
    """All windows of ``size`` neighbouring words, as structs; the last ones are filled up
    with NULLs. Much cheaper than fetching words by position."""
    return F.arrays_zip(words, *[F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1)))
                                 for k in range(1, size)])


def broadcast_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """Mark a stored table of short rows for broadcasting if it has at most ``most_rows``;
    a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table

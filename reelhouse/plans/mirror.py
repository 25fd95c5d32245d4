"""The film_text mirror: one stored table that follows the catalogue change feed.

Batch runs and streams share one merge. Each merge

* adds the events not seen before (by seq) to an event log stored next to the mirror, one
  folder per batch. Which seq values have been applied is kept as bits, 64 to a row, so that
  no old event is read to find out;
* if every new seq is larger than every seq already applied (the common case), recomputes
  only the ids the new events touch, from their stored rows, and upserts them;
* if a late event arrives with a smaller seq, recomputes the ids it touches and every id
  linked to them by a chain of key moves, from their starting rows and the events of the
  whole log that name them; other ids cannot change. The result never depends on how the
  feed was cut into batches.

Before a batch changes the mirror, the rows it will read are saved under the batch id; a
batch repeated after a failure reads those saved rows, so it writes the same upserts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.changes import (FILMS_PER_FOLDER, IMAGE_COLS, apply_changes, distinct_events,
                                     events_touching, linked_ids, read_mirror, store_mirror,
                                     touched_ids)
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource
from reelhouse.sources.files import merge_by_key, read_by_key


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class FilmTextMirror:
    """A stored mirror under ``root``: ``mirror`` (live rows and tombstones), ``start``
    (the starting films), ``events/batch=<id>`` (the log), ``seen/batch=<id>`` (its seq values as
    bits), ``pre/batch=<id>`` (rows as a batch found them) and ``done/batch=<id>`` (merges that are
    complete, with the largest seq applied so far)."""

    def __init__(self, spark: SparkSession, root: str, films_per_folder: int = FILMS_PER_FOLDER):
        self.spark = spark
        self.root = root
        self.films_per_folder = films_per_folder

    def initialise(self, films: DataFrame) -> None:
        """Store the starting mirror once; a restart keeps the existing state."""
        if _read(self.spark, f"{self.root}/start") is None:
            films.select(*IMAGE_COLS).write.mode("overwrite").parquet(f"{self.root}/start")
        if _read(self.spark, f"{self.root}/mirror") is None:
            store_mirror(self.spark.read.parquet(f"{self.root}/start"), f"{self.root}/mirror",
                         self.films_per_folder)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the events of one batch; the same batch may be merged again."""
        self.record(batch, batch_id)
        self.apply(batch_id)

    def merge_new(self, feed: DataFrame) -> None:
        """Merge the events of ``feed`` that no earlier merge has applied."""
        log, done = _read(self.spark, f"{self.root}/events"), _read(self.spark, f"{self.root}/done")
        last = log.agg(F.max("batch")).first()[0] if log is not None else None
        last = -1 if last is None else last
        if last >= 0 and (done is None or done.where(F.col("batch") == last).isEmpty()):
            self.apply(last)
        self.merge(feed, last + 1)

    def _top(self, batch_id: int) -> int | None:
        """The largest seq that the batches before ``batch_id`` have applied."""
        done = _read(self.spark, f"{self.root}/done/batch={batch_id - 1}")
        if done is None and batch_id > 0:     # batch ids need not follow each other
            done = _read(self.spark, f"{self.root}/done")
            done = done.where(F.col("batch") < batch_id) if done is not None else None
        return done.agg(F.max("top")).first()[0] if done is not None else None

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Add the events not seen before to the log."""
        fresh = distinct_events(batch)
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        top = self._top(batch_id)
        word, bit = F.shiftright("seq", 6), (F.col("seq") % 64 + 64) % 64
        if low is not None and top is not None and low <= top:
            seen = (self.spark.read.parquet(f"{self.root}/seen").where(
                        (F.col("batch") < batch_id) & F.col("word").between(low >> 6, min(high, top) >> 6))
                    .groupBy("word").agg(F.bit_or("bits").alias("bits")))
            fresh = (fresh.withColumn("word", word).join(seen, "word", "left")
                     .where(F.coalesce(F.getbit("bits", bit.cast("int")), F.lit(0)) == 0)
                     .select(*batch.columns))
        path = f"{self.root}/events/batch={batch_id}"
        fresh.write.mode("overwrite").parquet(path)
        (self.spark.read.parquet(path).withColumn("bit", bit.cast("int"))
         .groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
         .write.mode("overwrite").parquet(f"{self.root}/seen/batch={batch_id}"))

    def apply(self, batch_id: int) -> None:
        """Bring the mirror up to date with the logged events of a batch."""
        spark = self.spark
        fresh = spark.read.parquet(f"{self.root}/events/batch={batch_id}")
        low, high = fresh.agg(F.min("seq"), F.max("seq")).first()
        top = self._top(batch_id)
        if low is not None:
            self._apply(fresh, batch_id, in_order=top is None or low > top)
        top = max((x for x in (top, high) if x is not None), default=None)
        (spark.range(1).select(F.lit(top).cast("long").alias("top"))
         .write.mode("overwrite").parquet(f"{self.root}/done/batch={batch_id}"))

    def _apply(self, fresh: DataFrame, batch_id: int, in_order: bool) -> None:
        spark, mirror = self.spark, f"{self.root}/mirror"
        if in_order:
            events, ids = fresh, touched_ids(fresh)
        else:
            log = spark.read.parquet(f"{self.root}/events").where(F.col("batch") <= batch_id).drop("batch")
            ids = linked_ids(log, touched_ids(fresh))
            events = events_touching(log, ids)
        saved = f"{self.root}/pre/batch={batch_id}"
        if _read(spark, saved) is None:
            (read_by_key(mirror, ids, "film_id", self.films_per_folder)
             .where(~F.col("deleted")).select(*IMAGE_COLS).write.mode("overwrite").parquet(saved))
        before = (spark.read.parquet(saved) if in_order else
                  spark.read.parquet(f"{self.root}/start").join(ids, "film_id", "left_semi"))
        after = apply_changes(before, events)
        present = after.select("film_id", F.lit(True).alias("_present"))
        (ids.join(after, "film_id", "left").join(present, "film_id", "left")
         .select(*IMAGE_COLS, F.col("_present").isNull().alias("deleted"))
         .write.mode("overwrite").parquet(f"{self.root}/post/batch={batch_id}"))
        merge_by_key(mirror, spark.read.parquet(f"{self.root}/post/batch={batch_id}"), "film_id",
                     self.films_per_folder)

    def last_merge(self) -> int:
        """The number of the last complete merge, -1 if there was none."""
        done = _read(self.spark, f"{self.root}/done")
        last = done.agg(F.max("batch")).first()[0] if done is not None else None
        return -1 if last is None else last

    def changes_of(self, batch_id: int) -> tuple[DataFrame, DataFrame] | None:
        """The films that a merge touched, as they were before it and after it (those that exist);
        None if it touched none."""
        after = _read(self.spark, f"{self.root}/post/batch={batch_id}")
        if after is None:
            return None
        return (self.spark.read.parquet(f"{self.root}/pre/batch={batch_id}"),
                after.where(~F.col("deleted")).select(*IMAGE_COLS))

    def current(self) -> DataFrame:
        return read_mirror(self.spark, f"{self.root}/mirror")


def sync_film_text(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Bring the mirror under ``target`` up to date with the change feed, each event once.
    The first run starts it from the current films."""
    s = RentalSource(spark, source)
    mirror = FilmTextMirror(spark, target or fresh_location(spark, "film-text"))
    mirror.initialise(s.film)
    mirror.merge_new(s.film_changes)
    return mirror.current()

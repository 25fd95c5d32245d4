"""Streaming film_text mirror: catalogue change events arrive as files.

Each micro-batch is merged into one stored mirror, see ``reelhouse.plans.mirror``. The
checkpoint records committed batches, a restart resumes after the last one, and each seq is
applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.plans.mirror import FilmTextMirror
from reelhouse.schema import SOURCE_SCHEMAS
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource


def change_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Catalogue change events arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["film_changes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_film_text_stream(changes: DataFrame, mirror: FilmTextMirror, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    writer = (changes.writeStream.foreachBatch(mirror.merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_film_text_stream(spark: SparkSession, source: str, root: str,
                         change_path: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process every change file available now into the mirror under ``root``."""
    mirror = FilmTextMirror(spark, root)
    mirror.initialise(RentalSource(spark, source).film)
    changes = change_stream(spark, change_path or f"{source}/film_changes*.parquet", files_per_batch)
    start_film_text_stream(changes, mirror, f"{root}/checkpoint").awaitTermination()
    return mirror.current()


def stream_film_text(spark: SparkSession, source: str) -> DataFrame:
    return run_film_text_stream(spark, source, fresh_location(spark, "stream-film-text"))

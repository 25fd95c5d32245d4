"""Sinks and file formats: headed CSV that round-trips exactly, keyed tables with merges, JDBC reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import ensure_checkpoint_dir

# CSV settings that keep a value exactly: a NULL is written as the \N marker so that it
# stays distinct from an empty string (written as ""), quotes are doubled, and spaces
# around values are kept. Timestamps keep their microseconds. ``write_csv`` puts one more
# backslash before texts that begin with one, so the text \N stays distinct from NULL.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the headed CSV dataset at ``path``."""
    df = df.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
                         for c in _text_columns(df.schema)})
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset of ``write_csv`` with a declared schema (no inference, no sampling pass).

    ``multiLine`` lets quoted values hold line breaks; every part file is still read
    in parallel, one task per file.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return df.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.substr(c, F.lit(2))).otherwise(F.col(c))
                           for c in _text_columns(schema)})


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel key ranges.

    Each task issues ``SELECT ... WHERE key >= a AND key < b`` for its stride of
    ``[lower, upper)``; rows outside the range land in the first or last range, so none
    is lost. Filters and column choices on the result are pushed into those queries.
    """
    return spark.read.jdbc(url=url, table=table, column=key, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def with_folder(df: DataFrame, key: str, keys_per_folder: int) -> DataFrame:
    """Add ``folder``: the number of the range of ``keys_per_folder`` keys that a row is in."""
    return df.withColumn("folder", F.floor(F.col(key) / keys_per_folder))


def _write_folders(df: DataFrame, path: str, replace: str) -> None:
    """Write one file for each folder; ``replace`` all folders (static) or only those that
    ``df`` has rows in (dynamic)."""
    (df.repartition("folder").write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy("folder").parquet(path))


def store_by_range(df: DataFrame, path: str, key: str, keys_per_folder: int) -> None:
    """Replace the keyed table at ``path``, stored in one folder for each range of keys.

    Keys that are handed out in ascending order put new rows in the last folders, so a
    merge leaves the older ones alone. One task writes a folder: ``keys_per_folder`` rows
    should make a file of 100 MB or so.
    """
    _write_folders(with_folder(df, key, keys_per_folder), path, "static")


def touched_folders(rows: DataFrame) -> list[int]:
    """The folders that ``rows`` lie in: one number for each, far fewer than rows. As a literal
    filter they limit a scan to those folders (a semi join with the rows would not)."""
    return sorted(r.folder for r in rows.select("folder").distinct().collect())


def read_by_key(path: str, keys: DataFrame, key: str, keys_per_folder: int) -> DataFrame:
    """The rows of a table stored by range that have one of ``keys``; other folders stay unread."""
    keys = with_folder(keys.select(key), key, keys_per_folder)
    return (keys.sparkSession.read.parquet(path).where(F.col("folder").isin(touched_folders(keys)))
            .join(keys.drop("folder"), key, "left_semi"))


def merge_by_key(path: str, updates: DataFrame, key: str, keys_per_folder: int) -> DataFrame:
    """Upsert ``updates`` into a table stored by range: rows with a known key are replaced,
    new keys are inserted, nothing is deleted (deletes are tombstone rows).

    Only the folders that hold an updated key are read and rewritten. Updates and merged
    rows are checkpointed, so the updates are computed once and the table is never read and
    overwritten by the same job; Spark removes the checkpoints when nothing refers to them.
    """
    spark = updates.sparkSession
    ensure_checkpoint_dir(spark)
    updates = with_folder(updates, key, keys_per_folder).checkpoint()
    touched = touched_folders(updates)
    if touched:
        current = spark.read.parquet(path).where(F.col("folder").isin(touched))
        kept = current.join(updates.select(key), key, "left_anti")
        _write_folders(kept.unionByName(updates.select(*kept.columns)).checkpoint(), path, "dynamic")
    return spark.read.parquet(path)

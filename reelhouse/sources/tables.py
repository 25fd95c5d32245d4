"""Readers for the rental source tables, always with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from reelhouse.schema import SOURCE_SCHEMAS
from reelhouse.sources.files import CSV_OPTIONS


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table stored as ``{root}/{name}.{fmt}`` with its declared schema.

    The schema is given, never inferred, so the scan starts without sampling files and
    Catalyst can prune columns and push filters straight into the Parquet reader.
    """
    reader = spark.read.schema(SOURCE_SCHEMAS[name])
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("multiLine", "true")
    return reader.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


class RentalSource:
    """Lazy handles on the source tables below one folder.

    Each attribute is a fresh, unevaluated DataFrame, so a job only pays for the
    columns and rows its plan actually uses. ``only`` limits tables, by name, to the rows
    that meet a condition.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 only: Mapping[str, Column] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.only = only or {}

    def table(self, name: str) -> DataFrame:
        rows = read_source(self.spark, self.root, name, self.fmt)
        return rows.where(self.only[name]) if name in self.only else rows

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

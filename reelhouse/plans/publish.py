"""Publishes rebuilt warehouses as versions, all tables at once or none.

Every load writes its tables into a folder of its own. Only when all of them are complete
does it add one small file that names the folder, and readers take the folder named last. So
a load that fails half-way changes nothing for them, and a query that is still running keeps
the version it began with. Old versions stay until someone removes their folders.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.refresh import WAREHOUSE_TABLES, refresh
from reelhouse.sources import RentalSource


class PublishedWarehouse:
    """The warehouse below ``root``: ``versions/<folder>/warehouse/<table>``,
    ``published/number=<n>`` with the folder of the n-th version, and ``failed``, a log of the
    loads that did not become a version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self) -> tuple[int, str | None]:
        try:
            published = self.spark.read.parquet(f"{self.root}/published")
        except AnalysisException:
            return 0, None
        last = published.agg(F.max(F.struct("number", "folder"))).first()[0]
        return (last.number, last.folder) if last else (0, None)

    def publish(self, source: RentalSource) -> int:
        """Rebuild all tables from ``source`` and switch readers to them; returns the number
        of the version. If anything fails the load is logged, the error is raised again, and
        the last version stays in place. Loads of one warehouse must not overlap."""
        folder = uuid.uuid4().hex
        try:
            refresh(source, f"{self.root}/versions/{folder}")
        except Exception as error:
            self._note("failed", "append", folder=folder, reason=f"{type(error).__name__}: {error}"[:1000])
            raise
        number = self._latest()[0] + 1
        self._note(f"published/number={number}", "errorifexists", folder=folder)
        return number

    def _note(self, name: str, mode: str, **values: str) -> None:
        row = self.spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()],
                                         F.current_timestamp().alias("at"))
        row.write.mode(mode).parquet(f"{self.root}/{name}")

    def failed_loads(self) -> DataFrame:
        """``folder``, ``reason`` and time of each load that failed."""
        try:
            return self.spark.read.parquet(f"{self.root}/failed")
        except AnalysisException:
            return self.spark.createDataFrame([], "folder string, reason string, at timestamp")

    def tables(self) -> dict[str, DataFrame]:
        """All tables of the last complete version, by name."""
        folder = self._latest()[1]
        if folder is None:
            raise ValueError(f"nothing has been published below {self.root}")
        return {name: self.spark.read.parquet(f"{self.root}/versions/{folder}/warehouse/{name}")
                for name in WAREHOUSE_TABLES}

    def totals(self) -> DataFrame:
        """``table_name``, ``row_count`` and ``amount`` (the sum, NULL without such a column) of
        each table as readers see it now."""
        parts = []
        for name, table in self.tables().items():
            total = F.coalesce(F.sum("amount"), F.lit(0)) if "amount" in table.columns else F.lit(None)
            parts.append(table.agg(F.count("*").alias("row_count"), total.cast("decimal(18,2)").alias("amount"))
                         .select(F.lit(name).alias("table_name"), "row_count", "amount"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

"""Keeps the dated sales up to date by calendar month of payment.

Payments, and the rentals they belong to, can arrive months late. An update finds the payments
that are complete now and were not counted yet, and writes only their months again. Payments
whose rental is unknown or not returned wait in a table of their own until it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import DATED_KEYS, build_sales_fact
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource

class DatedSales:
    """The table below ``root``: ``sales/month=<first day>`` as ``sales_withdate_fact``,
    ``counted/month=<first day>``, the payments in it one by one, and ``waiting``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def _write(self, rows: DataFrame, name: str) -> None:
        """Replace the months that ``rows`` has."""
        (rows.hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{self.root}/{name}"))

    def update(self, payments: DataFrame, rentals: DataFrame, all_rentals: DataFrame,
               inventory: DataFrame) -> DataFrame:
        """Take in ``payments`` and ``rentals`` that arrived since the last update.

        ``all_rentals`` are those known by now, the new ones included. Returns the months
        written again, with ``added_payments``. Rows that arrive a second time change nothing,
        so a failed update can be repeated.
        """
        def complete(paid: DataFrame, rented: DataFrame) -> DataFrame:
            return build_sales_fact(paid, rented, inventory, extra=tuple(DATED_KEYS[-3:])).dropna(subset=DATED_KEYS)

        run = fresh_location(self.spark, "dated-sales")
        waiting = self._read("waiting")
        payments = payments.select("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date")
        ready = complete(payments, all_rentals)
        if waiting is not None:
            # Without waiting payments there is nothing to compare: copies are already dropped.
            ready = ready.unionByName(complete(waiting, rentals)).dropDuplicates(["payment_id"])
        ready.withColumn(
            "month", F.trunc(F.col("payment_date").cast("date"), "MM")).write.parquet(f"{run}/ready")
        ready = self.spark.read.parquet(f"{run}/ready")

        counted = self._read("counted")
        if counted is not None:     # only the months that can change are read
            months = [r.month for r in ready.select("month").distinct().collect()]
            counted = counted.where(F.col("month").isin(months))
            ready = ready.join(counted.select("payment_id"), "payment_id", "left_anti")
        ready.groupBy("month").agg(F.count("*").alias("added_payments")).write.parquet(f"{run}/added")
        added = self.spark.read.parquet(f"{run}/added")
        if counted is not None:
            months = [r.month for r in added.collect()]
            ready = ready.unionByName(counted.where(F.col("month").isin(months)).select(*ready.columns))
            ready.write.parquet(f"{run}/months")
            ready = self.spark.read.parquet(f"{run}/months")
        # The list of counted payments comes last: until then a repeated update adds them again.
        self._write(ready.groupBy("month", *DATED_KEYS).agg(F.sum("amount").alias("amount"),
                                                             F.count("*").alias("payment_count")), "sales")
        (payments.where(F.col("rental_id").isNotNull())
         .join(self.spark.read.parquet(f"{run}/ready"), "payment_id", "left_anti")
         .write.mode("append").parquet(f"{self.root}/waiting"))
        self._write(ready, "counted")
        return added

    def table(self) -> DataFrame:
        return self._read("sales")


def update_dated_sales(spark: SparkSession, source: str, target: str | None = None,
                       cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Store the sales known before ``cutoff``, take in the later rows, and report each month."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    late = F.coalesce(F.col("last_update") >= cut, F.lit(False))
    s, sales = RentalSource(spark, source), DatedSales(spark, target or fresh_location(spark, "dated"))
    known = s.rental.where(~late)
    sales.update(s.payment.where(~late), known, known, s.inventory)
    added = sales.update(s.payment.where(late), s.rental.where(late), s.rental, s.inventory)
    return (sales.table().groupBy("month").agg(
                F.count("*").alias("row_count"), F.sum("amount").cast("decimal(18,2)").alias("amount"),
                F.sum("payment_count").alias("payment_count"))
            .join(added, "month", "left").fillna(0, "added_payments")
            .select("month", "row_count", "amount", "payment_count", "added_payments"))


UPDATE_DATED_SALES_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date,
                  COALESCE(last_update >= TIMESTAMP '2026-01-01', FALSE) AS late FROM payment),
s AS (SELECT date_trunc('month', p.payment_date)::DATE AS month, p.*, r.rental_date, r.return_date,
             i.film_id, i.store_id, p.late OR COALESCE(r.last_update >= TIMESTAMP '2026-01-01', FALSE) AS added
      FROM p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
      WHERE r.return_date IS NOT NULL)
SELECT month, COUNT(DISTINCT (customer_id, staff_id, film_id, store_id, payment_date, rental_date, return_date))
       AS row_count, SUM(amount) AS amount, COUNT(*) AS payment_count, COUNT(*) FILTER (WHERE added) AS added_payments
FROM s GROUP BY month
"""

"""Work lists for the stores: rentals to call about, and films with too few copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.ranking import running_max_before, running_total
from reelhouse.sources import RentalSource


def _moment(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def build_overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                          renter: DataFrame, address: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rentals still out at ``as_of`` beyond the film's allowed days, with whom to call.

    A rental whose copy or film is unknown has no allowed days and is left out; an unknown
    renter or address leaves the name or phone NULL.
    """
    now = _moment(as_of)
    out = (rental.where((F.col("rental_date") <= now)
                        & (F.col("return_date").isNull() | (F.col("return_date") > now)))
           .select("rental_id", "inventory_id", "customer_id",
                   F.datediff(now, "rental_date").alias("days")))
    copies = (inventory.select("inventory_id", "film_id", "store_id")
              .join(film.select("film_id", "title", "rental_duration"), "film_id"))
    people = (renter.select("customer_id", "address_id",
                            F.concat("first_name", F.lit(" "), "last_name").alias("customer"))
              .join(address.select("address_id", "phone"), "address_id", "left"))
    return (out.join(copies, "inventory_id").where(F.col("days") > F.col("rental_duration"))
            .join(people, "customer_id", "left")
            .select("rental_id", "store_id", "inventory_id", "title", "customer_id", "customer", "phone",
                    (F.col("days") - F.col("rental_duration")).cast("long").alias("days_overdue")))


def _microseconds(moment: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    return (F.datediff(moment, F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
            + (F.hour(moment) * 3600 + F.minute(moment) * 60).cast("long") * 1_000_000
            + (F.extract(F.lit("SECOND"), F.col(moment)) * 1_000_000).cast("long"))


def build_stock_shortages(inventory: DataFrame, rental: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per film and store: copies, the most on loan at once, since when, and the seconds
    during which all were out, up to ``as_of``.

    Each loan counts only for the time that no earlier loan of the same copy covers, so a
    copy is never on loan twice. The number on loan is then a running total of loans begun
    less loans ended.
    """
    now = _moment(as_of)
    shop = ["film_id", "store_id"]
    loans = (rental.select("rental_id", "inventory_id", F.col("rental_date").alias("begins"),
                           F.least(F.coalesce("return_date", now), now).alias("ends"))
             .where(F.col("begins") < F.col("ends")))
    loans = running_max_before(loans, ["inventory_id"], ["begins", "rental_id"], F.col("ends"), "covered")
    loans = (loans.withColumn("begins", F.greatest("begins", "covered"))
             .where(F.col("begins") < F.col("ends"))
             .join(inventory.select("inventory_id", *shop), "inventory_id"))
    turns = (loans.select(*shop, F.explode(F.array(
                F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("turn"))
             .groupBy(*shop, F.col("turn.at").alias("at")).agg(F.sum("turn.change").alias("change")))
    copies = inventory.groupBy(*shop).agg(F.count("*").alias("copies"))
    levels = (running_total(turns, shop, ["at"], F.col("change"), "on_loan").join(copies, shop)
              .withColumn("micros", _microseconds("at")))
    # Time with every copy out: the moments at which that ends less those at which it begins.
    is_out = (F.col("on_loan") == F.col("copies")).cast("long")
    was_out = (F.col("on_loan") - F.col("change") == F.col("copies")).cast("long")
    peaks = levels.groupBy(*shop).agg(
        F.max("on_loan").alias("peak"),
        F.max_by("at", F.struct("on_loan", -F.col("micros"))).alias("peak_from"),
        F.sum((was_out - is_out) * F.col("micros")).alias("out"))
    return copies.join(peaks, shop, "left").select(
        *shop, "copies", F.coalesce("peak", F.lit(0)).cast("long").alias("peak_on_loan"), "peak_from",
        F.coalesce(F.floor(F.col("out") / 1_000_000), F.lit(0)).cast("long").alias("sold_out_seconds"))


# ---------------------------------------------------------------- runners

def overdue_rentals(spark: SparkSession, source: str,
                    as_of: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    s = RentalSource(spark, source)
    return build_overdue_rentals(s.rental, s.inventory, s.film, s.renter, s.address, as_of)


def stock_shortages(spark: SparkSession, source: str,
                    as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    s = RentalSource(spark, source)
    return build_stock_shortages(s.inventory, s.rental, as_of)


# ---------------------------------------------------------------- reference SQL (DuckDB)

OVERDUE_RENTALS_SQL = """
SELECT r.rental_id, i.store_id, r.inventory_id, f.title, r.customer_id,
       c.first_name || ' ' || c.last_name AS customer, a.phone,
       date_diff('day', CAST(r.rental_date AS DATE), DATE '2025-07-01') - f.rental_duration
         AS days_overdue
FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
LEFT JOIN renter c ON c.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = c.address_id
WHERE r.rental_date <= TIMESTAMP '2025-07-01'
  AND (r.return_date IS NULL OR r.return_date > TIMESTAMP '2025-07-01')
  AND date_diff('day', CAST(r.rental_date AS DATE), DATE '2025-07-01') > f.rental_duration
"""

STOCK_SHORTAGES_SQL = """
WITH loans AS (
  SELECT film_id, store_id, inventory_id, rental_date AS b,
         LEAST(COALESCE(return_date, TIMESTAMP '2026-01-01'), TIMESTAMP '2026-01-01') AS e
  FROM rental JOIN inventory USING (inventory_id)),
l AS (SELECT * FROM loans WHERE b < e),
t AS (SELECT film_id, store_id, b AS t FROM l UNION SELECT film_id, store_id, e FROM l),
n AS (SELECT t.film_id, t.store_id, t.t, COUNT(DISTINCT l.inventory_id) AS k
      FROM t LEFT JOIN l ON l.film_id = t.film_id AND l.store_id = t.store_id AND l.b <= t.t AND l.e > t.t
      GROUP BY ALL),
s AS (SELECT *, LEAD(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS u FROM n),
c AS (SELECT film_id, store_id, COUNT(*) AS copies FROM inventory GROUP BY ALL)
SELECT c.film_id, c.store_id, c.copies, COALESCE(MAX(k), 0) AS peak_on_loan,
       arg_min(t, (-k, t)) AS peak_from,
       CAST(COALESCE(SUM(CASE WHEN k = copies THEN epoch_us(u) - epoch_us(t) END), 0) // 1000000 AS BIGINT)
         AS sold_out_seconds
FROM c LEFT JOIN s ON s.film_id = c.film_id AND s.store_id = c.store_id
GROUP BY ALL
"""

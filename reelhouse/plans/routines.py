"""Loyalty, balance and stock routines, answered for every key at once.

Each question that an operational database would answer for one customer or one copy
per call is a set-based job here: one pass computes it for all keys, and callers filter
the result. Aggregations run partially map-side first, so a very busy key (the shop
counter account, say) is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import calendar_days_between, previous_month_window
from reelhouse.operators import dealt_by, distinct_payments, partitions_for
from reelhouse.operators.ranking import running_total
from reelhouse.sources import RentalSource

BALANCE = "decimal(18,2)"
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)
DEFAULT_REWARDS_DATE = dt.date(2025, 7, 15)


def _ts(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------- rewards

def qualifying_customers(payment: DataFrame, min_monthly_purchases: int,
                         min_dollar_amount_purchased: float | str,
                         as_of: dt.date) -> DataFrame:
    """customer_ids whose distinct payments in the calendar month before ``as_of``
    number more than ``min_monthly_purchases`` and total more than the amount."""
    if min_monthly_purchases <= 0 or float(min_dollar_amount_purchased) <= 0:
        raise ValueError("rewards thresholds must be greater than zero")
    start, end = previous_month_window(as_of)
    in_window = (payment.where((F.col("payment_date") >= _ts(start))
                               & (F.col("payment_date") < _ts(end))))
    per_customer = (distinct_payments(in_window, ["customer_id", "amount"])
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("purchases"), F.sum("amount").alias("total")))
    return (per_customer
            .where((F.col("purchases") > F.lit(min_monthly_purchases))
                   & (F.col("total") > F.lit(str(min_dollar_amount_purchased)).cast("decimal(18,2)")))
            .select("customer_id"))


def build_rewards_report(payment: DataFrame, renter: DataFrame, min_monthly_purchases: int = 3,
                         min_dollar_amount_purchased: float | str = "20.00",
                         as_of: dt.date = DEFAULT_REWARDS_DATE) -> DataFrame:
    """Full renter rows of the qualifying customers."""
    ids = qualifying_customers(payment, min_monthly_purchases, min_dollar_amount_purchased, as_of)
    return renter.join(ids, "customer_id", "left_semi")


def build_rewards_count(payment: DataFrame, min_monthly_purchases: int = 3,
                        min_dollar_amount_purchased: float | str = "20.00",
                        as_of: dt.date = DEFAULT_REWARDS_DATE) -> DataFrame:
    """Number of qualifying customer_ids, renter row or not; 0 when none."""
    ids = qualifying_customers(payment, min_monthly_purchases, min_dollar_amount_purchased, as_of)
    return ids.agg(F.count("*").alias("count_rewardees"))


# ---------------------------------------------------------------- fees and balances

def charged_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals whose copy and film exist, with the rental rate and the late fee.

    The late fee is one unit per calendar day kept beyond the film's allowed duration;
    open rentals and returns dated before the rental accrue none.
    """
    days = calendar_days_between(F.col("rental_date"), F.col("return_date"))
    return (rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration", "rental_rate"), "film_id")
            .select("rental_id", "customer_id", "rental_date", "rental_rate",
                    F.when(days > F.col("rental_duration"), days - F.col("rental_duration"))
                    .otherwise(F.lit(0)).cast("long").alias("late_fee")))


def build_late_fees(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                    as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Late fees per renter over rentals begun by ``as_of`` (inclusive); 0 when none."""
    fees = (charged_rentals(rental.where(F.col("rental_date") <= _ts(as_of)), inventory, film)
            .groupBy("customer_id").agg(F.sum("late_fee").alias("late_fees")))
    return (renter.select("customer_id").join(fees, "customer_id", "left")
            .select("customer_id", F.coalesce("late_fees", F.lit(0)).cast("long").alias("late_fees")))


def build_customer_balance(renter: DataFrame, rental: DataFrame, inventory: DataFrame,
                           film: DataFrame, payment: DataFrame,
                           as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rental fees plus late fees minus payments, per renter, at ``as_of`` (inclusive)."""
    cutoff = _ts(as_of)
    charges = (charged_rentals(rental.where(F.col("rental_date") <= cutoff), inventory, film)
               .groupBy("customer_id")
               .agg(F.sum("rental_rate").alias("rental_fees"), F.sum("late_fee").alias("late_fees")))
    paid = (distinct_payments(payment.where(F.col("payment_date") <= cutoff),
                              ["customer_id", "amount"])
            .groupBy("customer_id").agg(F.sum("amount").alias("payments")))
    out = (renter.select("customer_id")
           .join(charges, "customer_id", "left")
           .join(paid, "customer_id", "left")
           .select("customer_id",
                   F.coalesce("rental_fees", F.lit(0)).cast(BALANCE).alias("rental_fees"),
                   F.coalesce("late_fees", F.lit(0)).cast("long").alias("late_fees"),
                   F.coalesce("payments", F.lit(0)).cast(BALANCE).alias("payments")))
    return out.withColumn("balance", (F.col("rental_fees") + F.col("late_fees")
                                      - F.col("payments")).cast(BALANCE))


def _payments_by_instant(payment: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct payments, partitioned by customer and time, which copies of a payment share."""
    keys = ["customer_id", "payment_date"]
    return (dealt_by(payment.select("payment_id", *keys, *columns), partitions_for(payment), *keys)
            .dropDuplicates([*keys, "payment_id"]))


def balance_steps(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                  payment: DataFrame) -> DataFrame:
    """customer_id, ``at`` and ``delta``: how much a balance changes at each instant, by the
    charges of rentals begun (rate and late fee) less the payments made then."""
    charges = (charged_rentals(rental, inventory, film)
               .select("customer_id", F.col("rental_date").alias("at"),
                       (F.col("rental_rate") + F.col("late_fee")).cast(BALANCE).alias("delta")))
    debits = _payments_by_instant(payment, ["amount"]).select(
        "customer_id", F.col("payment_date").alias("at"), (-F.col("amount")).cast(BALANCE).alias("delta"))
    steps = dealt_by(charges.unionByName(debits), partitions_for(rental, payment), "customer_id", "at")
    return steps.groupBy("customer_id", "at").agg(F.sum("delta").alias("delta"))


def build_balance_at_each_payment(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                                  payment: DataFrame) -> DataFrame:
    """For every payment, the payer's balance at that payment's own timestamp.

    A running total of the balance steps per customer in time order gives the balance after
    every instant; each payment reads the running total of its own instant. The running
    total is range-bucketed, so a customer with a third of all activity is still spread
    over many tasks.
    """
    steps = balance_steps(rental, inventory, film, payment)
    balances = running_total(steps, ["customer_id"], ["at"], F.col("delta"), "balance",
                             num_buckets=partitions_for(rental, payment))
    return (_payments_by_instant(payment, [])
            .join(balances.select("customer_id", F.col("at").alias("payment_date"),
                                  F.col("balance").cast(BALANCE).alias("balance")),
                  ["customer_id", "payment_date"])
            .select("payment_id", "customer_id", "payment_date", "balance"))


# ---------------------------------------------------------------- stock

def open_rentals(rental: DataFrame) -> DataFrame:
    """Per copy with at least one rental lacking a return date: the count and the holder
    (latest rental_date, then larger rental_id)."""
    return (rental.where(F.col("return_date").isNull())
            .groupBy("inventory_id")
            .agg(F.count("*").alias("open_rentals"),
                 F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))


def build_inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with in_stock: false while some rental of it has no return date."""
    out_ids = open_rentals(rental).select("inventory_id", F.lit(True).alias("_out"))
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(out_ids, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.col("_out").isNull().alias("in_stock")))


def build_inventory_held_by_customer(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with its current holder (NULL if none) and its number of open rentals."""
    return (inventory.select("inventory_id")
            .join(open_rentals(rental), "inventory_id", "left")
            .select("inventory_id", "customer_id",
                    F.coalesce("open_rentals", F.lit(0)).cast("long").alias("open_rentals")))


def _filtered_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None,
                    store_id: int | None) -> DataFrame:
    if film_id is not None:
        inventory = inventory.where(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        inventory = inventory.where(F.col("store_id") == F.lit(store_id))
    return build_inventory_in_stock(inventory, rental)


def build_film_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
                        store_id: int | None = None) -> DataFrame:
    """Copies in stock, optionally of one film and one store."""
    return (_filtered_stock(inventory, rental, film_id, store_id).where("in_stock")
            .select("inventory_id", "film_id", "store_id"))


def build_film_not_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
                            store_id: int | None = None) -> DataFrame:
    """Copies out on loan, optionally of one film and one store."""
    return (_filtered_stock(inventory, rental, film_id, store_id).where(~F.col("in_stock"))
            .select("inventory_id", "film_id", "store_id"))


def build_film_stock_counts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: copies in stock and copies on loan."""
    return (build_inventory_in_stock(inventory, rental)
            .groupBy("film_id", "store_id")
            .agg(F.count_if("in_stock").alias("in_stock_count"),
                 F.count_if(~F.col("in_stock")).alias("not_in_stock_count")))


# ---------------------------------------------------------------- runners

def rewards_report(spark: SparkSession, source: str, min_monthly_purchases: int = 3,
                   min_dollar_amount_purchased: float | str = "20.00",
                   as_of: dt.date = DEFAULT_REWARDS_DATE) -> DataFrame:
    s = RentalSource(spark, source)
    return build_rewards_report(s.payment, s.renter, min_monthly_purchases,
                                min_dollar_amount_purchased, as_of)


def rewards_count(spark: SparkSession, source: str, min_monthly_purchases: int = 3,
                  min_dollar_amount_purchased: float | str = "20.00",
                  as_of: dt.date = DEFAULT_REWARDS_DATE) -> DataFrame:
    s = RentalSource(spark, source)
    return build_rewards_count(s.payment, min_monthly_purchases, min_dollar_amount_purchased, as_of)


def late_fees(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    s = RentalSource(spark, source)
    return build_late_fees(s.renter, s.rental, s.inventory, s.film, as_of)


def customer_balance(spark: SparkSession, source: str,
                     as_of: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    s = RentalSource(spark, source)
    return build_customer_balance(s.renter, s.rental, s.inventory, s.film, s.payment, as_of)


def balance_at_each_payment(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_balance_at_each_payment(s.rental, s.inventory, s.film, s.payment)


def inventory_in_stock(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_inventory_in_stock(s.inventory, s.rental)


def inventory_held_by_customer(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_inventory_held_by_customer(s.inventory, s.rental)


def film_in_stock(spark: SparkSession, source: str, film_id: int | None = None,
                  store_id: int | None = None) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_in_stock(s.inventory, s.rental, film_id, store_id)


def film_not_in_stock(spark: SparkSession, source: str, film_id: int | None = None,
                      store_id: int | None = None) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_not_in_stock(s.inventory, s.rental, film_id, store_id)


def film_stock_counts(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_stock_counts(s.inventory, s.rental)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REWARDS_REPORT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, amount FROM payment
           WHERE payment_date >= TIMESTAMP '2025-06-01 00:00:00'
             AND payment_date < TIMESTAMP '2025-07-01 00:00:00'),
q AS (SELECT customer_id FROM p GROUP BY customer_id
      HAVING COUNT(*) > 3 AND SUM(amount) > 20.00)
SELECT r.* FROM renter r WHERE r.customer_id IN (SELECT customer_id FROM q)
"""

REWARDS_COUNT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, amount FROM payment
           WHERE payment_date >= TIMESTAMP '2025-06-01 00:00:00'
             AND payment_date < TIMESTAMP '2025-07-01 00:00:00')
SELECT COUNT(*) AS count_rewardees FROM (
  SELECT customer_id FROM p GROUP BY customer_id HAVING COUNT(*) > 3 AND SUM(amount) > 20.00)
"""

_CHARGED_SQL = """
SELECT r.rental_id, r.customer_id, r.rental_date, f.rental_rate,
       CASE WHEN date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE))
                 > f.rental_duration
            THEN date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE))
                 - f.rental_duration
            ELSE 0 END AS late_fee
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
"""

LATE_FEES_SQL = f"""
WITH c AS ({_CHARGED_SQL})
SELECT r.customer_id, CAST(COALESCE(SUM(c.late_fee), 0) AS BIGINT) AS late_fees
FROM renter r LEFT JOIN c ON c.customer_id = r.customer_id
  AND c.rental_date <= TIMESTAMP '2025-07-01 00:00:00'
GROUP BY r.customer_id
"""

CUSTOMER_BALANCE_SQL = f"""
WITH c AS (SELECT customer_id, SUM(rental_rate) AS rental_fees, SUM(late_fee) AS late_fees
           FROM ({_CHARGED_SQL}) x WHERE rental_date <= TIMESTAMP '2025-07-01 00:00:00'
           GROUP BY customer_id),
p AS (SELECT customer_id, SUM(amount) AS payments
      FROM (SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM payment)
      WHERE payment_date <= TIMESTAMP '2025-07-01 00:00:00' GROUP BY customer_id)
SELECT r.customer_id,
       CAST(COALESCE(c.rental_fees, 0) AS DECIMAL(18,2)) AS rental_fees,
       CAST(COALESCE(c.late_fees, 0) AS BIGINT) AS late_fees,
       CAST(COALESCE(p.payments, 0) AS DECIMAL(18,2)) AS payments,
       CAST(COALESCE(c.rental_fees, 0) + COALESCE(c.late_fees, 0) - COALESCE(p.payments, 0)
            AS DECIMAL(18,2)) AS balance
FROM renter r LEFT JOIN c ON c.customer_id = r.customer_id
LEFT JOIN p ON p.customer_id = r.customer_id
"""

BALANCE_AT_EACH_PAYMENT_SQL = f"""
WITH p AS (SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM payment),
c AS ({_CHARGED_SQL})
SELECT p.payment_id, p.customer_id, p.payment_date,
       CAST(COALESCE((SELECT SUM(c.rental_rate + c.late_fee) FROM c
                      WHERE c.customer_id = p.customer_id
                        AND c.rental_date <= p.payment_date), 0)
            - (SELECT SUM(q.amount) FROM p q
               WHERE q.customer_id = p.customer_id AND q.payment_date <= p.payment_date)
            AS DECIMAL(18,2)) AS balance
FROM p
"""

INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id,
       NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id
                   AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""

INVENTORY_HELD_BY_CUSTOMER_SQL = """
WITH o AS (SELECT inventory_id, COUNT(*) AS n,
                  arg_max(customer_id, (rental_date, rental_id)) AS customer_id
           FROM rental WHERE return_date IS NULL GROUP BY inventory_id)
SELECT i.inventory_id, o.customer_id, COALESCE(o.n, 0) AS open_rentals
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id
"""

FILM_IN_STOCK_SQL = f"""
SELECT inventory_id, film_id, store_id FROM ({INVENTORY_IN_STOCK_SQL}) s WHERE in_stock
"""

FILM_NOT_IN_STOCK_SQL = f"""
SELECT inventory_id, film_id, store_id FROM ({INVENTORY_IN_STOCK_SQL}) s WHERE NOT in_stock
"""

FILM_STOCK_COUNTS_SQL = f"""
SELECT film_id, store_id, COUNT(*) FILTER (WHERE in_stock) AS in_stock_count,
       COUNT(*) FILTER (WHERE NOT in_stock) AS not_in_stock_count
FROM ({INVENTORY_IN_STOCK_SQL}) s GROUP BY film_id, store_id
"""

"""Star-schema builders: the shared address geography, four dimensions and the sales facts.

Every builder takes DataFrames and returns a DataFrame; the ``(spark, source)``
functions read the source tables below ``source`` and call them. Joins follow foreign
keys to unique parent keys, so a left join never multiplies rows and Catalyst can pick
broadcast or sort-merge joins from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import place_label
from reelhouse.operators import (distinct_payments, payments_keyed_by_rental, rental_key,
                                 stack_by_name)
from reelhouse.operators.relational import dealt_by, partitions_for
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource


# ---------------------------------------------------------------- address and dimensions

def build_address_silver(address: DataFrame, city: DataFrame) -> DataFrame:
    """Each address with its district (empty string as NULL), city and country names."""
    return (address.select("address_id",
                           F.when(F.col("district") == "", None)
                           .otherwise(F.col("district")).alias("district"),
                           "city_id")
            .join(city.select("city_id", "city", "country"), "city_id", "left")
            .select("address_id", "district", "city", "country"))


def build_customer_dim(renter: DataFrame, address_silver: DataFrame) -> DataFrame:
    """Every renter, active or not, with the geography of their address."""
    return (renter.select("customer_id", "store_id", "first_name", "last_name", "email",
                          "active", "create_date", "address_id")
            .join(address_silver, "address_id", "left")
            .select("customer_id", "store_id", "first_name", "last_name", "email", "active",
                    "create_date", "district", "city", "country"))


def build_staff_dim(staff: DataFrame, address_silver: DataFrame) -> DataFrame:
    """Every employee with address geography; the password never leaves the source."""
    return (staff.select("staff_id", "first_name", "last_name", "address_id", "email",
                         "store_id", "active", "username")
            .join(address_silver, "address_id", "left")
            .select("staff_id", "first_name", "last_name", "address_id", "email", "store_id",
                    "active", "username", "district", "city", "country"))


def build_store_dim(store: DataFrame, address_silver: DataFrame) -> DataFrame:
    """Each store labelled ``city,country``; NULL label when the geography is missing."""
    return (store.select("store_id", "manager_staff_id", "address_id")
            .join(address_silver, "address_id", "left")
            .select("store_id", "manager_staff_id",
                    place_label("city", "country").alias("store")))


def build_film_dim(film: DataFrame) -> DataFrame:
    """Film id, title, release year and rating exactly as stored."""
    return film.select("film_id", "title", "release_year", "rating")


# ---------------------------------------------------------------- sales facts

def rented_copies(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """rental_id with the film and store of the rented copy (NULL for unknown copies)."""
    return (rental.select("rental_id", "inventory_id", "rental_date", "return_date")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left"))


def build_sales_fact(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct payment with customer, clerk, rented film, store and amount.

    film_id and store_id come from the copy of the payment's rental and are NULL when the
    payment has no rental, the rental is unknown, or its copy is unknown. ``extra`` adds
    payment_date, rental_date or return_date for the dated facts.

    Payments are scanned and shuffled once; those without a rental are spread over
    many join keys, so however many there are they never pile up in one partition.
    """
    pay_cols = ["payment_id", "customer_id", "staff_id", "rental_id", "amount"]
    if "payment_date" in extra:
        pay_cols.append("payment_date")
    rent_extra = [c for c in extra if c in ("rental_date", "return_date")]
    copies = (rented_copies(rental, inventory)
              .select(rental_key(), "film_id", "store_id", *rent_extra))
    out_cols = ["payment_id", "customer_id", "staff_id", "film_id", "store_id", "amount", *extra]
    return payments_keyed_by_rental(payment, pay_cols).join(copies, "_rk", "left").select(*out_cols)


SUMMARY_KEYS = ["customer_id", "staff_id", "film_id", "store_id"]
DATED_KEYS = [*SUMMARY_KEYS, "payment_date", "rental_date", "return_date"]


def build_sales_summary(sales_fact: DataFrame, partitions: int = 1) -> DataFrame:
    """Amount and payment count per (customer, clerk, film, store); NULL keys drop out.

    Most payments are a group of their own, so the groups are dealt into as many ``partitions``
    as the payments fill.
    """
    return (dealt_by(sales_fact.dropna(subset=SUMMARY_KEYS), partitions, *SUMMARY_KEYS)
            .groupBy(*SUMMARY_KEYS)
            .agg(F.sum("amount").alias("amount"), F.count("*").alias("payment_count")))


def build_sales_withdate_fact(payment: DataFrame, rental: DataFrame,
                              inventory: DataFrame) -> DataFrame:
    """Sales grouped by the four ids and the payment, rental and return timestamps.

    Groups with any NULL key drop out, so unreturned rentals and payments without a
    matched rental and copy are absent.
    """
    dated = build_sales_fact(payment, rental, inventory,
                             extra=("payment_date", "rental_date", "return_date"))
    return (dated.dropna(subset=DATED_KEYS)
            .groupBy(*DATED_KEYS)
            .agg(F.sum("amount").alias("amount"), F.count("*").alias("payment_count")))


def build_complete_sales_summaries(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                                   target: str) -> DataFrame:
    """Store both summaries with every payment in them and return the dated one.

    A group whose film, store or date is unknown is kept under NULL. The totals of both
    stored tables must equal those of the payments, else ``ValueError``.
    """
    totals = [F.sum("amount").cast("decimal(15,2)").alias("amount")]
    counted = [*totals, F.sum("payment_count").alias("payment_count")]
    spark, dated_path, plain_path = payment.sparkSession, f"{target}/dated", f"{target}/plain"
    (build_sales_fact(payment, rental, inventory, extra=("payment_date", "rental_date", "return_date"))
     .groupBy(*DATED_KEYS).agg(*totals, F.count("*").alias("payment_count"))
     .write.mode("overwrite").parquet(dated_path))
    dated = spark.read.parquet(dated_path)
    dated.groupBy(*SUMMARY_KEYS).agg(*counted).write.mode("overwrite").parquet(plain_path)
    paid = distinct_payments(payment, ["amount"]).agg(*totals, F.nullif(F.count("*"), F.lit(0))).first()
    for path in (dated_path, plain_path):
        if tuple(spark.read.parquet(path).agg(*counted).first()) != tuple(paid):
            raise ValueError(f"the summary at {path} does not add up to the payments")
    return dated


def build_stacked_sales_fact(sales_fact: DataFrame, sales_summary: DataFrame) -> DataFrame:
    """Payment detail rows followed by keyed total rows, missing columns NULL."""
    detail = sales_fact.withColumn("amount", F.col("amount").cast("decimal(15,2)"))
    cols = ["payment_id", *SUMMARY_KEYS, "amount", "payment_count"]
    return stack_by_name(detail, sales_summary).select(*cols)


def build_monthly_revenue_by_store(payment: DataFrame, rental: DataFrame,
                                   inventory: DataFrame) -> DataFrame:
    """Revenue and payment count per store and calendar month of payment."""
    dated = build_sales_fact(payment, rental, inventory, extra=("payment_date",))
    return (dated.where(F.col("store_id").isNotNull())
            .groupBy("store_id", F.trunc(F.col("payment_date").cast("date"), "MM").alias("month"))
            .agg(F.sum("amount").alias("revenue"), F.count("*").alias("payments")))


# ---------------------------------------------------------------- runners

def address_silver(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_address_silver(s.address, s.city)


def customer_dim(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_customer_dim(s.renter, build_address_silver(s.address, s.city))


def staff_dim(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_staff_dim(s.staff, build_address_silver(s.address, s.city))


def store_dim(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_store_dim(s.store, build_address_silver(s.address, s.city))


def film_dim(spark: SparkSession, source: str) -> DataFrame:
    return build_film_dim(RentalSource(spark, source).film)


def sales_fact(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_sales_fact(s.payment, s.rental, s.inventory)


def sales_summary(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_sales_summary(build_sales_fact(s.payment, s.rental, s.inventory), partitions_for(s.payment))


def sales_withdate_fact(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_sales_withdate_fact(s.payment, s.rental, s.inventory)


def stacked_sales_fact(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    facts = build_sales_fact(s.payment, s.rental, s.inventory)
    return build_stacked_sales_fact(facts, build_sales_summary(facts, partitions_for(s.payment)))


def complete_sales_summaries(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    s = RentalSource(spark, source)
    return build_complete_sales_summaries(s.payment, s.rental, s.inventory,
                                          target or fresh_location(spark, "complete-summaries"))


def monthly_revenue_by_store(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_monthly_revenue_by_store(s.payment, s.rental, s.inventory)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ADDRESS_SILVER_SQL = """
SELECT a.address_id, NULLIF(a.district, '') AS district, c.city, c.country
FROM address a LEFT JOIN city c ON c.city_id = a.city_id
"""

CUSTOMER_DIM_SQL = """
SELECT r.customer_id, r.store_id, r.first_name, r.last_name, r.email, r.active, r.create_date,
       NULLIF(a.district, '') AS district, c.city, c.country
FROM renter r LEFT JOIN address a ON a.address_id = r.address_id
LEFT JOIN city c ON c.city_id = a.city_id
"""

STAFF_DIM_SQL = """
SELECT s.staff_id, s.first_name, s.last_name, s.address_id, s.email, s.store_id, s.active,
       s.username, NULLIF(a.district, '') AS district, c.city, c.country
FROM staff s LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN city c ON c.city_id = a.city_id
"""

STORE_DIM_SQL = """
SELECT s.store_id, s.manager_staff_id, c.city || ',' || c.country AS store
FROM store s LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN city c ON c.city_id = a.city_id
"""

FILM_DIM_SQL = "SELECT film_id, title, release_year, rating FROM film"

SALES_FACT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount FROM payment)
SELECT p.payment_id, p.customer_id, p.staff_id, i.film_id, i.store_id, p.amount
FROM p LEFT JOIN rental r ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
"""

SALES_SUMMARY_SQL = f"""
SELECT customer_id, staff_id, film_id, store_id, SUM(amount) AS amount,
       COUNT(*) AS payment_count
FROM ({SALES_FACT_SQL}) f
WHERE customer_id IS NOT NULL AND staff_id IS NOT NULL AND film_id IS NOT NULL
  AND store_id IS NOT NULL
GROUP BY customer_id, staff_id, film_id, store_id
"""

SALES_WITHDATE_FACT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date
           FROM payment)
SELECT p.customer_id, p.staff_id, i.film_id, i.store_id, p.payment_date, r.rental_date,
       r.return_date, SUM(p.amount) AS amount, COUNT(*) AS payment_count
FROM p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.return_date IS NOT NULL AND i.film_id IS NOT NULL AND i.store_id IS NOT NULL
GROUP BY ALL
"""

STACKED_SALES_FACT_SQL = f"""
SELECT payment_id, customer_id, staff_id, film_id, store_id,
       CAST(amount AS DECIMAL(15,2)) AS amount, CAST(NULL AS BIGINT) AS payment_count
FROM ({SALES_FACT_SQL}) f
UNION ALL
SELECT CAST(NULL AS BIGINT), customer_id, staff_id, film_id, store_id, amount, payment_count
FROM ({SALES_SUMMARY_SQL}) s
"""

MONTHLY_REVENUE_BY_STORE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment)
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       SUM(p.amount) AS revenue, COUNT(*) AS payments
FROM p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE i.store_id IS NOT NULL
GROUP BY ALL
"""

COMPLETE_SALES_SUMMARIES_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT p.customer_id, p.staff_id, i.film_id, i.store_id, p.payment_date, r.rental_date,
       r.return_date, CAST(SUM(p.amount) AS DECIMAL(15,2)) AS amount, COUNT(*) AS payment_count
FROM p LEFT JOIN rental r ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY ALL
"""

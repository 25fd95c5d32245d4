"""Revenue and catalogue reports over the source tables and the star schema.

Revenue reports add each payment once and follow many-to-one keys (payment to rental
to copy to store), so amounts are summed per store or per film *before* the small
geography or catalogue joins: the wide payment stream is reduced map-side and only a
few rows per store or film reach the later joins.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import capitalize_first, ordered_string_agg, place_label
from reelhouse.operators import payments_by_rental
from reelhouse.plans.warehouse import (build_address_silver, build_sales_fact,
                                       build_store_dim)
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource

log = logging.getLogger(__name__)

MONEY = "decimal(15,2)"


# ---------------------------------------------------------------- shared pieces

def revenue_per_copy_key(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                         key: str) -> DataFrame:
    """Revenue of paid rentals summed per ``key`` of the rented copy (store_id or film_id).

    Distinct payments are summed per rental inside the rental_id partitioning they were
    de-duplicated in, so one row per rental meets the rental join. Inner joins: a
    payment counts only when its rental and copy exist.
    """
    per_rental = (payments_by_rental(payment, ["amount"])
                  .groupBy("rental_id").agg(F.sum("amount").alias("amount")))
    return (per_rental
            .join(rental.select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", key), "inventory_id")
            .groupBy(key).agg(F.sum("amount").alias("revenue")))


def store_geography(store: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """store_id with city and country names through inner joins (stores without
    address or city drop out)."""
    return (store.select("store_id", "manager_staff_id", "address_id")
            .join(address.select("address_id", "city_id"), "address_id")
            .join(city.select("city_id", "city", "country"), "city_id"))


# ---------------------------------------------------------------- revenue

def build_revenue_by_city(payment, rental, inventory, store, address, city) -> DataFrame:
    """Revenue per (country, city) of the renting store, on the normalised tables."""
    per_store = revenue_per_copy_key(payment, rental, inventory, "store_id")
    return (per_store.join(store_geography(store, address, city), "store_id")
            .groupBy("country", "city")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue")))


def build_revenue_by_store(sales_fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Revenue per store label from the star schema: fact joined to the store dimension.

    Stores sharing a label merge; stores without a label form the NULL row.
    """
    per_store = (sales_fact.where(F.col("store_id").isNotNull())
                 .groupBy("store_id").agg(F.sum("amount").alias("revenue")))
    return (per_store.join(store_dim.select("store_id", "store"), "store_id")
            .groupBy("store").agg(F.sum("revenue").cast(MONEY).alias("revenue")))


def build_sales_by_store(payment, rental, inventory, store, address, city,
                         staff) -> DataFrame:
    """Total sales per store id with its label and manager, by country then city."""
    per_store = revenue_per_copy_key(payment, rental, inventory, "store_id")
    managers = staff.select(F.col("staff_id").alias("manager_staff_id"),
                            F.concat(F.col("first_name"), F.lit(" "),
                                     F.col("last_name")).alias("manager"))
    return (per_store.join(store_geography(store, address, city), "store_id")
            .join(managers, "manager_staff_id")
            .select(place_label("city", "country").alias("store"),
                    "manager", F.col("revenue").cast(MONEY).alias("total_sales"),
                    "country", "city")
            .orderBy("country", "city")
            .select("store", "manager", "total_sales"))


def build_sales_by_film_category(payment, rental, inventory, film,
                                 film_category) -> DataFrame:
    """Total sales per category name, largest first; multi-category films count in each."""
    per_film = revenue_per_copy_key(payment, rental, inventory, "film_id")
    return (per_film.join(film.select("film_id"), "film_id")
            .join(film_category.select("film_id", "category"), "film_id")
            .groupBy("category").agg(F.sum("revenue").cast(MONEY).alias("total_sales"))
            .orderBy(F.desc("total_sales"), "category"))


# ---------------------------------------------------------------- catalogue listings

def _film_list(film: DataFrame, film_category: DataFrame, film_actor: DataFrame,
               proper_case: bool) -> DataFrame:
    first, last = F.col("first_name"), F.col("last_name")
    if proper_case:
        first, last = capitalize_first(first), capitalize_first(last)
    cast = (film_actor.select("film_id", "actor_id",
                              F.concat(first, F.lit(" "), last).alias("full_name"))
            .groupBy("film_id")
            .agg(ordered_string_agg("full_name", "actor_id", ", ").alias("actors")))
    categories = film_category.select("film_id", "category").distinct()
    return (film.select(F.col("film_id"), "title", "description",
                        F.col("rental_rate").alias("price"), "length", "rating")
            .join(categories, "film_id")
            .join(cast, "film_id")
            .select(F.col("film_id").alias("FID"), "title", "description", "category",
                    "price", "length", "rating", "actors"))


def build_film_list(film, film_category, film_actor) -> DataFrame:
    """One row per (film, category name) with the cast's full names by actor_id."""
    return _film_list(film, film_category, film_actor, proper_case=False)


def build_film_list_proper_case(film, film_category, film_actor) -> DataFrame:
    """The film list with each name part capitalised as a whole string."""
    return _film_list(film, film_category, film_actor, proper_case=True)


def build_actor_info(film_actor: DataFrame, film: DataFrame,
                     film_category: DataFrame) -> DataFrame:
    """Per actor: ``'Cat1: T1, T2; Cat2: T3'`` over the actor's existing, categorised films."""
    played = film_actor.select("actor_id", "film_id").distinct()
    titled = (played.join(film.select("film_id", "title"), "film_id")
              .join(film_category.select("film_id", "category").distinct(), "film_id"))
    per_category = (titled.groupBy("actor_id", "category")
                    .agg(ordered_string_agg("title", "title", ", ").alias("titles"))
                    .select("actor_id", "category",
                            F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("part")))
    info = (per_category.groupBy("actor_id")
            .agg(ordered_string_agg("part", "category", "; ").alias("film_info")))
    actors = film_actor.groupBy("actor_id").agg(F.min("first_name").alias("first_name"),
                                                F.min("last_name").alias("last_name"))
    return actors.join(info, "actor_id", "left").select("actor_id", "first_name", "last_name",
                                                         "film_info")


def build_customer_list(renter, address, city) -> DataFrame:
    """Renter directory: id, name, address, zip code, phone, city, country, notes, home store."""
    return (renter.join(address.select("address_id", "address", "postal_code", "phone", "city_id"),
                        "address_id")
            .join(city.select("city_id", "city", "country"), "city_id")
            .select(F.col("customer_id").alias("ID"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip code"), "phone", "city", "country",
                    F.when(F.col("active"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
                    F.col("store_id").alias("SID")))


def build_staff_list(staff, address, city) -> DataFrame:
    """Staff directory: id, name, address, zip code, phone, city, country, store."""
    return (staff.join(address.select("address_id", "address", "postal_code", "phone", "city_id"),
                       "address_id")
            .join(city.select("city_id", "city", "country"), "city_id")
            .select(F.col("staff_id").alias("ID"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "address", F.col("postal_code").alias("zip code"), "phone", "city", "country",
                    F.col("store_id").alias("SID")))


# ---------------------------------------------------------------- runners

def revenue_by_city(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_revenue_by_city(s.payment, s.rental, s.inventory, s.store, s.address, s.city)


def revenue_by_store(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    facts = build_sales_fact(s.payment, s.rental, s.inventory)
    stores = build_store_dim(s.store, build_address_silver(s.address, s.city))
    return build_revenue_by_store(facts, stores)


def sales_by_store(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_sales_by_store(s.payment, s.rental, s.inventory, s.store, s.address, s.city,
                                s.staff)


def sales_by_film_category(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_sales_by_film_category(s.payment, s.rental, s.inventory, s.film,
                                        s.film_category)


def film_list(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_list(s.film, s.film_category, s.film_actor)


def film_list_proper_case(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_list_proper_case(s.film, s.film_category, s.film_actor)


def actor_info(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_actor_info(s.film_actor, s.film, s.film_category)


def customer_list(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_customer_list(s.renter, s.address, s.city)


def staff_list(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_staff_list(s.staff, s.address, s.city)


# ---------------------------------------------------------------- star against normalised

def store_star_schema(spark: SparkSession, source: str, warehouse: str) -> None:
    """Write sales_fact and store_dim under ``warehouse``, replacing earlier versions."""
    s = RentalSource(spark, source)
    build_sales_fact(s.payment, s.rental, s.inventory).write.mode("overwrite").parquet(
        f"{warehouse}/sales_fact")
    build_store_dim(s.store, build_address_silver(s.address, s.city)).write.mode(
        "overwrite").parquet(f"{warehouse}/store_dim")


def revenue_by_store_from_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """The star query on a stored star schema."""
    return build_revenue_by_store(spark.read.parquet(f"{warehouse}/sales_fact"),
                                  spark.read.parquet(f"{warehouse}/store_dim"))


def compare_star_and_normalised(normalised: DataFrame, star: DataFrame) -> DataFrame:
    """Side-by-side revenue per store label; a label on one side only gets NULLs."""
    relabelled = (normalised.select(place_label("city", "country").alias("store"), "revenue")
                  .groupBy("store").agg(F.sum("revenue").cast(MONEY).alias("normalised_revenue")))
    s = star.select(F.col("store").alias("star_store"), F.col("revenue").alias("star_revenue"))
    joined = relabelled.join(s, relabelled["store"].eqNullSafe(s["star_store"]), "full")
    return joined.select(F.coalesce("store", "star_store").alias("store"), "normalised_revenue",
                         "star_revenue",
                         (F.col("star_revenue") - F.col("normalised_revenue"))
                         .cast("decimal(16,2)").alias("difference"))


def timed_star_vs_normalised(spark: SparkSession, source: str,
                             warehouse: str) -> tuple[DataFrame, dict[str, float]]:
    """Build and store the star schema, then run and time each side on its own.

    Each side's result is materialised under ``warehouse`` while its clock runs; the
    returned frame compares the two stored results. Timings are returned, not rows.
    """
    timings: dict[str, float] = {}
    t0 = time.perf_counter()
    store_star_schema(spark, source, warehouse)
    timings["build_star"] = time.perf_counter() - t0

    t0 = time.perf_counter()
    revenue_by_city(spark, source).write.mode("overwrite").parquet(f"{warehouse}/_normalised")
    timings["normalised"] = time.perf_counter() - t0

    t0 = time.perf_counter()
    revenue_by_store_from_warehouse(spark, warehouse).write.mode("overwrite").parquet(
        f"{warehouse}/_star")
    timings["star"] = time.perf_counter() - t0
    log.info("star against normalised timings: %s", timings)
    return compare_star_and_normalised(spark.read.parquet(f"{warehouse}/_normalised"),
                                       spark.read.parquet(f"{warehouse}/_star")), timings


def star_vs_normalised_revenue(spark: SparkSession, source: str,
                               warehouse: str | None = None) -> DataFrame:
    """Revenue by store label from the normalised joins and from the stored star schema."""
    return timed_star_vs_normalised(spark, source,
                                    warehouse or fresh_location(spark, "star-vs-normalised"))[0]


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVENUE_BY_CITY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment)
SELECT c.country, c.city, SUM(p.amount) AS revenue
FROM p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN store s ON s.store_id = i.store_id
JOIN address a ON a.address_id = s.address_id
JOIN city c ON c.city_id = a.city_id
GROUP BY c.country, c.city
"""

REVENUE_BY_STORE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment),
fact AS (SELECT p.payment_id, i.store_id, p.amount FROM p
         LEFT JOIN rental r ON r.rental_id = p.rental_id
         LEFT JOIN inventory i ON i.inventory_id = r.inventory_id),
dim AS (SELECT s.store_id, c.city || ',' || c.country AS store FROM store s
        LEFT JOIN address a ON a.address_id = s.address_id
        LEFT JOIN city c ON c.city_id = a.city_id)
SELECT dim.store, SUM(fact.amount) AS revenue
FROM fact JOIN dim ON dim.store_id = fact.store_id
GROUP BY dim.store
"""

SALES_BY_STORE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment)
SELECT c.city || ',' || c.country AS store, m.first_name || ' ' || m.last_name AS manager,
       SUM(p.amount) AS total_sales
FROM p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN store s ON s.store_id = i.store_id
JOIN address a ON a.address_id = s.address_id
JOIN city c ON c.city_id = a.city_id
JOIN staff m ON m.staff_id = s.manager_staff_id
GROUP BY s.store_id, c.country, c.city, m.first_name, m.last_name
ORDER BY c.country, c.city
"""

SALES_BY_FILM_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment)
SELECT fc.category, SUM(p.amount) AS total_sales
FROM p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = f.film_id
GROUP BY fc.category
ORDER BY total_sales DESC, fc.category
"""

FILM_LIST_SQL = """
SELECT f.film_id AS FID, f.title, f.description, fc.category, f.rental_rate AS price,
       f.length, f.rating, a.actors
FROM film f
JOIN (SELECT DISTINCT film_id, category FROM film_category) fc ON fc.film_id = f.film_id
JOIN (SELECT film_id,
             string_agg(first_name || ' ' || last_name, ', ' ORDER BY actor_id) AS actors
      FROM film_actor GROUP BY film_id) a ON a.film_id = f.film_id
"""

FILM_LIST_PROPER_CASE_SQL = """
SELECT f.film_id AS FID, f.title, f.description, fc.category, f.rental_rate AS price,
       f.length, f.rating, a.actors
FROM film f
JOIN (SELECT DISTINCT film_id, category FROM film_category) fc ON fc.film_id = f.film_id
JOIN (SELECT film_id,
             string_agg(upper(substr(first_name, 1, 1)) || lower(substr(first_name, 2)) || ' '
                        || upper(substr(last_name, 1, 1)) || lower(substr(last_name, 2)),
                        ', ' ORDER BY actor_id) AS actors
      FROM film_actor GROUP BY film_id) a ON a.film_id = f.film_id
"""

ACTOR_INFO_SQL = """
WITH played AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
titled AS (SELECT p.actor_id, fc.category, f.title
           FROM played p JOIN film f ON f.film_id = p.film_id
           JOIN (SELECT DISTINCT film_id, category FROM film_category) fc
             ON fc.film_id = p.film_id),
parts AS (SELECT actor_id, category,
                 category || ': ' || string_agg(title, ', ' ORDER BY title) AS part
          FROM titled GROUP BY actor_id, category),
info AS (SELECT actor_id, string_agg(part, '; ' ORDER BY category) AS film_info
         FROM parts GROUP BY actor_id),
actors AS (SELECT actor_id, min(first_name) AS first_name, min(last_name) AS last_name
           FROM film_actor GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info
FROM actors a LEFT JOIN info i ON i.actor_id = a.actor_id
"""

CUSTOMER_LIST_SQL = """
SELECT r.customer_id AS ID, r.first_name || ' ' || r.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, c.city, c.country,
       CASE WHEN r.active THEN 'active' ELSE '' END AS notes, r.store_id AS SID
FROM renter r JOIN address a ON a.address_id = r.address_id
JOIN city c ON c.city_id = a.city_id
"""

STAFF_LIST_SQL = """
SELECT s.staff_id AS ID, s.first_name || ' ' || s.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, c.city, c.country, s.store_id AS SID
FROM staff s JOIN address a ON a.address_id = s.address_id
JOIN city c ON c.city_id = a.city_id
"""

STAR_VS_NORMALISED_REVENUE_SQL = f"""
WITH n AS (SELECT city || ',' || country AS store, SUM(revenue) AS normalised_revenue
           FROM ({REVENUE_BY_CITY_SQL}) x GROUP BY 1),
s AS ({REVENUE_BY_STORE_SQL})
SELECT COALESCE(n.store, s.store) AS store, n.normalised_revenue, s.revenue AS star_revenue,
       s.revenue - n.normalised_revenue AS difference
FROM n FULL OUTER JOIN s ON n.store IS NOT DISTINCT FROM s.store
"""

"""The warehouse refresh: bronze extracts, the shared silver geography, nine warehouse
tables, plus CSV silver files, indexed loads and incremental merges of the sales fact.

Every write replaces its target, so a rerun on unchanged input rebuilds identical
tables. The address geography is written once and read back by the three dimensions
that use it; the sales tables are built from the bronze extracts of the activity
tables, and the feature table from the source tables it needs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.ranking import with_row_index
from reelhouse.operators.relational import partitions_for
from reelhouse.plans import features, warehouse
from reelhouse.schema import SOURCE_SCHEMAS
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource
from reelhouse.sources.files import merge_by_key, read_csv, store_by_range, write_csv

# The source columns each warehouse job needs, per source table.
BRONZE_COLUMNS: dict[str, list[str]] = {
    "address": ["address_id", "district", "city_id"],
    "city": ["city_id", "city", "country_id", "country"],
    "store": ["store_id", "manager_staff_id", "address_id"],
    "staff": [f.name for f in SOURCE_SCHEMAS["staff"].fields if f.name != "password"],
    "renter": [f.name for f in SOURCE_SCHEMAS["renter"].fields],
    "film": ["film_id", "title", "release_year", "rating"],
    "inventory": ["inventory_id", "film_id", "store_id"],
    "rental": ["rental_id", "rental_date", "inventory_id", "return_date"],
    "payment": ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"],
}

WAREHOUSE_TABLES = ["address_silver", "customer_dim", "staff_dim", "store_dim", "film_dim",
                    "sales_fact", "sales_summary", "sales_withdate_fact", "ml_fact"]

CUSTOMER_DIM_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("store_id", T.LongType()),
    T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("active", T.BooleanType()),
    T.StructField("create_date", T.TimestampNTZType()), T.StructField("district", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
])


def _row_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables, as one lazy union of counts."""
    parts = [spark.read.parquet(f"{root}/{n}").agg(F.count("*").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- bronze

def snapshot_bronze(s: RentalSource, bronze: str) -> DataFrame:
    """Copy the needed columns of nine source tables to ``bronze/<table>``, rows as read."""
    for name, cols in BRONZE_COLUMNS.items():
        s.table(name).select(*cols).write.mode("overwrite").parquet(f"{bronze}/{name}")
    return _row_counts(s.spark, bronze, list(BRONZE_COLUMNS))


# ---------------------------------------------------------------- refresh

def refresh(source: RentalSource, target: str) -> DataFrame:
    """Rebuild bronze, silver and the nine warehouse tables under ``target``.

    Layout: ``target/bronze/<source table>`` and ``target/warehouse/<table>``; the
    address geography in the warehouse is the one silver dataset the dimensions share.
    Returns the rows written per warehouse table.
    """
    spark, bronze, dw = source.spark, f"{target}/bronze", f"{target}/warehouse"
    snapshot_bronze(source, bronze)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{bronze}/{name}")

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{dw}/{name}")
        return spark.read.parquet(f"{dw}/{name}")

    geo = save("address_silver", warehouse.build_address_silver(read("address"), read("city")))
    save("customer_dim", warehouse.build_customer_dim(read("renter"), geo))
    save("staff_dim", warehouse.build_staff_dim(read("staff"), geo))
    save("store_dim", warehouse.build_store_dim(read("store"), geo))
    save("film_dim", warehouse.build_film_dim(read("film")))
    facts = save("sales_fact", warehouse.build_sales_fact(read("payment"), read("rental"),
                                                         read("inventory")))
    save("sales_summary", warehouse.build_sales_summary(facts, partitions_for(facts)))
    save("sales_withdate_fact", warehouse.build_sales_withdate_fact(
        read("payment"), read("rental"), read("inventory")))
    save("ml_fact", features.ml_fact_of(source))
    return _row_counts(spark, dw, WAREHOUSE_TABLES)


# ---------------------------------------------------------------- loads

def build_film_dim_with_index(film: DataFrame) -> DataFrame:
    """The film dimension with its 0-based position by film_id as ``index``."""
    return with_row_index(warehouse.build_film_dim(film), ["film_id"])


def csv_round_trip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as a headed CSV dataset at ``path`` and read it back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


# ---------------------------------------------------------------- merges

PAYMENTS_PER_FOLDER = 5_000_000   # about 100 MB of the sales fact

def incremental_sales(spark: SparkSession, source: str, target: str,
                      cutoff: dt.datetime = dt.datetime(2025, 7, 1),
                      payments_per_folder: int = PAYMENTS_PER_FOLDER) -> DataFrame:
    """Store the sales fact of payments last updated before ``cutoff`` (or never), then
    merge the payments updated since into it by payment_id; return the stored table."""
    s = RentalSource(spark, source)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    older = s.payment.where(F.col("last_update").isNull() | (F.col("last_update") < cut))
    newer = s.payment.where(F.col("last_update") >= cut)
    path = f"{target}/sales_fact"
    store_by_range(warehouse.build_sales_fact(older, s.rental, s.inventory), path, "payment_id",
                   payments_per_folder)
    changes = warehouse.build_sales_fact(newer, s.rental, s.inventory)
    merged = merge_by_key(path, changes, "payment_id", payments_per_folder)
    return merged.select("payment_id", "customer_id", "staff_id", "film_id", "store_id", "amount")


# ---------------------------------------------------------------- runners

def extract_to_bronze(spark: SparkSession, source: str, bronze: str | None = None) -> DataFrame:
    return snapshot_bronze(RentalSource(spark, source), bronze or fresh_location(spark, "bronze"))


def refresh_warehouse(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return refresh(RentalSource(spark, source), target or fresh_location(spark, "refresh"))


def film_dim_with_index(spark: SparkSession, source: str) -> DataFrame:
    return build_film_dim_with_index(RentalSource(spark, source).film)


def customer_dim_csv_round_trip(spark: SparkSession, source: str,
                                target: str | None = None) -> DataFrame:
    path = f"{target or fresh_location(spark, 'silver-csv')}/customer_dim"
    return csv_round_trip(warehouse.customer_dim(spark, source), path, CUSTOMER_DIM_SCHEMA)


def incremental_sales_fact(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return incremental_sales(spark, source, target or fresh_location(spark, "incremental"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EXTRACT_TO_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in BRONZE_COLUMNS)

FILM_DIM_WITH_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY film_id) - 1 AS index, film_id, title, release_year, rating
FROM film
"""

INCREMENTAL_SALES_FACT_SQL = warehouse.SALES_FACT_SQL

CUSTOMER_DIM_CSV_ROUND_TRIP_SQL = warehouse.CUSTOMER_DIM_SQL

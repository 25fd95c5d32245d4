"""SQL entry points: reports as views and routines as SQL functions in the session catalog.

Registering lets analysts call the library from plain SQL: ``SELECT * FROM film_list``,
``SELECT get_customer_balance(customer_id, payment_date) FROM src_payment`` or
``SELECT * FROM film_in_stock(1, 2)``. The functions are SQL functions (bodies of SQL,
planned by Catalyst and decorrelated into joins), never Python UDFs, so a function
called on every row of a large table still runs as one set-based plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import reports, routines
from reelhouse.plans.warehouse import build_address_silver, build_sales_fact, build_store_dim
from reelhouse.schema import SOURCE_SCHEMAS
from reelhouse.session import ensure_checkpoint_dir
from reelhouse.sources import RentalSource

SOURCE_PREFIX = "src_"


def _sum_until(rows: str, end: str) -> str:
    """SQL for the sum of ``delta`` over the list ``steps`` of one row, up to ``end``.

    The row is found by equal keys alone, which makes a plain join: with ``<`` inside the
    subquery, every distinct cutoff would meet the rows of all customers.
    """
    return f"sum_of_steps((SELECT any_value(b.steps) FROM {rows}), {end})"


# Subqueries may not stand inside ``filter``, but they may be the argument of a function.
SUM_OF_STEPS = """
CREATE OR REPLACE TEMPORARY FUNCTION sum_of_steps(
  p_steps ARRAY<STRUCT<at: BIGINT, delta: DECIMAL(28,2)>>, p_end BIGINT)
RETURNS DECIMAL(28,2)
RETURN COALESCE(aggregate(filter(p_steps, s -> s.at <= p_end), CAST(0 AS DECIMAL(28,2)),
                          (total, s) -> CAST(total + s.delta AS DECIMAL(28,2))), 0)
"""

SCALAR_FUNCTIONS = {
    "get_customer_balance": """
CREATE OR REPLACE TEMPORARY FUNCTION get_customer_balance(p_customer_id BIGINT,
                                                          p_as_of TIMESTAMP_NTZ)
RETURNS DECIMAL(18,2)
RETURN CAST(
  {months} + {hours} + {instants}
  AS DECIMAL(18,2))
""".format(
        months=_sum_until("src_balance_months b WHERE b.customer_id = p_customer_id",
                          "year(p_as_of) * 12 + month(p_as_of) - 1"),
        hours=_sum_until("src_balance_hours b WHERE b.customer_id = p_customer_id "
                         "AND b.month = year(p_as_of) * 12 + month(p_as_of)",
                         "day(p_as_of) * 24 + hour(p_as_of) - 1"),
        instants=_sum_until("src_balance_instants b WHERE b.customer_id = p_customer_id "
                            "AND b.month = year(p_as_of) * 12 + month(p_as_of) "
                            "AND b.hour = day(p_as_of) * 24 + hour(p_as_of)",
                            "unix_micros(CAST(p_as_of AS TIMESTAMP))")),
    "inventory_held_by_customer": """
CREATE OR REPLACE TEMPORARY FUNCTION inventory_held_by_customer(p_inventory_id BIGINT)
RETURNS BIGINT
RETURN (SELECT MAX(o.customer_id) FROM src_open_rental o WHERE o.inventory_id = p_inventory_id)
""",
    "inventory_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION inventory_in_stock(p_inventory_id BIGINT)
RETURNS BOOLEAN
RETURN NOT EXISTS (SELECT 1 FROM src_open_rental o WHERE o.inventory_id = p_inventory_id)
""",
}

TABLE_FUNCTIONS = {
    "rewards_report": """
CREATE OR REPLACE TEMPORARY FUNCTION rewards_report(min_monthly_purchases INT,
                                                    min_dollar_amount_purchased DECIMAL(10,2),
                                                    as_of DATE)
RETURNS TABLE (customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING,
               email STRING, address_id BIGINT, active BOOLEAN, create_date TIMESTAMP_NTZ,
               last_update TIMESTAMP_NTZ)
RETURN SELECT r.* FROM src_renter r
JOIN src_monthly_purchases m ON m.customer_id = r.customer_id
WHERE min_monthly_purchases > 0 AND min_dollar_amount_purchased > 0
  AND m.month = trunc(add_months(as_of, -1), 'MM')
  AND m.purchases > min_monthly_purchases AND m.total > min_dollar_amount_purchased
""",
    "film_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION film_in_stock(p_film_id BIGINT, p_store_id BIGINT)
RETURNS TABLE (inventory_id BIGINT, film_id BIGINT, store_id BIGINT)
RETURN SELECT inventory_id, film_id, store_id FROM src_stock
WHERE in_stock AND (p_film_id IS NULL OR film_id = p_film_id)
  AND (p_store_id IS NULL OR store_id = p_store_id)
""",
    "film_not_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION film_not_in_stock(p_film_id BIGINT, p_store_id BIGINT)
RETURNS TABLE (inventory_id BIGINT, film_id BIGINT, store_id BIGINT)
RETURN SELECT inventory_id, film_id, store_id FROM src_stock
WHERE NOT in_stock AND (p_film_id IS NULL OR film_id = p_film_id)
  AND (p_store_id IS NULL OR store_id = p_store_id)
""",
}


def monthly_purchases(payment: DataFrame) -> DataFrame:
    """Distinct payments per customer and calendar month: count and total."""
    return (payment.dropDuplicates(["payment_id"])
            .groupBy("customer_id", F.trunc(F.col("payment_date").cast("date"), "MM").alias("month"))
            .agg(F.count("*").alias("purchases"), F.sum("amount").alias("total")))


def balance_views(s: RentalSource) -> dict[str, DataFrame]:
    """Balance changes of each customer as lists: by month, by hour of each month, and by
    instant of each hour.

    A balance adds the months before its own, the hours before its own in that month and
    the instants of that hour. However active a customer is, each call then reads short
    lists: the months of its history, at most 744 hours and the instants of one hour. The
    changes are computed once, so later rentals and payments count after the next
    registration.
    """
    ensure_checkpoint_dir(s.spark)
    at = F.col("at")
    steps = routines.balance_steps(s.rental, s.inventory, s.film, s.payment).withColumns({
        "month": F.year(at) * 12 + F.month(at), "hour": F.day(at) * 24 + F.hour(at)}).checkpoint()
    hours = steps.groupBy("customer_id", "month", "hour").agg(F.sum("delta").alias("delta"))
    months = hours.groupBy("customer_id", "month").agg(F.sum("delta").alias("delta"))

    def listed(rows: DataFrame, at: str, *keys: str) -> DataFrame:
        return rows.groupBy("customer_id", *keys).agg(
            F.collect_list(F.struct(F.col(at).cast("bigint").alias("at"),
                                    F.col("delta").cast("decimal(28,2)").alias("delta"))).alias("steps"))

    return {"src_balance_months": listed(months, "month"),
            "src_balance_hours": listed(hours, "hour", "month"),
            "src_balance_instants": listed(steps.withColumn("at", F.unix_micros(at.cast("timestamp"))),
                                           "at", "month", "hour")}


def report_views(s: RentalSource) -> dict[str, DataFrame]:
    """The reports exposed as views, built lazily from the source tables."""
    return {
        "customer_list": reports.build_customer_list(s.renter, s.address, s.city),
        "staff_list": reports.build_staff_list(s.staff, s.address, s.city),
        "film_list": reports.build_film_list(s.film, s.film_category, s.film_actor),
        "film_list_proper_case": reports.build_film_list_proper_case(s.film, s.film_category,
                                                                     s.film_actor),
        "sales_by_store": reports.build_sales_by_store(s.payment, s.rental, s.inventory, s.store,
                                                       s.address, s.city, s.staff),
        "sales_by_film_category": reports.build_sales_by_film_category(
            s.payment, s.rental, s.inventory, s.film, s.film_category),
        "actor_info": reports.build_actor_info(s.film_actor, s.film, s.film_category),
        "revenue_by_store": reports.build_revenue_by_store(
            build_sales_fact(s.payment, s.rental, s.inventory),
            build_store_dim(s.store, build_address_silver(s.address, s.city))),
    }


def _probes(view_names: list[str]) -> dict[tuple[str, str], str]:
    """A query per registered name that calls it over the whole source tables: views are
    read in full, scalar functions run on every key, table functions run unfiltered."""
    cutoff = routines.DEFAULT_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")
    rewards_day = routines.DEFAULT_REWARDS_DATE.isoformat()
    probes = {(name, "view"): f"SELECT * FROM {name}" for name in view_names}
    probes.update({
        ("get_customer_balance", "scalar"):
            f"SELECT get_customer_balance(customer_id, TIMESTAMP_NTZ '{cutoff}') FROM src_renter",
        ("inventory_held_by_customer", "scalar"):
            "SELECT inventory_held_by_customer(inventory_id) FROM src_inventory",
        ("inventory_in_stock", "scalar"):
            "SELECT inventory_in_stock(inventory_id) FROM src_inventory",
        ("rewards_report", "table"):
            f"SELECT * FROM rewards_report(3, 20.00, DATE '{rewards_day}')",
        ("film_in_stock", "table"): "SELECT * FROM film_in_stock(NULL, NULL)",
        ("film_not_in_stock", "table"): "SELECT * FROM film_not_in_stock(NULL, NULL)",
    })
    return probes


def _answered(spark: SparkSession, name: str, kind: str, probe: str) -> DataFrame:
    """One (name, kind) row, produced by evaluating ``probe`` in full.

    A digest of every result value is aggregated next to the row count, so column
    pruning cannot skip the function calls or report columns. The row is kept when the
    two agree (no rows and no digest, or rows and a digest), which they always do.
    """
    answer = spark.sql(probe)
    digest = F.xxhash64(*[F.col(c) for c in answer.columns])
    return (answer.agg(F.count(F.lit(1)).alias("_rows"), F.max(digest).alias("_digest"))
            .where((F.col("_rows") == 0) == F.col("_digest").isNull())
            .select(F.lit(name).alias("name"), F.lit(kind).alias("kind")))


def register_entry_points(spark: SparkSession, source: str) -> DataFrame:
    """Register source views (``src_*``), report views and SQL functions; list them.

    Returns one row per registered report view or function: name and kind
    ('view', 'scalar' or 'table'). Each row comes from calling that entry point over the
    whole source tables, so the list confirms that every name resolves and runs.
    """
    s = RentalSource(spark, source)
    for name in SOURCE_SCHEMAS:
        s.table(name).createOrReplaceTempView(SOURCE_PREFIX + name)
    for name, view in balance_views(s).items():
        view.createOrReplaceTempView(name)
    s.payment.dropDuplicates(["payment_id"]).createOrReplaceTempView("src_distinct_payment")
    routines.open_rentals(s.rental).createOrReplaceTempView("src_open_rental")
    monthly_purchases(s.payment).createOrReplaceTempView("src_monthly_purchases")
    routines.build_inventory_in_stock(s.inventory, s.rental).createOrReplaceTempView("src_stock")
    views = report_views(s)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for ddl in [SUM_OF_STEPS, *SCALAR_FUNCTIONS.values(), *TABLE_FUNCTIONS.values()]:
        spark.sql(ddl)
    answers = [_answered(spark, name, kind, probe)
               for (name, kind), probe in _probes(list(views)).items()]
    return reduce(DataFrame.unionByName, answers)


def register_sql_entry_points(spark: SparkSession, source: str) -> DataFrame:
    return register_entry_points(spark, source)

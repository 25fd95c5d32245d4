import datetime as dt

from reelhouse.plans import reports, routines
from reelhouse.plans.sql_entry import register_entry_points
from tests.conftest import rows_of_spark


def test_registers_every_entry_point(spark, sf001):
    rows = {(r.name, r.kind) for r in register_entry_points(spark, sf001).collect()}
    assert ("film_list", "view") in rows and ("get_customer_balance", "scalar") in rows
    assert ("rewards_report", "table") in rows
    assert len(rows) == 14
    views = {"customer_list", "staff_list", "film_list", "film_list_proper_case", "sales_by_store",
             "sales_by_film_category", "actor_info", "revenue_by_store"}
    assert {n for n, k in rows if k == "view"} == views
    assert {n for n, k in rows if k == "scalar"} == {"get_customer_balance",
                                                     "inventory_held_by_customer",
                                                     "inventory_in_stock"}


def test_views_and_functions_answer_like_the_jobs(spark, sf001):
    register_entry_points(spark, sf001)
    assert rows_of_spark(spark.sql("SELECT * FROM actor_info")) == rows_of_spark(
        reports.actor_info(spark, sf001))
    stock = spark.sql("SELECT inventory_id, film_id, store_id, inventory_in_stock(inventory_id) "
                      "AS in_stock FROM src_inventory")
    assert rows_of_spark(stock) == rows_of_spark(routines.inventory_in_stock(spark, sf001))
    held = spark.sql("SELECT inventory_id, inventory_held_by_customer(inventory_id) FROM src_inventory")
    want = routines.inventory_held_by_customer(spark, sf001).select("inventory_id", "customer_id")
    assert rows_of_spark(held) == rows_of_spark(want)
    bal = spark.sql("SELECT customer_id, get_customer_balance(customer_id, "
                    "TIMESTAMP_NTZ '2025-07-01 00:00:00') FROM src_renter")
    assert rows_of_spark(bal) == rows_of_spark(
        routines.customer_balance(spark, sf001).select("customer_id", "balance"))
    # A different cutoff on every row.
    per_row = spark.sql("SELECT payment_id, customer_id, payment_date, "
                        "get_customer_balance(customer_id, payment_date) AS balance "
                        "FROM src_distinct_payment")
    want = routines.balance_at_each_payment(spark, sf001)
    assert rows_of_spark(per_row) == rows_of_spark(want)
    rewards = spark.sql("SELECT * FROM rewards_report(3, 20.00, DATE '2025-07-15')")
    assert rows_of_spark(rewards) == rows_of_spark(routines.rewards_report(spark, sf001))
    assert spark.sql("SELECT * FROM rewards_report(0, 20.00, DATE '2025-07-15')").count() == 0
    inside = spark.sql("SELECT * FROM film_in_stock(NULL, NULL)")
    assert rows_of_spark(inside) == rows_of_spark(routines.film_in_stock(spark, sf001))
    one = spark.sql("SELECT * FROM film_not_in_stock(1, NULL)")
    assert rows_of_spark(one) == rows_of_spark(routines.film_not_in_stock(spark, sf001, film_id=1))
    unknown = spark.sql("SELECT get_customer_balance(-5, TIMESTAMP_NTZ '2025-01-01 00:00:00'), "
                        "inventory_held_by_customer(-5), inventory_in_stock(-5)").first()
    assert float(unknown[0]) == 0 and unknown[1] is None and unknown[2] is True

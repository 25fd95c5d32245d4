import datetime as dt

import pytest

from reelhouse.plans import routines as B
from tests.conftest import MANY_PAYMENTS, MANY_RENTALS, assert_same_rows, dealt_into, many_rows

CASES = [
    (B.rewards_report, B.REWARDS_REPORT_SQL),
    (B.rewards_count, B.REWARDS_COUNT_SQL),
    (B.late_fees, B.LATE_FEES_SQL),
    (B.customer_balance, B.CUSTOMER_BALANCE_SQL),
    (B.balance_at_each_payment, B.BALANCE_AT_EACH_PAYMENT_SQL),
    (B.inventory_in_stock, B.INVENTORY_IN_STOCK_SQL),
    (B.inventory_held_by_customer, B.INVENTORY_HELD_BY_CUSTOMER_SQL),
    (B.film_in_stock, B.FILM_IN_STOCK_SQL),
    (B.film_not_in_stock, B.FILM_NOT_IN_STOCK_SQL),
    (B.film_stock_counts, B.FILM_STOCK_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_zero_threshold_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        B.rewards_report(spark, sf001, min_monthly_purchases=0)


def test_in_and_out_of_stock_partition_the_inventory(spark, sf001):
    inside = B.film_in_stock(spark, sf001)
    outside = B.film_not_in_stock(spark, sf001)
    assert inside.join(outside, "inventory_id").count() == 0
    assert inside.count() + outside.count() == spark.read.parquet(f"{sf001}/inventory.parquet").count()


def test_late_fee_example(spark):
    # Rate 2.99, 3 days allowed, out 1 May 23:00, back 6 May 01:00, 2.99 paid on 1 May.
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime
    renter = spark.createDataFrame([(7, 1, "A", "B", None, 1, True, t(2025, 1, 1), None)], S["renter"])
    film = spark.createDataFrame([(1, "T", None, None, 1, None, 3, __import__("decimal").Decimal("2.99"),
                                   90, __import__("decimal").Decimal("9.99"), "G", None, t(2025, 1, 1))],
                                 S["film"])
    inventory = spark.createDataFrame([(10, 1, 1, t(2025, 1, 1))], S["inventory"])
    rental = spark.createDataFrame([(100, t(2025, 5, 1, 23), 10, 7, t(2025, 5, 6, 1), 1, t(2025, 5, 6))],
                                   S["rental"])
    payment = spark.createDataFrame([(1000, 7, 1, 100, __import__("decimal").Decimal("2.99"),
                                      t(2025, 5, 1, 23, 30), None)], S["payment"])
    row = B.build_customer_balance(renter, rental, inventory, film, payment, t(2025, 5, 2)).first()
    assert row.late_fees == 2
    assert float(row.balance) == 2.00


def test_many_balance_steps_are_summed_in_more_partitions(spark):
    copies = spark.range(50).selectExpr("id AS inventory_id", "id AS film_id")
    films = spark.range(50).selectExpr("id AS film_id", "3 AS rental_duration", "CAST(1 AS DECIMAL(4,2)) AS rental_rate")
    steps = B.balance_steps(many_rows(spark, MANY_RENTALS), copies, films, many_rows(spark, MANY_PAYMENTS))
    assert dealt_into(steps, "customer_id", "at") == {20}

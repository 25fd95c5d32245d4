import pytest

from reelhouse.plans import warehouse as W
from tests.conftest import MANY_PAYMENTS, MANY_RENTALS, assert_same_rows, dealt_into, many_rows

CASES = [
    (W.address_silver, W.ADDRESS_SILVER_SQL),
    (W.customer_dim, W.CUSTOMER_DIM_SQL),
    (W.staff_dim, W.STAFF_DIM_SQL),
    (W.store_dim, W.STORE_DIM_SQL),
    (W.film_dim, W.FILM_DIM_SQL),
    (W.sales_fact, W.SALES_FACT_SQL),
    (W.sales_summary, W.SALES_SUMMARY_SQL),
    (W.sales_withdate_fact, W.SALES_WITHDATE_FACT_SQL),
    (W.stacked_sales_fact, W.STACKED_SALES_FACT_SQL),
    (W.monthly_revenue_by_store, W.MONTHLY_REVENUE_BY_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_many_payments_are_dealt_into_more_partitions(spark):
    copies = spark.range(50).selectExpr("id AS inventory_id", "id AS film_id", "id AS store_id")
    facts = W.build_sales_fact(many_rows(spark, MANY_PAYMENTS), many_rows(spark, MANY_RENTALS), copies)
    assert dealt_into(W.build_sales_summary(facts), "_rk") == {10}
    assert dealt_into(W.build_stacked_sales_fact(facts, W.build_sales_summary(facts)), "_rk") == {10}


def test_groups_of_many_payments_are_dealt_into_more_partitions(spark, monkeypatch):
    class Source:
        payment, rental = many_rows(spark, MANY_PAYMENTS), many_rows(spark, MANY_RENTALS)
        inventory = spark.range(50).selectExpr("id AS inventory_id", "id AS film_id", "id AS store_id")

    monkeypatch.setattr(W, "RentalSource", lambda *_: Source)
    for job in (W.sales_summary, W.stacked_sales_fact):
        assert dealt_into(job(spark, "made up"), *W.SUMMARY_KEYS) == {10}

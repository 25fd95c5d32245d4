import pytest

from reelhouse.plans import reports as R
from tests.conftest import assert_same_rows

CASES = [
    (R.revenue_by_city, R.REVENUE_BY_CITY_SQL),
    (R.revenue_by_store, R.REVENUE_BY_STORE_SQL),
    (R.sales_by_store, R.SALES_BY_STORE_SQL),
    (R.sales_by_film_category, R.SALES_BY_FILM_CATEGORY_SQL),
    (R.film_list, R.FILM_LIST_SQL),
    (R.film_list_proper_case, R.FILM_LIST_PROPER_CASE_SQL),
    (R.actor_info, R.ACTOR_INFO_SQL),
    (R.star_vs_normalised_revenue, R.STAR_VS_NORMALISED_REVENUE_SQL),
    (R.customer_list, R.CUSTOMER_LIST_SQL),
    (R.staff_list, R.STAFF_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_sorted_reports_keep_their_order(spark, sf001):
    rows = R.sales_by_film_category(spark, sf001).collect()
    keys = [(-float(r.total_sales), r.category) for r in rows]
    assert keys == sorted(keys)


def test_star_and_normalised_totals_agree(spark, sf001):
    rows = R.star_vs_normalised_revenue(spark, sf001).collect()
    star = sum(r.star_revenue for r in rows if r.star_revenue is not None)
    city = R.revenue_by_city(spark, sf001).agg({"revenue": "sum"}).first()[0]
    assert star == city > 0

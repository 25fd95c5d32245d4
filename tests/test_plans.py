"""Plan shape: no Python evaluation, no cartesian or nested-loop joins, pruned scans."""

import pytest

from reelhouse.plans import changes, features, integrity, reports, routines, search, warehouse

JOBS = [warehouse.sales_fact, warehouse.sales_summary, warehouse.sales_withdate_fact,
        warehouse.customer_dim, reports.revenue_by_city, reports.revenue_by_store,
        reports.sales_by_store, reports.sales_by_film_category, reports.film_list,
        reports.actor_info, routines.customer_balance, routines.late_fees,
        routines.inventory_held_by_customer, routines.film_stock_counts,
        routines.rewards_report, features.ml_fact_from_source, features.coactor_pairs,
        features.approx_actor_influence, integrity.orphan_rows, integrity.key_violations,
        integrity.domain_violations, changes.changed_film_rows, changes.film_delete_blockers]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cross_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_flagship_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.revenue_by_store(spark, sf001))
    assert "ReadSchema: struct<payment_id:bigint,rental_id:bigint,amount:decimal(5,2)>" in plan
    assert "customer_id" not in plan.split("payment.parquet")[0].split("FileScan")[-1]


def test_rental_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.revenue_by_city(spark, sf001))
    assert "PushedFilters: [IsNotNull(rental_id)]" in plan


def test_month_window_reaches_the_scan(spark, sf001):
    plan = _plan(routines.rewards_report(spark, sf001))
    assert "GreaterThanOrEqual(payment_date" in plan and "LessThan(payment_date" in plan


def test_search_has_no_python(spark, sf001):
    plan = _plan(search.search_film_text(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan

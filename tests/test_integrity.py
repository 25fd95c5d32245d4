import datetime as dt

import pytest

from reelhouse.plans import integrity as G
from tests.conftest import MANY_PAYMENTS, MANY_RENTALS, assert_same_rows, dealt_into, many_rows

CASES = [
    (G.key_violations, G.KEY_VIOLATIONS_SQL),
    (G.orphan_rows, G.ORPHAN_ROWS_SQL),
    (G.domain_violations, G.DOMAIN_VIOLATIONS_SQL),
    (G.quarantine_bad_activity, G.QUARANTINE_BAD_ACTIVITY_SQL),
    (G.dedup_payments, G.DEDUP_PAYMENTS_SQL),
    (G.detach_orphan_payments, G.DETACH_ORPHAN_PAYMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_planted_faults_are_found(spark):
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1, 10, 0, 0, 123456)
    empty = {name: spark.createDataFrame([], schema) for name, schema in S.items()}
    tables = dict(empty)
    tables["rental"] = spark.createDataFrame(
        [(1, t, 5, 9, None, 1, t), (1, t, 5, 9, None, 1, t), (2, t, 5, 9, t, 1, t)], S["rental"])
    keys = G.find_key_violations(tables).collect()
    found = {(r.table_name, r.key_columns, r.key_value, r.occurrences) for r in keys}
    assert ("rental", "rental_id", "1", 2) in found
    assert ("rental", "rental_date,inventory_id,customer_id",
            "2025-01-01 10:00:00.123456|5|9", 3) in found
    orphans = {(r.child_table, r.child_column, r.missing_id, r.rows)
               for r in G.find_orphan_rows(tables).collect()}
    assert ("rental", "inventory_id", 5, 3) in orphans


def test_keys_of_large_tables_are_counted_in_more_partitions(spark):
    found = G.find_key_violations({"payment": many_rows(spark, MANY_PAYMENTS)}, [("payment", ("payment_id",))])
    assert dealt_into(found, "payment_id") == {10}


def test_many_payments_are_detached_in_more_partitions(spark):
    found = G.build_detach_orphan_payments(many_rows(spark, MANY_PAYMENTS), many_rows(spark, MANY_RENTALS))
    assert dealt_into(found, "_rk") == {10}

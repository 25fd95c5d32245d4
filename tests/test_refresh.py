import datetime as dt
import os
import tempfile

import pytest

from reelhouse.plans import features, refresh as RF, warehouse as W
from reelhouse.sources.files import merge_by_key, store_by_range
from tests.conftest import assert_same_rows, rows_of_spark


def _fresh():
    return tempfile.mkdtemp(prefix="reelhouse-test-")


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_bronze_counts_match_sources(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    out = RF.extract_to_bronze(spark, folder, _fresh())
    assert_same_rows(out, folder, RF.EXTRACT_TO_BRONZE_SQL)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_film_dim_with_index(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(RF.film_dim_with_index(spark, folder), folder, RF.FILM_DIM_WITH_INDEX_SQL)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_csv_round_trip_is_exact(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    back = RF.customer_dim_csv_round_trip(spark, folder, _fresh())
    assert back.schema == RF.CUSTOMER_DIM_SCHEMA
    assert rows_of_spark(back) == rows_of_spark(W.customer_dim(spark, folder))


def test_csv_keeps_awkward_values(spark):
    # Made-up names for the round trip.
    rows = [(5, 1, "\\N", "\\", "\\\\N", True, None, "a\\N", "\\n", None),
            (1, 1, "ANNA LISE", ' O"Neil, Jr ', None, True, dt.datetime(2025, 1, 2, 3, 4, 5, 6), "",
             "Åre", "Côte d'Ivoire, Rep."),
            (2, None, "", "   ", "  MIXED@Example.com ", False, None, None, None, None)]
    df = spark.createDataFrame(rows, RF.CUSTOMER_DIM_SCHEMA)
    back = RF.csv_round_trip(df, os.path.join(_fresh(), "c"), RF.CUSTOMER_DIM_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_incremental_merge_equals_full_rebuild(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(RF.incremental_sales_fact(spark, folder, _fresh()), folder,
                     RF.INCREMENTAL_SALES_FACT_SQL)


def test_merge_leaves_other_ranges_alone(spark, tmp_path):
    path = tmp_path / "table"
    rows = spark.range(100).selectExpr("id", "id * 2 AS v")
    store_by_range(rows, str(path), "id", 10)
    files = lambda: {p.relative_to(path).as_posix() for p in path.rglob("*.parquet")}
    before = files()
    assert len(before) == 10
    changes = spark.createDataFrame([(31, -1), (39, -2), (105, -3)], "id long, v long")
    merged = merge_by_key(str(path), changes, "id", 10)
    assert {r.id: r.v for r in merged.collect()} == {**{i: 2 * i for i in range(100)}, 31: -1, 39: -2, 105: -3}
    changed = before ^ files()
    assert {name.split("/")[0] for name in changed} == {"folder=3", "folder=10"}
    assert [p.name for p in tmp_path.iterdir()] == ["table"]
    assert merge_by_key(str(path), changes.limit(0), "id", 10).count() == 101
    store_by_range(rows.limit(5), str(path), "id", 10)
    assert spark.read.parquet(str(path)).count() == 5


def test_refresh_is_repeatable_and_counts_rows(spark, sf001):
    target = _fresh()
    first = {r.table_name: r.row_count for r in RF.refresh_warehouse(spark, sf001, target).collect()}
    assert set(first) == set(RF.WAREHOUSE_TABLES)
    stored = rows_of_spark(spark.read.parquet(f"{target}/warehouse/sales_summary"))
    second = {r.table_name: r.row_count for r in RF.refresh_warehouse(spark, sf001, target).collect()}
    assert first == second
    assert stored == rows_of_spark(spark.read.parquet(f"{target}/warehouse/sales_summary"))
    assert first["sales_fact"] == W.sales_fact(spark, sf001).count()
    assert first["ml_fact"] == features.ml_fact_from_source(spark, sf001).count()
    assert rows_of_spark(spark.read.parquet(f"{target}/warehouse/store_dim")) == rows_of_spark(
        W.store_dim(spark, sf001))

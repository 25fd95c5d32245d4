import pytest
from pyspark.sql import functions as F

from reelhouse.plans.publish import PublishedWarehouse
from reelhouse.plans.refresh import WAREHOUSE_TABLES
from reelhouse.sources import RentalSource


def totals(warehouse):
    return {r.table_name: (r.row_count, r.amount) for r in warehouse.totals().collect()}


def test_a_failed_load_changes_nothing(spark, odd, tmp_path):
    warehouse = PublishedWarehouse(spark, str(tmp_path))
    with pytest.raises(ValueError):
        warehouse.tables()
    assert warehouse.publish(RentalSource(spark, odd, only={"payment": F.col("payment_id") % 2 == 0})) == 1
    first = totals(warehouse)
    running = warehouse.tables()["sales_fact"]
    # Reading the casts is made to fail for the test, after most tables are written.
    broken = {"film_actor": F.raise_error(F.lit("made to fail")).isNull()}
    with pytest.raises(Exception, match="made to fail"):
        warehouse.publish(RentalSource(spark, odd, only=broken))
    assert totals(warehouse) == first and set(first) == set(WAREHOUSE_TABLES)
    assert "made to fail" in warehouse.failed_loads().first().reason
    assert warehouse.publish(RentalSource(spark, odd)) == 2
    second = totals(warehouse)
    assert second["sales_fact"][0] > first["sales_fact"][0] == running.count()
    assert second["sales_fact"][1] == spark.read.parquet(f"{odd}/payment.parquet").dropDuplicates(
        ["payment_id"]).agg(F.sum("amount")).first()[0]
    assert second["film_dim"] == first["film_dim"] and second["film_dim"][1] is None

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import mirror, reports, warehouse
from reelhouse.streaming import film_text, sales
from tests.conftest import rows_of_spark


def _fresh():
    return tempfile.mkdtemp(prefix="reelhouse-stream-")


def _drop_files(spark, df, folder, parts, order_col, name):
    """Write ``df`` as ``parts`` separate files into ``folder`` (one arrival each)."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    for i in range(parts):
        piece = ranked.where(F.col("_part") == i).drop("_part")
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i}"))
        src = os.path.join(folder, f"_tmp{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(folder, f"{name}-{i:03d}.parquet"))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_sales_fact_stream_equals_batch_across_restarts(spark, request, folder_fixture):
    source = request.getfixturevalue(folder_fixture)
    root = _fresh()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    payments = spark.read.parquet(f"{source}/payment.parquet")
    # First arrivals, then a restart with more files, including repeated deliveries.
    _drop_files(spark, payments, inbox, 3, "payment_id", "a")
    path = os.path.join(inbox, "*.parquet")
    sales.run_sales_fact_stream(spark, source, f"{root}/table", f"{root}/ck", path, 1)
    _drop_files(spark, payments.where(F.col("payment_id") % 3 == 0), inbox, 2, "payment_id", "b")
    out = sales.run_sales_fact_stream(spark, source, f"{root}/table", f"{root}/ck", path, 1)
    assert rows_of_spark(out) == rows_of_spark(warehouse.sales_fact(spark, source))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_store_revenue_stream_equals_batch(spark, request, folder_fixture):
    source = request.getfixturevalue(folder_fixture)
    root = _fresh()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    payments = spark.read.parquet(f"{source}/payment.parquet")
    _drop_files(spark, payments, inbox, 2, "payment_id", "a")
    path = os.path.join(inbox, "*.parquet")
    sales.run_store_revenue_stream(spark, source, f"{root}/table", f"{root}/ck", path, 1)
    _drop_files(spark, payments.where(F.col("payment_id") % 2 == 0), inbox, 2, "payment_id", "b")
    out = sales.run_store_revenue_stream(spark, source, f"{root}/table", f"{root}/ck", path, 1)
    assert rows_of_spark(out) == rows_of_spark(reports.revenue_by_store(spark, source))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_film_text_stream_equals_batch_however_cut(spark, request, folder_fixture):
    source = request.getfixturevalue(folder_fixture)
    want = rows_of_spark(mirror.sync_film_text(spark, source))
    root = _fresh()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    events = spark.read.parquet(f"{source}/film_changes.parquet")
    # Cut by a hash of seq, so later files hold smaller seqs than earlier ones.
    _drop_files(spark, events, inbox, 3, "seq", "a")
    path = os.path.join(inbox, "*.parquet")
    film_text.run_film_text_stream(spark, source, f"{root}/state", path, 1)
    _drop_files(spark, events, inbox, 2, "seq", "b")  # everything delivered again
    out = film_text.run_film_text_stream(spark, source, f"{root}/state", path, 1)
    assert rows_of_spark(out) == want

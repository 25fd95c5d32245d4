import pytest
from pyspark.sql import functions as F

from reelhouse.plans import dated_sales as D
from reelhouse.plans import warehouse
from reelhouse.sources import RentalSource
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_update_reports_each_month(spark, request, folder_fixture, tmp_path):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(D.update_dated_sales(spark, folder, str(tmp_path)), folder, D.UPDATE_DATED_SALES_SQL)
    sales = D.DatedSales(spark, str(tmp_path))
    want = rows_of_spark(warehouse.sales_withdate_fact(spark, folder))
    assert rows_of_spark(sales.table().drop("month")) == want

    # The same rows once more: no month is written again.
    files = {p: p.stat().st_mtime_ns for p in tmp_path.glob("sales/month=*/*")}
    s = RentalSource(spark, folder)
    late = s.payment.where(F.col("payment_id") % 5 == 0)
    assert sales.update(late, s.rental.limit(50), s.rental, s.inventory).count() == 0
    assert {p: p.stat().st_mtime_ns for p in tmp_path.glob("sales/month=*/*")} == files


def test_first_update_stores_no_second_copy(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(D, "fresh_location", lambda *_: str(tmp_path / "run"))
    s = RentalSource(spark, sf001)
    D.DatedSales(spark, str(tmp_path / "table")).update(s.payment, s.rental, s.rental, s.inventory)
    assert {p.name for p in (tmp_path / "run").iterdir()} == {"ready", "added"}

import pytest

from reelhouse.plans import stock, warehouse
from tests.conftest import assert_same_rows

CASES = [
    (stock.overdue_rentals, stock.OVERDUE_RENTALS_SQL),
    (stock.stock_shortages, stock.STOCK_SHORTAGES_SQL),
    (warehouse.complete_sales_summaries, warehouse.COMPLETE_SALES_SUMMARIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)

import contextlib
import datetime as dt
import decimal
import io
import math
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SOURCE_TABLES = ["city", "address", "store", "staff", "renter", "film", "film_actor", "crowd_cast",
                 "film_category", "inventory", "rental", "payment", "film_changes"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelhouse-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    # spark.checkpoint.dir is a core setting that a running session cannot change, so
    # when the cluster names none the context's checkpoint folder is set instead.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


def dealt_into(df, *keys):
    """Partition numbers of the plan's shuffles by ``keys``."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    names = ", ".join(rf"{k}#\d+L?" for k in keys)
    return {int(n) for n in re.findall(rf"hashpartitioning\({names}, (\d+)\)", plan.getvalue())}


def many_rows(spark, columns):
    """Two million rows: ``columns`` has an expression over ``id`` for each column."""
    return spark.range(2_000_000).selectExpr(*[f"{e} AS {c}" for c, e in columns.items()])


MANY_PAYMENTS = {"payment_id": "id", "customer_id": "id % 1000", "staff_id": "id % 7", "rental_id": "id",
                 "amount": "CAST(1 AS DECIMAL(5,2))", "payment_date": "TIMESTAMP_NTZ '2025-01-01 00:00:00'"}
MANY_RENTALS = {"rental_id": "id", "inventory_id": "id % 50", "customer_id": "id % 1000",
                "rental_date": "TIMESTAMP_NTZ '2025-01-01 00:00:00'", "return_date": "TIMESTAMP_NTZ '2025-01-03 00:00:00'"}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(folder, sql):
    return sorted((tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()),
                  key=_key)


def assert_same_rows(df, folder, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)

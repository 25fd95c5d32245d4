"""Range-bucketed ranks and running totals against pandas, with a hot key."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from reelhouse.functions import (calendar_days_between, capitalize_first, place_label,
                                 previous_month_window, whole_hours_between)
from reelhouse.operators.ranking import rank_within, running_max_before, running_total, with_row_index

rows_strategy = st.lists(
    st.tuples(st.integers(0, 5), st.integers(-20, 20), st.integers(-50, 50)),
    min_size=0, max_size=60)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy)
def test_running_total_and_rank_match_pandas(spark, rows):
    # One group (key 0) is made hot by repeating it.
    data = [(i, g, t, v) for i, (g, t, v) in enumerate(rows)] + [
        (1000 + i, 0, i % 7, i) for i in range(40)]
    df = spark.createDataFrame(data, "id long, g long, t long, v long")
    got = {r.id: (r.total, r.rank) for r in
           rank_within(running_total(df, ["g"], ["t", "id"], F.col("v"), "total", num_buckets=5),
                       ["g"], ["t", "id"], out="rank", num_buckets=3).collect()}
    pdf = pd.DataFrame(data, columns=["id", "g", "t", "v"]).sort_values(["g", "t", "id"])
    pdf["total"] = pdf.groupby("g")["v"].cumsum()
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    want = {r.id: (r.total, r.rank) for r in pdf.itertuples()}
    assert got == want


def test_running_max_before_and_row_index(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 5), (1, 3, None), (1, 4, 2), (2, 1, 7)],
                               "g long, s long, v long")
    got = {(r.g, r.s): r.m for r in running_max_before(df, ["g"], ["s"], F.col("v"), "m",
                                                          num_buckets=3).collect()}
    assert got == {(1, 1): None, (1, 2): None, (1, 3): 5, (1, 4): 5, (2, 1): None}
    idx = with_row_index(spark.range(0, 50).withColumnRenamed("id", "k"), ["k"]).collect()
    assert sorted((r["index"], r.k) for r in idx) == [(i, i) for i in range(50)]


def test_column_helpers(spark):
    t = dt.datetime
    row = spark.createDataFrame(
        [("MARY ANN", "Lyon", None, t(2025, 5, 1, 23, 50), t(2025, 5, 2, 1, 10))],
        "name string, city string, country string, a timestamp_ntz, b timestamp_ntz"
    ).select(capitalize_first("name").alias("cap"), place_label("city", "country").alias("label"),
             whole_hours_between(F.col("a"), F.col("b")).alias("h"),
             calendar_days_between(F.col("a"), F.col("b")).alias("d")).first()
    assert (row.cap, row.label, row.h, row.d) == ("Mary ann", None, 1, 1)
    assert previous_month_window(dt.date(2025, 1, 15)) == (t(2024, 12, 1), t(2025, 1, 1))

"""Exact ranks and running totals over very large inputs without a single-task window.

A window with no ``partitionBy`` (or one partitioned by a low-cardinality or skewed key,
such as a class label or a very busy customer) sends every row of a group through one
task. Here rows are first range-partitioned on the group and sort keys, so even a group
holding a third of all rows is cut into many buckets. Each bucket computes its local
running value, and a small table of per-bucket totals (one row per bucket and group
present in it, so at most buckets + groups rows) supplies the offset of every bucket.
The result is exact and computed in parallel. The bucketed rows are checkpointed once
(an eager job at call time) so every use of them sees the same buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.relational import dealt_by
from reelhouse.session import ensure_checkpoint_dir

_BUCKET = "__bucket"
_LOCAL = "__local"
_TOTAL = "__total"
_OFFSET = "__offset"


def _prefix(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
            value: Column, out: str, how: str, exclusive: bool,
            num_buckets: int | None) -> DataFrame:
    spark = df.sparkSession
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    agg = {"sum": F.sum, "max": F.max}[how]
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # The bucket of each row is stored by a reliable checkpoint: range bounds are
    # sampled once, and both the per-bucket totals and the rows read the same buckets
    # even if the input's order is not deterministic or an executor is lost.
    ensure_checkpoint_dir(spark)
    ranged = (df.withColumn(_LOCAL, value)
              .repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
              .withColumn(_BUCKET, F.spark_partition_id())
              .checkpoint(eager=True))
    upto = -1 if exclusive else Window.currentRow
    local = (Window.partitionBy(_BUCKET, *group_cols).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, upto))
    totals = ranged.groupBy(*group_cols, _BUCKET).agg(agg(_LOCAL).alias(_TOTAL))
    dealt = dealt_by(ranged, num_buckets or 1, _BUCKET, *group_cols)
    numbered = dealt.withColumn(_LOCAL, agg(_LOCAL).over(local))
    before = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, _BUCKET, agg(_TOTAL).over(before).alias(_OFFSET))
    if how == "sum":
        combined = F.coalesce(F.col(_OFFSET) + F.col(_LOCAL), F.col(_LOCAL), F.col(_OFFSET))
    else:
        combined = F.greatest(F.col(_OFFSET), F.col(_LOCAL))
    # No broadcast hint: with many groups the offsets table grows, so adaptive
    # execution decides from its measured size.
    return (numbered.join(offsets, [*group_cols, _BUCKET])
            .withColumn(out, combined)
            .drop(_BUCKET, _LOCAL, _OFFSET))


def running_total(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                  value: Column, out: str, num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group up to and including
    this row, in ``order_cols`` order.

    ``order_cols`` must order each group totally (end with a unique column), so the
    result does not depend on partitioning or row order.
    """
    return _prefix(df, group_cols, order_cols, value, out, "sum", False, num_buckets)


def running_max_before(df: DataFrame, group_cols: Sequence[str],
                       order_cols: Sequence[Column | str], value: Column, out: str,
                       num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` (NULLs ignored) over the rows of the group that
    come strictly before this row in ``order_cols`` order; NULL when there are none.

    With ``value`` a struct led by the sort key this is "the latest earlier row that
    has a value", computed without sending a whole group through one task.
    """
    return _prefix(df, group_cols, order_cols, value, out, "max", True, num_buckets)


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                out: str = "rank", num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based row number of each row within its group."""
    ranked = running_total(df, group_cols, order_cols, F.lit(1).cast("long"), out, num_buckets)
    return ranked.withColumn(out, F.col(out).cast("long"))


def with_row_index(df: DataFrame, order_cols: Sequence[Column | str],
                   out: str = "index") -> DataFrame:
    """Add a 0-based, gap-free row index in ``order_cols`` order, as the first column."""
    ranked = rank_within(df, [], order_cols, out=out)
    return ranked.select((F.col(out) - 1).alias(out), *df.columns)

"""Small relational helpers used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows that one task sorts or hashes at a time, so that its memory does not grow with the table.
ROWS_PER_PARTITION = 200_000


def partitions_for(*tables: DataFrame) -> int:
    """How many partitions the rows of ``tables`` fill.

    Spark's own number is a setting, whatever the size of the input, and adaptive execution
    only merges partitions. Counting a Parquet table reads no column.
    """
    return max(1, -(-sum(t.count() for t in tables) // ROWS_PER_PARTITION))


def dealt_by(table: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """``table`` partitioned by ``keys``; Spark chooses the number if one would do.

    Never fewer than the session's number, else a join would deal the rows again.
    """
    if partitions == 1:
        return table.repartition(*keys)
    usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(max(partitions, usual), *keys)


def distinct_payments(payment: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per payment_id.

    Payment rows delivered twice are identical in every column, so keeping any copy is
    exact. Only ``columns`` (payment_id always included) travel through the shuffle.
    """
    cols = list(dict.fromkeys(["payment_id", *(columns or payment.columns)]))
    return payment.select(*cols).dropDuplicates(["payment_id"])


def payments_by_rental(payment: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct payments that name a rental, hash-partitioned by rental_id.

    Copies of a payment are identical, so they share their rental_id and land in the
    same partition: the de-duplication runs inside that partitioning, and a later join
    or aggregation on rental_id reuses it, so the payment table is shuffled once.
    rental_id is unique per rental, so this partitioning has no hot key.
    """
    cols = list(dict.fromkeys(["payment_id", "rental_id", *columns]))
    return (dealt_by(payment.where(F.col("rental_id").isNotNull()).select(*cols),
                     partitions_for(payment), "rental_id")
            .dropDuplicates(["rental_id", "payment_id"]))


def payment_key() -> Column:
    """The join key ``_rk`` of a payment: (rental_id IS NULL, rental_id or else payment_id).

    Payments without a rental have keys of their own that never match a rental.
    """
    return F.struct(F.col("rental_id").isNull().alias("unlinked"),
                    F.coalesce("rental_id", "payment_id").alias("id")).alias("_rk")


def payments_keyed_by_rental(payment: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct payments (all of them) with a join key ``_rk`` for the rental side.

    Payments without a rental are spread over as many keys as there are, so they neither
    gather in one partition nor need a second scan. Copies of a payment share their key, so de-duplication runs inside the same
    hash partitioning that the join then reuses: one scan and one shuffle of payments.
    """
    cols = list(dict.fromkeys(["payment_id", "rental_id", *columns]))
    return (dealt_by(payment.select(*cols, payment_key()), partitions_for(payment), "_rk")
            .dropDuplicates(["_rk", "payment_id"]))


def rental_key(rental_id: str = "rental_id") -> Column:
    """The ``_rk`` join key of a rental row, matching ``payments_keyed_by_rental``."""
    return F.struct(F.lit(False).alias("unlinked"), F.col(rental_id).alias("id")).alias("_rk")


def stack_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, filling columns a frame lacks with NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out

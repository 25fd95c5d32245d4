"""Integrity checks the source database would enforce row by row, run as table jobs.

Parquet enforces no key, reference or domain rule, so these jobs find the breaches in
bulk: every check aggregates before it joins. Foreign-key values are counted map-side, so a
very common value costs one row; key values are counted in partitions of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schema import (FOREIGN_KEYS, KEYS, MAX_LENGTHS, NON_NEGATIVE, NOT_NULL, RATINGS,
                              SPECIAL_FEATURES, SOURCE_SCHEMAS)
from reelhouse.operators import dealt_by, partitions_for, payments_keyed_by_rental, rental_key
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource
from reelhouse.sources.tables import read_source


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(df: DataFrame, col: str) -> Column:
    """Key values as text: integers in decimal, timestamps to the microsecond."""
    c = F.col(col)
    if dict(df.dtypes)[col].startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


# ---------------------------------------------------------------- keys

def find_key_violations(tables: dict[str, DataFrame],
                        keys: list[tuple[str, tuple[str, ...]]] = KEYS) -> DataFrame:
    """Every key value (NULL-free) held by more than one row, per declared key."""
    parts = []
    sizes = {table: partitions_for(tables[table]) for table in dict(keys)}
    for table, cols in keys:
        df = tables[table]
        known = df.select(*cols).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        # Nearly all key values differ, so counting before the shuffle would only fill memory.
        dup = (dealt_by(known, sizes[table], *cols)
               .groupBy(*cols).agg(F.count("*").alias("occurrences"))
               .where(F.col("occurrences") > 1))
        parts.append(dup.select(F.lit(table).alias("table_name"),
                                F.lit(",".join(cols)).alias("key_columns"),
                                F.concat_ws("|", *[_key_text(df, c) for c in cols]).alias("key_value"),
                                "occurrences"))
    return _union(parts)


def find_orphan_rows(tables: dict[str, DataFrame],
                     foreign_keys: list[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Non-NULL foreign-key values with no parent row, with the child rows holding each."""
    parts = []
    for child, col, parent, pcol in foreign_keys:
        held = (tables[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("missing_id")).agg(F.count("*").alias("rows")))
        parents = tables[parent].select(F.col(pcol).alias("missing_id"))
        parts.append(held.join(parents, "missing_id", "left_anti")
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "missing_id", "rows"))
    return _union(parts)


# ---------------------------------------------------------------- domains

def _rules() -> dict[str, list[tuple[str, str, Column]]]:
    """Per table: (column, rule, breach condition). NULL passes all but not_null."""
    rules: dict[str, list[tuple[str, str, Column]]] = {}
    for table, cols in MAX_LENGTHS.items():
        for col, n in cols.items():
            rules.setdefault(table, []).append((col, "max_length", F.length(col) > n))
    for table, cols in NOT_NULL.items():
        for col in cols:
            rules.setdefault(table, []).append((col, "not_null", F.col(col).isNull()))
    rules.setdefault("film", []).append(
        ("rating", "domain", F.col("rating").isNotNull() & ~F.col("rating").isin(*RATINGS)))
    members = F.split(F.col("special_features"), ",")
    rules["film"].append(
        ("special_features", "domain",
         F.col("special_features").isNotNull() & (F.col("special_features") != "")
         & F.exists(members, lambda m: ~m.isin(*SPECIAL_FEATURES))))
    for table, cols in NON_NEGATIVE.items():
        for col in cols:
            rules.setdefault(table, []).append((col, "non_negative", F.col(col) < 0))
    return rules


def find_domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared column rule, one pass per table; only rules with breaches."""
    parts = []
    for table, rules in _rules().items():
        counts = tables[table].agg(*[F.count_if(cond).alias(f"r{i}")
                                     for i, (_, _, cond) in enumerate(rules)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"r{i}").alias("violations"))
            for i, (col, rule, _) in enumerate(rules)])).alias("v")).select("v.*")
        parts.append(stacked.where(F.col("violations") > 0)
                     .select(F.lit(table).alias("table_name"), "column_name", "rule", "violations"))
    return _union(parts)


# ---------------------------------------------------------------- activity quarantine

def _reasons(*pairs: tuple[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
                    lambda r: r.isNotNull())


def classify_activity(rental: DataFrame, payment: DataFrame, inventory: DataFrame,
                      renter: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split raw rentals and payments into clean rows and (table, row_id, reason, copies).

    Parent keys are reduced to distinct id lists before the left joins, and exact
    repeats of a payment collapse into one row with a copy count.
    """
    copies = inventory.select("inventory_id").distinct().withColumn("_copy", F.lit(True))
    people = renter.select("customer_id").distinct().withColumn("_person", F.lit(True))
    rents = rental.select("rental_id").distinct().withColumn("_rent", F.lit(True))

    r = (rental.join(copies, "inventory_id", "left").join(people, "customer_id", "left")
         .withColumn("_why", _reasons(
             ("return_before_rental", F.col("return_date") < F.col("rental_date")),
             ("unknown_copy", F.col("_copy").isNull()),
             ("unknown_customer", F.col("_person").isNull()))))
    pay_cols = payment.columns
    p = (payment.groupBy(*pay_cols).agg(F.count("*").alias("_n"))
         .join(rents, "rental_id", "left").join(people, "customer_id", "left")
         .withColumn("_why", _reasons(
             ("unknown_rental", F.col("rental_id").isNotNull() & F.col("_rent").isNull()),
             ("unknown_customer", F.col("_person").isNull()),
             ("negative_amount", F.col("amount") < 0))))
    clean_rental = r.where(F.size("_why") == 0).select(*rental.columns)
    clean_payment = p.where(F.size("_why") == 0).select(*pay_cols)
    bad_rental = r.select(F.lit("rental").alias("table_name"), F.col("rental_id").alias("row_id"),
                          F.explode("_why").alias("reason"), F.lit(1).cast("long").alias("copies"))
    bad_payment = p.select(F.lit("payment").alias("table_name"), F.col("payment_id").alias("row_id"),
                           F.explode("_why").alias("reason"), F.lit(1).cast("long").alias("copies"))
    repeated = (p.where(F.col("_n") > 1)
                .select(F.lit("payment").alias("table_name"), F.col("payment_id").alias("row_id"),
                        F.lit("repeated_row").alias("reason"),
                        (F.col("_n") - 1).cast("long").alias("copies")))
    return clean_rental, clean_payment, bad_rental.unionByName(bad_payment).unionByName(repeated)


def quarantine_activity(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read raw rentals and payments with declared schemas, write clean rows to
    ``target/clean_*`` and failing rows with reasons to ``target/quarantine``."""
    s = RentalSource(spark, source)
    clean_rental, clean_payment, bad = classify_activity(s.rental, s.payment, s.inventory, s.renter)
    clean_rental.write.mode("overwrite").parquet(f"{target}/clean_rental")
    clean_payment.write.mode("overwrite").parquet(f"{target}/clean_payment")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def build_detach_orphan_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Distinct payments with rental_id set to NULL where that rental does not exist.

    This is what deleting a rental does to its payments under the declared rule
    (the reference is set to NULL, the payment is kept). One scan and one shuffle of
    payments; those without a rental are spread over many join keys.
    """
    cols = payment.columns
    known = dealt_by(rental.select(rental_key(), F.lit(True).alias("_known")),
                     partitions_for(payment), "_rk").dropDuplicates(["_rk"])
    return (payments_keyed_by_rental(payment, cols).join(known, "_rk", "left")
            .withColumn("rental_id", F.when(F.col("_known"), F.col("rental_id")))
            .select(*cols))


def build_dedup_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id; repeated deliveries are identical, so any copy is exact."""
    return payment.dropDuplicates(["payment_id"])


# ---------------------------------------------------------------- runners

def _tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source, name) for name in SOURCE_SCHEMAS
            if name != "film_changes"}


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    return find_key_violations(_tables(spark, source))


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    return find_orphan_rows(_tables(spark, source))


def domain_violations(spark: SparkSession, source: str) -> DataFrame:
    return find_domain_violations(_tables(spark, source))


def quarantine_bad_activity(spark: SparkSession, source: str,
                            target: str | None = None) -> DataFrame:
    return quarantine_activity(spark, source, target or fresh_location(spark, "quarantine"))


def detach_orphan_payments(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_detach_orphan_payments(s.payment, s.rental)


def dedup_payments(spark: SparkSession, source: str) -> DataFrame:
    return build_dedup_payments(RentalSource(spark, source).payment)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _key_sql(table: str, cols: tuple[str, ...]) -> str:
    text = []
    for c in cols:
        if c.endswith("_date"):
            text.append(f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')")
        else:
            text.append(f"CAST({c} AS VARCHAR)")
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    value = " || '|' || ".join(text)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"{value} AS key_value, COUNT(*) AS occurrences "
            f"FROM {table} WHERE {not_null} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1")


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t, c) for t, c in KEYS)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"c.{col} AS missing_id, COUNT(*) AS rows FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) GROUP BY c.{col}"
    for child, col, parent, pcol in FOREIGN_KEYS)


def _domain_sql() -> str:
    parts = []
    for table, cols in MAX_LENGTHS.items():
        for col, n in cols.items():
            parts.append((table, col, "max_length", f"length({col}) > {n}"))
    for table, cols in NOT_NULL.items():
        for col in cols:
            parts.append((table, col, "not_null", f"{col} IS NULL"))
    ratings = ", ".join(f"'{r}'" for r in RATINGS)
    feats = ", ".join(f"'{m}'" for m in SPECIAL_FEATURES)
    parts.append(("film", "rating", "domain", f"rating IS NOT NULL AND rating NOT IN ({ratings})"))
    parts.append(("film", "special_features", "domain",
                  "special_features IS NOT NULL AND special_features <> '' AND "
                  f"len(list_filter(string_split(special_features, ','), lambda x: x NOT IN ({feats}))) > 0"))
    for table, cols in NON_NEGATIVE.items():
        for col in cols:
            parts.append((table, col, "non_negative", f"{col} < 0"))
    return "\nUNION ALL\n".join(
        f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
        f"COUNT(*) FILTER (WHERE {cond}) AS violations FROM {t}) WHERE violations > 0"
        for t, c, r, cond in parts)


DOMAIN_VIOLATIONS_SQL = _domain_sql()

QUARANTINE_BAD_ACTIVITY_SQL = """
SELECT 'rental' AS table_name, rental_id AS row_id, 'return_before_rental' AS reason,
       1 AS copies FROM rental WHERE return_date < rental_date
UNION ALL
SELECT 'rental', rental_id, 'unknown_copy', 1 FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
UNION ALL
SELECT 'rental', rental_id, 'unknown_customer', 1 FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = r.customer_id)
UNION ALL
SELECT DISTINCT 'payment', payment_id, 'unknown_rental', 1 FROM payment p
WHERE p.rental_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
UNION ALL
SELECT DISTINCT 'payment', payment_id, 'unknown_customer', 1 FROM payment p
WHERE NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = p.customer_id)
UNION ALL
SELECT DISTINCT 'payment', payment_id, 'negative_amount', 1 FROM payment WHERE amount < 0
UNION ALL
SELECT 'payment', payment_id, 'repeated_row', COUNT(*) - 1 FROM payment
GROUP BY payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update
HAVING COUNT(*) > 1
"""

DEDUP_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"

DETACH_ORPHAN_PAYMENTS_SQL = """
SELECT DISTINCT p.payment_id, p.customer_id, p.staff_id,
       CASE WHEN EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
            THEN p.rental_id END AS rental_id,
       p.amount, p.payment_date, p.last_update
FROM payment p
"""

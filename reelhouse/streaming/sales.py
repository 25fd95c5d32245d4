"""Streaming sales: payments arrive as files; the fact table and store revenue keep up.

Payments may arrive late (old payment_date) and more than once. Each stream drops
repeated payment_ids with a stateful de-duplication whose state lives in the query's
checkpoint (use the RocksDB state store provider at scale), so a restart resumes
after the last committed batch and never counts a payment twice. No watermark is set:
a late payment must still count, so no state may expire.

Which film and store a rental belongs to is looked up in ``rental_lookup``, a table that
is stored once before a stream starts, so no batch joins rentals to copies again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.operators.relational import payment_key, rental_key
from reelhouse.plans.features import write_table
from reelhouse.plans.warehouse import build_address_silver, build_store_dim, rented_copies
from reelhouse.schema import SOURCE_SCHEMAS
from reelhouse.session import fresh_location
from reelhouse.sources import RentalSource

FACT_COLUMNS = ["payment_id", "customer_id", "staff_id", "film_id", "store_id", "amount"]


def payment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments arriving as Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["payment"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def rental_lookup(rental: DataFrame, inventory: DataFrame, path: str) -> DataFrame:
    """Store rental_id, film_id and store_id of every rental at ``path`` and read them back."""
    copies = rented_copies(rental, inventory).select("rental_id", "film_id", "store_id")
    return write_table(copies, path)


def streaming_sales_fact(payments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact rows for new payments: a stream-static left join to the rented copy.

    Adaptive execution does not split skew in a stream, so payments without a rental get
    join keys of their own.
    """
    fresh = payments.select("payment_id", "customer_id", "staff_id", "rental_id",
                            "amount").dropDuplicates(["payment_id"])
    copies = lookup.select(rental_key(), "film_id", "store_id")
    return fresh.withColumn("_rk", payment_key()).join(copies, "_rk", "left").select(*FACT_COLUMNS)


def start_sales_fact_stream(payments: DataFrame, lookup: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append fact rows to the Parquet table at ``target``; exactly once per payment."""
    writer = (streaming_sales_fact(payments, lookup).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def streaming_store_revenue(payments: DataFrame, lookup: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Running revenue per store label over de-duplicated payments."""
    fresh = payments.select("payment_id", "rental_id", "amount").dropDuplicates(["payment_id"])
    return (fresh.join(lookup.select("rental_id", "store_id"), "rental_id")
            .join(store_dim.select("store_id", "store"), "store_id")
            .groupBy("store").agg(F.sum("amount").cast("decimal(15,2)").alias("revenue")))


def start_store_revenue_stream(payments: DataFrame, lookup: DataFrame, store_dim: DataFrame,
                               target: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``target`` equal to the running revenue per store label.

    Every micro-batch rewrites the whole (small) result table, so replaying a batch
    after a failure writes the same table again.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (streaming_store_revenue(payments, lookup, store_dim).writeStream
              .outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- runners

def run_sales_fact_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          payment_path: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Process every payment file available now and return the stored fact table."""
    s = RentalSource(spark, source)
    payments = payment_stream(spark, payment_path or f"{source}/payment*.parquet", files_per_batch)
    lookup = rental_lookup(s.rental, s.inventory, fresh_location(spark, "rental-lookup"))
    start_sales_fact_stream(payments, lookup, target, checkpoint).awaitTermination()
    return spark.read.parquet(target)


def run_store_revenue_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                             payment_path: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Process every payment file available now and return revenue per store label."""
    s = RentalSource(spark, source)
    lookup = rental_lookup(s.rental, s.inventory, fresh_location(spark, "rental-lookup"))
    stores = write_table(build_store_dim(s.store, build_address_silver(s.address, s.city)),
                         fresh_location(spark, "store-labels"))
    payments = payment_stream(spark, payment_path or f"{source}/payment*.parquet", files_per_batch)
    start_store_revenue_stream(payments, lookup, stores, target, checkpoint).awaitTermination()
    return spark.read.parquet(target)


def stream_sales_fact(spark: SparkSession, source: str) -> DataFrame:
    root = fresh_location(spark, "stream-sales-fact")
    return run_sales_fact_stream(spark, source, f"{root}/table", f"{root}/checkpoint")


def stream_revenue_by_store(spark: SparkSession, source: str) -> DataFrame:
    root = fresh_location(spark, "stream-store-revenue")
    return run_store_revenue_stream(spark, source, f"{root}/table", f"{root}/checkpoint")

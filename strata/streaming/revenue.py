"""Live hourly revenue from a stream of purchase export files.

Copies of one purchase are dropped by a streaming de-duplication on (id, event time). It has no
watermark, so no row is ever too late; its state, one key a purchase, is kept on disk. Each micro-batch then adds its new purchases to hourly totals as a
partial aggregate written under its batch id; the totals are the sum of the partials, so a row
arriving weeks late simply adds to its own (old) hour. A replayed batch overwrites its own
partial, and the de-duplication state lives in the checkpoint, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import columns as C
from strata.operators import ingest
from strata.session import keep_stream_state_on_disk, use_utc
from strata.tables import PURCHASES

PARTIAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("currency", T.StringType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
])


def purchase_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PURCHASES.source)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def unique_purchases(stream: DataFrame) -> DataFrame:
    return (ingest.stage_purchases(stream).where(F.col("purchased_at").isNotNull())
            .dropDuplicates(["id", "purchased_at"]))


def hourly_partials(batch: DataFrame) -> DataFrame:
    w = F.window("purchased_at", "1 hour")
    return batch.groupBy(w.alias("w"), "currency").agg(
        F.count(F.lit(1)).alias("purchases"), C.money_sum("price_paid").alias("revenue")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "currency", "purchases", "revenue")


def start_purchase_revenue_hourly(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                  files_per_batch: int | None = None, available_now: bool = True):
    """Start the live revenue job; partial totals land in ``<out_dir>/partials/batch=<id>``."""
    use_utc(spark)
    keep_stream_state_on_disk(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_partials(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id:010d}")

    writer = (unique_purchases(purchase_stream(spark, landing_dir, files_per_batch)).writeStream
              .queryName("purchase_revenue_hourly").option("checkpointLocation", checkpoint_dir)
              .outputMode("append").foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_purchase_revenue_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{out_dir}/partials")
    return partials.groupBy("window_start", "window_end", "currency").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def hourly_revenue_batch(purchases: DataFrame) -> DataFrame:
    """The same figures computed in one batch, for reconciliation with the stream."""
    staged = ingest.stage_purchases(purchases).where(F.col("purchased_at").isNotNull())
    return hourly_partials(staged.dropDuplicates(["id", "purchased_at"]))


def revenue_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly purchases and exact revenue per currency over the whole purchases extract."""
    from strata.sources.files import Extracts

    use_utc(spark)
    return hourly_revenue_batch(Extracts(spark, source_dir)["purchases"])

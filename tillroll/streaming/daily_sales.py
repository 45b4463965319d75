"""Per-day sales kept current while orders arrive as a stream.

A streaming aggregation on the calendar day holds one state row per day (the
state grows with the number of days, not with orders), so late orders of any
age still update their day, and each micro-batch writes the complete result.

With a watermark, a day closes once an order has arrived that is dated more than that
much later.  Its state goes, orders for it no longer count, and each micro-batch
writes only the days that it changed.

Results go to a table store as commits named after the batch: a replayed batch finds
its commit recorded and writes nothing, and readers see each day's newest figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import mean_of
from tillroll.plans.store import TableStore
from tillroll.streaming import batch_name
from tillroll.schema import SHOP_ORDERS


def daily_sales_state(orders: DataFrame, watermark: str | None = None) -> DataFrame:
    """The streaming aggregate: one row per calendar day of order_date."""
    dated = orders.where(F.col("order_date").isNotNull())
    if watermark:
        # The day itself is the event time, so that a whole day closes at once.
        dated = dated.withColumn("day", F.to_date("order_date").cast("timestamp")).withWatermark("day", watermark)
    else:
        dated = dated.withColumn("day", F.to_date("order_date"))
    return (
        dated.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("_sum"),
            F.count("total_amount").alias("_n"),
        )
        .select(
            F.to_date("day").alias("order_date"),
            "order_count",
            F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(22,2)").alias("total_sales"),
            F.coalesce(mean_of("_sum", "_n"), F.lit(0.0)).alias("avg_order_value"),
        )
    )


def start_daily_sales_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
    watermark: str | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files of shop_orders arriving in ``source_dir``.

    With a ``watermark`` (such as ``"30 days"``), days further back than that are closed.
    """
    reader = spark.readStream.schema(SHOP_ORDERS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    orders = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.coalesce(1).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # Without a watermark every batch holds all days; a new checkpoint starts the output anew.
        mode = "append" if watermark and batch_id else "replace"
        TableStore(spark, output_dir).commit(
            batch_name(spark, checkpoint_dir, batch_id), {"daily_sales": (tagged, mode)}
        )

    writer = (
        daily_sales_state(orders, watermark)
        .writeStream.outputMode("update" if watermark else "complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each day's newest figures written by the stream."""
    written = TableStore(spark, output_dir).read("daily_sales")
    figures = F.struct("order_count", "total_sales", "avg_order_value")
    return written.groupBy("order_date").agg(F.max_by(figures, "batch_id").alias("newest")).select("order_date", "newest.*")

"""Order intake over order requests read as a stream, exactly once.

Each micro-batch runs the batch intake against the store's current tables, so
customers created by earlier micro-batches count as existing, and publishes
its customers, orders, lines and request results as one store commit named
after the batch id.  A replayed batch finds its commit already recorded and
writes nothing; a request id redelivered in a later batch is dropped against
the results already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.orders import order_intake
from tillroll.plans.store import TableStore
from tillroll.streaming import batch_name
from tillroll.schema import ORDER_REQUESTS


def intake_batch(spark: SparkSession, store_root: str, requests: DataFrame, commit_id: str):
    """Run intake for one batch of raw requests and publish it under ``commit_id``."""
    store = TableStore(spark, store_root)
    if store.is_committed(commit_id):
        return None
    first = requests.agg(F.min("request_id")).first()[0]
    if first is None:
        return None
    # Request ids arrive in order, so only results at or above this batch's
    # smallest id can repeat it; the bound prunes older commits at the scan.
    seen = (
        store.read("intake_results")
        .where(F.col("request_id") >= F.lit(first))
        .select("request_id")
    )
    fresh = requests.join(seen, "request_id", "left_anti").persist()
    try:
        t = store.tables().replace(order_requests=fresh)
        last_ids = {name: store.high_water(name) for name in ("customers", "shop_orders", "order_items")}
        out = order_intake(t, last_ids=last_ids)
        results = out["results"].persist()
        try:
            return store.commit(
                commit_id,
                {
                    "intake_results": (results, "append"),
                    "order_rejects": (results.where("status <> 'placed'"), "append"),
                    "customers": (out["customers"], "append"),
                    "shop_orders": (out["shop_orders"], "append"),
                    "order_items": (out["order_items"], "append"),
                },
            )
        finally:
            results.unpersist()
    finally:
        fresh.unpersist()


def start_order_intake_stream(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(ORDER_REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    requests = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        intake_batch(spark, store_root, batch, batch_name(spark, checkpoint_dir, batch_id))

    writer = requests.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

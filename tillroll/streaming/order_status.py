"""Current status of every order while status changes arrive as a stream.

Each micro-batch is reduced to its latest change per order and appended to a
table store.  Readers reduce the segments once more; since the latest change
wins whatever the order of arrival, late and repeated deliveries alter nothing,
and the stream itself needs no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.fulfilment import order_status
from tillroll.plans.store import TableStore, version_stamp
from tillroll.schema import ORDER_STATUS_CHANGES
from tillroll.streaming import batch_name

TABLE = "latest_status_changes"


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change of each order, with all its columns."""
    last = F.max(F.struct("changed_at", "change_id", "status")).alias("_last")
    return changes.groupBy("order_id").agg(last).select("order_id", "_last.*").select(*ORDER_STATUS_CHANGES.names)


def start_order_status_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files of status changes arriving in ``source_dir``."""
    reader = spark.readStream.schema(ORDER_STATUS_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint_dir, batch_id)
        TableStore(spark, output_dir).commit(name, {TABLE: (latest_changes(batch), "append")})

    writer = (
        reader.parquet(source_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_order_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """Status, label and time of the last change per order."""
    return order_status(TableStore(spark, output_dir).read(TABLE, schema=ORDER_STATUS_CHANGES))


def fold_order_status(spark: SparkSession, output_dir: str) -> None:
    """Replace the segments of all batches by one row per order; run while the stream is stopped."""
    store = TableStore(spark, output_dir)
    latest = latest_changes(store.read(TABLE, schema=ORDER_STATUS_CHANGES))
    store.commit(f"fold-{version_stamp()}", {TABLE: (latest, "replace")})

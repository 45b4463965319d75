"""Open carts kept current while cart events arrive as a stream.

Events of one cart may arrive in any order and more than once, so its state keeps
what the answer depends on: the seq of the last clear, the seq of each line's last
remove, and the adds still alive.  A late remove or clear prunes adds with a smaller
seq, a late add below a known remove or clear is dropped, and a repeated seq changes
nothing.  Adds and removes are map entries of their own in the state store, so a
batch writes only those that it changes, however full the cart is.

Carts stay for ever unless the stream is given a time after which idle ones expire.
A timer then empties a cart whose newest event is that much older than the newest
event of all carts; events that come later than that are too late to count.

Every micro-batch emits the full current lines of each cart it touched (or an
empty-cart marker) as one table-store commit named after the batch (a replay
writes nothing); the current state of a cart is its rows in the newest batch
that touched it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tillroll.plans.store import TableStore
from tillroll.schema import CART_EVENTS
from tillroll.streaming import batch_name, rocksdb_state

LINE = "product_id bigint, milk_type string, ice_level string"
OUTPUT = f"cart_id bigint, {LINE}, quantity bigint, first_seq bigint, is_empty boolean"
CartLine = Row(*(field.split()[0] for field in OUTPUT.split(", ")))


def apply_events(cart: dict, events: Iterable[Row] | pd.DataFrame) -> dict:
    """Fold events of one cart, in any order, into what is kept of it; a new cart is ``{}``.

    ``cleared`` is the seq of the last clear, ``removed`` maps a line (product and options)
    to the seq of its last remove, and ``added`` a line with a seq to the quantity added.
    """
    if isinstance(events, pd.DataFrame):
        events = events.astype(object).where(events.notna(), None).itertuples()
    cleared = cart.get("cleared", -math.inf)
    removed, added = dict(cart.get("removed", {})), dict(cart.get("added", {}))
    for event in events:
        line = (event.product_id, event.milk_type, event.ice_level)
        if event.action == "clear":
            cleared = max(cleared, event.seq)
        elif event.product_id is None:
            continue
        elif event.action == "remove":
            removed[line] = (max(event.seq, *removed.get(line, (event.seq,))),)
        elif event.action == "add":
            added[(*line, event.seq)] = (event.quantity,)
    removed = {line: last for line, last in removed.items() if last[0] > cleared}
    live = {k: v for k, v in added.items() if k[3] > max(cleared, *removed.get(k[:3], (cleared,)))}
    return {"cleared": cleared, "removed": removed, "added": live}


def line_rows(cart_id: int | None, cart: dict) -> Iterator[Row]:
    """The cart's live lines, or one empty-cart marker row."""
    lines: dict[tuple, list] = {}
    for (*line, seq), (quantity,) in cart.get("added", {}).items():
        lines.setdefault(tuple(line), []).append((seq, quantity))
    for line, adds in lines.items():
        known = [q for _, q in adds if q is not None]
        yield CartLine(cart_id, *line, sum(known) if known else None, min(seq for seq, _ in adds), False)
    if not lines:
        yield CartLine(cart_id, None, None, None, None, None, True)


def current_lines(cart_id: int | None, cart: dict) -> pd.DataFrame:
    """The rows of ``line_rows`` as a frame."""
    return pd.DataFrame(list(line_rows(cart_id, cart)), columns=list(CartLine), dtype=object)


class OpenCarts(StatefulProcessor):
    """Keeps one cart per key; with ``expires``, until the watermark passes its newest event."""

    def __init__(self, expires: bool = False):
        self.expires = expires

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.cleared = handle.getValueState("cleared", "seq bigint")
        self.removed = handle.getMapState("removed", LINE, "seq bigint")
        self.added = handle.getMapState("added", f"{LINE}, seq bigint", "quantity bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        rows, stored = list(rows), self.cleared.get()
        maps = {"removed": self.removed, "added": self.added}
        before = {name: {tuple(k): tuple(v) for k, v in state.iterator()} for name, state in maps.items()}
        before["cleared"] = stored[0] if stored else -math.inf
        after = apply_events(before, rows)
        if after["cleared"] != before["cleared"]:
            self.cleared.update((after["cleared"],))
        for name, state in maps.items():
            for gone in before[name].keys() - after[name].keys():
                state.removeKey(gone)
            for entry, value in after[name].items():
                if before[name].get(entry) != value:
                    state.updateValue(entry, value)
        if self.expires:
            timers = list(self.handle.listTimers())
            for timer in timers:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(max([*timers, *(row.event_ms for row in rows)]))
        yield from line_rows(key[0], after)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        for state in (self.cleared, self.removed, self.added):
            state.clear()
        yield from line_rows(key[0], {})

    def close(self) -> None:
        pass


def cart_state_stream(events: DataFrame, idle_after: str | None = None) -> DataFrame:
    """Streaming plan: per-cart state over an events stream."""
    # Ship this module's code with the processor, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if not idle_after:
        return events.groupBy("cart_id").transformWithState(OpenCarts(), OUTPUT, "Update", "None")
    timed = events.withColumn("event_time", F.col("event_time").cast("timestamp"))
    timed = timed.withColumn("event_ms", F.unix_millis("event_time")).withWatermark("event_time", idle_after)
    return timed.groupBy("cart_id").transformWithState(OpenCarts(expires=True), OUTPUT, "Update", "EventTime")


def start_cart_state_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
    idle_after: str | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files of cart_events arriving in ``source_dir``.

    With ``idle_after`` (such as ``"30 days"``), carts without an event for so long become empty.
    """
    reader = spark.readStream.schema(CART_EVENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    events = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # A new checkpoint reads all events again, so its first batch starts the output anew.
        TableStore(spark, output_dir).commit(
            batch_name(spark, checkpoint_dir, batch_id),
            {"cart_lines": (tagged, "append" if batch_id else "replace")},
        )

    writer = (
        cart_state_stream(events, idle_after)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with rocksdb_state(spark):
        return writer.start()


def read_cart_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current lines of every open cart from the stream's output."""
    out = TableStore(spark, output_dir).read("cart_lines")
    newest = out.groupBy(F.col("cart_id").alias("_cart")).agg(F.max("batch_id").alias("_batch"))
    return (
        out.join(newest, F.col("cart_id").eqNullSafe(F.col("_cart")) & (F.col("batch_id") == F.col("_batch")))
        .where(~F.col("is_empty"))
        .select("cart_id", "product_id", "milk_type", "ice_level", "quantity", "first_seq")
    )

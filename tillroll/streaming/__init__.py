"""Structured Streaming jobs, and the names under which their batches are published."""

from __future__ import annotations

import json
import os
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tillroll.settings import setting


def table_source(root: str, name: str) -> str:
    """The source of a stream over a stored table, be the table one file or a folder of files.

    Streams take a folder or a pattern, not the path of a single file; the pattern matches both.
    """
    return os.path.join(root, f"{{{name}.parquet}}")


def batch_name(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """A commit id for one micro-batch of one stream.

    Batches count from 0 again with every new checkpoint, so the stream's own id,
    which Spark keeps in the checkpoint, is part of the name.
    """
    stream = json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
    return f"stream-{stream}-{batch_id}"


def rocksdb_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB, which map states and timers need.

    A stream takes the setting with it when it starts; the session's own comes back after.
    """
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    return setting(spark, "spark.sql.streaming.stateStore.providerClass", provider)

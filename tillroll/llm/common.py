"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.numbering import ensure_checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Used where a result is needed by several later steps: it is then computed
    once, survives lost executors, and later plans start from a plain scan.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``, spread over the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield function(batch.slice(start, 256))

    return df.mapInArrow(run, schema)


def utf8(value: pa.Scalar) -> bytes:
    """The UTF-8 bytes of a string value; a null is the empty text."""
    return (value.as_buffer().to_pybytes() if value.is_valid else b"") or b""


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit fingerprints as Spark's BIGINT holds them."""
    return np.asarray(values, np.uint64).view(np.int64)


def with_columns_from_text(
    docs: DataFrame,
    function: Callable[[list[str | None]], list[pa.Array]],
    fields: str,
    keep_text: bool = False,
) -> DataFrame:
    """``row`` (a struct of the columns of ``docs``, ``text`` only if ``keep_text``) next to
    the new columns that ``function`` makes from each batch of texts.

    The rows pass through the tasks that read them, so nothing is shuffled, and no
    column of ``docs`` can clash with a new one.
    """
    names = [c for c in docs.columns if keep_text or c != "text"]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("text").cast("string").alias("text")
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(fields).fields])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *function(batch.column(1).to_pylist())], schema.names
        )

    return map_texts(rows, run, schema)

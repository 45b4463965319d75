"""Partitioned read of a table from an operational database over JDBC.

The key range is read first (one ``min``/``max`` query pushed to the
database), then Spark issues ``partitions`` range queries in parallel.  Spark's
range split sends keys below the first bound and NULL keys to the first
partition and keys above the last bound to the last one, so every row is read
exactly once whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, **props)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, int(partitions)),
        properties=props,
    )

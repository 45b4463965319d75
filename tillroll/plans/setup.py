"""Fresh shop tables with the caller's first rows, published as a new store version.

Recreating the tables does not delete anything: the rows are published as a
``replace`` commit of all seven tables, so readers of the store see exactly
those rows while earlier versions stay on disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.plans.store import TableStore, version_stamp
from tillroll.schema import STORED_TABLES


def init_tables(
    spark: SparkSession, root: str, rows: dict[str, list[tuple]] | None = None
) -> TableStore:
    """Make the store at ``root`` hold only ``rows`` (per table, in column order);
    tables without rows become empty."""
    rows = rows or {}
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in STORED_TABLES.items()}
    TableStore(spark, root).commit(f"init-{version_stamp()}", {n: (df, "replace") for n, df in frames.items()})
    return TableStore(spark, root)

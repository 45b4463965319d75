"""Typed scans of the shop tables.

A :class:`Tables` bundle resolves each table lazily from a root folder
(``<root>/<name>.parquet``, ``.csv`` or ``.json``, a file or a folder), always
with the declared schema.  Operators take the bundle and touch only the tables
they need, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import ALL_TABLES, LOGS

_SCHEMAS = {**ALL_TABLES, **LOGS}

_EXT = {"parquet": "parquet", "csv": "csv", "json": "json"}

#: CSV options shared by every CSV read and write of a stored table: a header
#: row and NULL written as \N, so that '' (a quoted empty field) stays ''.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone; timestamps are zone-less wall-clock times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{_EXT[fmt]}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    schema = _SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(fmt).load(table_path(root, name, fmt))


class Tables:
    """The shop's tables as lazily read DataFrames.

    ``t.customers`` reads ``customers`` on first use.  ``t.replace(...)`` gives a
    bundle in which some tables are swapped for other DataFrames, for example the
    next version produced by an upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fmt: str = "parquet",
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in _SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                raise AttributeError(f"table {name} is not in this bundle")
            frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.fmt, merged)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """Bundle of the shop tables under ``root`` in the given format."""
    use_utc(spark)
    return Tables(spark, root, fmt)


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Bundle built from in-memory DataFrames (tests, derived inputs)."""
    return Tables(spark, None, "parquet", frames)

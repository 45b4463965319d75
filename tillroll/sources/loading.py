"""Typed load of the twelve shop tables with quarantine of rejected rows.

Each table is read with its declared schema (never inferred).  A row is
rejected when a value cannot be read as its declared type (CSV and JSON keep
the raw text in a corrupt-record column), when its first column is NULL, or
when a required column is NULL.  Loaded rows and rejected rows (with their
reason) are published together into a table store at ``<out>``:
``TableStore(spark, out).tables()`` gives later jobs the typed tables and
``read("quarantine_<table>")`` the rejects.  Each input is read, parsed and
written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import ALL_TABLES, REQUIRED_COLUMNS
from tillroll.sources.tables import CSV_OPTIONS, table_path

CORRUPT = "_corrupt_record"


def _read_checked(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame:
    schema = ALL_TABLES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(root, name, fmt)).withColumn(
            CORRUPT, F.lit(None).cast("string")
        )
    wide = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.read.schema(wide).option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", CORRUPT
    )
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(fmt).load(table_path(root, name, fmt))


def classify(df: DataFrame, name: str) -> DataFrame:
    """Add ``_reason``: NULL for loadable rows, else why the row is rejected."""
    schema = ALL_TABLES[name]
    key = schema.fields[0].name
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("unreadable")).when(
        F.col(key).isNull(), F.lit(f"null {key}")
    )
    for c in REQUIRED_COLUMNS[name]:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null {c}"))
    return df.withColumn("_reason", reason)


def load_shop_tables(
    spark: SparkSession, in_root: str, out_root: str, fmt: str = "parquet"
) -> DataFrame:
    """Load every table, publish typed tables and quarantine; return per-table counts.

    Each table is read and classified once and written once, split by
    ``partitionBy("load_status")``; the two partitions become the table and its
    quarantine in the store at ``out_root``, published together at the end.
    """
    from tillroll.plans.store import TableStore, version_stamp, write_counted

    store = TableStore(spark, out_root)
    stamp = version_stamp()
    entries = {}
    rows = []
    for name, schema in ALL_TABLES.items():
        checked = classify(_read_checked(spark, in_root, name, fmt), name)
        status = F.when(F.col("_reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
        folder = f"{store.root}/_load/{name}/commit={stamp}"
        good = F.col("load_status") == F.lit("loaded")
        key = F.col(schema.fields[0].name)
        seen = write_counted(
            checked.withColumn("load_status", status),
            lambda df: df.write.partitionBy("load_status").mode("errorifexists").parquet(folder),
            loaded=F.count_if(good),
            loaded_key=F.max(F.when(good, key)),
            rejected_key=F.max(F.when(~good, key)),
        )
        stats = {
            "loaded": (seen["loaded"], seen["loaded_key"]),
            "rejected": (seen["n"] - seen["loaded"], seen["rejected_key"]),
        }
        for table, part, sch in (
            (name, "loaded", schema),
            (f"quarantine_{name}", "rejected", checked.schema),
        ):
            path = f"{folder}/load_status={part}"
            n, m = stats[part]
            if n == 0:
                path = f"{folder}-empty-{part}"
                spark.createDataFrame([], sch).write.mode("errorifexists").parquet(path)
            entries[table] = (path, "replace", "parquet", sch, n, m)
        rows.append((name, seen["n"], seen["loaded"], seen["n"] - seen["loaded"]))
    store.register(f"load-{stamp}", entries)
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    )

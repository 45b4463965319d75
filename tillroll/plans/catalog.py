"""The stored tables as external tables of Spark's catalog.

Two things need the catalog.  :func:`create_tables` starts a shop afresh: its tables
declare column defaults, so later inserts may leave columns out.  And
:func:`lay_out_orders` writes the orders and their lines for reporting, bucketed by
order and with the orders partitioned by month, so that joins of the two move no rows
and date ranges read only their months.

Every run writes to new folders and points the catalog at them; a table's earlier
files stay where they are.  With a persistent metastore other sessions see the tables
too, otherwise they last as long as the session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.store import version_stamp, write_counted
from tillroll.schema import COLUMN_DEFAULTS, STORED_TABLES
from tillroll.sources.tables import Tables

#: Tables that are joined by order.
BY_ORDER = ("shop_orders", "order_items")


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """The stored tables that ``database`` holds."""
    names = [n for n in STORED_TABLES if spark.catalog.tableExists(f"{database}.{n}")]
    return Tables(spark, None, "parquet", {n: spark.table(f"{database}.{n}") for n in names})


def _forget(spark: SparkSession, table: str) -> None:
    """Take an external table out of the catalog; its files stay."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is not an external table; dropping it would delete its files")
        spark.sql(f"DROP TABLE {table}")


def _create(spark: SparkSession, database: str, name: str, folder: str, buckets: int) -> None:
    defaults = COLUMN_DEFAULTS.get(name, {})
    columns = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
        for f in STORED_TABLES[name]
    )
    clustered = f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS" if name in BY_ORDER else ""
    _forget(spark, f"{database}.{name}")
    spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet {clustered} LOCATION '{folder}/{name}'")


def _known(rows: DataFrame, key: str, others: DataFrame) -> DataFrame:
    """Add ``refused``: the row's ``key`` is set but names no row of ``others``."""
    ids = others.select(F.col(key).alias("_id")).distinct()
    found = rows.join(ids, F.col(key) == F.col("_id"), "left")
    return found.withColumn("refused", F.col(key).isNotNull() & F.col("_id").isNull()).drop("_id")


def create_tables(seed: Tables, database: str, root: str, now: str | dt.datetime, buckets: int = 8) -> DataFrame:
    """Create the seven stored tables afresh in ``database`` and load the seed rows.

    Categories, products, customers and members come from ``seed``; the other tables
    start empty.  A null in a column with a default counts as left out and gets it, with
    ``now`` for times.  Products of an unknown category, members without a customer and
    categories whose name a lower id has already are refused; they go to tables named
    ``refused_<table>``.  Returns a row per table: ``table_name``, ``rows_loaded``,
    ``rows_refused`` and ``values_defaulted``.
    """
    spark, folder = seed.spark, f"{root.rstrip('/')}/tables-{version_stamp()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in STORED_TABLES:
        _create(spark, database, name, folder, buckets)
    loaded = catalog_tables(spark, database)

    first = seed.categories.groupBy(F.col("category_name").alias("_name")).agg(F.min("category_id").alias("_first"))
    checked = {
        "categories": lambda: seed.categories.join(first, F.col("category_name") == F.col("_name"), "left")
        .withColumn("refused", F.coalesce(F.col("category_id") > F.col("_first"), F.lit(False))),
        "products": lambda: _known(seed.products, "category_id", loaded.categories),
        "customers": lambda: seed.customers.withColumn("refused", F.lit(False)),
        "members": lambda: _known(seed.members, "customer_id", loaded.customers),
    }
    report = []
    for name, schema in STORED_TABLES.items():
        if name not in checked:
            report.append((name, 0, 0, 0))
            continue
        rows, defaults = checked[name](), COLUMN_DEFAULTS.get(name, {})
        fill = {c: F.lit(now) if "timestamp" in sql else F.expr(sql) for c, sql in defaults.items()}
        left_out = sum((F.col(c).isNull().cast("bigint") for c in fill), F.lit(0).cast("bigint"))
        filled = [
            F.coalesce(f.name, fill[f.name].cast(f.dataType)).alias(f.name) if f.name in fill else F.col(f.name)
            for f in schema
        ]
        kept = write_counted(
            rows.where(~F.col("refused")),
            lambda df: df.select(filled).write.insertInto(f"{database}.{name}"),
            defaulted=F.coalesce(F.sum(left_out), F.lit(0)),
        )
        _forget(spark, f"{database}.refused_{name}")
        refused = write_counted(
            rows.where("refused").select(*schema.names),
            lambda df: df.write.option("path", f"{folder}/refused_{name}").saveAsTable(f"{database}.refused_{name}"),
        )
        report.append((name, kept["n"], refused["n"], kept["defaulted"]))
    return spark.createDataFrame(
        report, "table_name string, rows_loaded bigint, rows_refused bigint, values_defaulted bigint"
    )


def lay_out_orders(t: Tables, database: str, root: str, buckets: int | None = None) -> DataFrame:
    """Write ``shop_orders`` and ``order_items`` to ``database`` as reports read them best.

    Both are bucketed by ``order_id`` (into as many buckets as the session has shuffle
    partitions, unless told otherwise).  The orders are also partitioned by
    ``order_month``; those without a date have a partition of their own.  Reports over
    :func:`catalog_tables` then use both.  Returns ``table_name`` and ``row_count``.
    """
    spark, folder = t.spark, f"{root.rstrip('/')}/orders-{version_stamp()}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name in BY_ORDER:
        rows, months = t[name], []
        if name == "shop_orders":
            rows, months = rows.withColumn("order_month", F.trunc("order_date", "month")), ["order_month"]

        def write(df: DataFrame) -> None:
            writer = df.write.bucketBy(buckets, "order_id").sortBy("order_id").partitionBy(*months)
            writer.option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}")

        _forget(spark, f"{database}.{name}")
        # Dealt as the buckets are, so that each task writes one file per month.
        counts.append((name, write_counted(rows.repartition(buckets, "order_id"), write)["n"]))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Reference SQL (DuckDB).

CREATE_TABLES_SQL = """
WITH named AS (
  SELECT category_id, category_id > min(category_id) OVER (PARTITION BY category_name) AS refused FROM categories
), p AS (
  SELECT is_active IS NULL AS left_out, category_id IS NOT NULL
         AND category_id NOT IN (SELECT category_id FROM named WHERE NOT refused) AS refused FROM products
), m AS (
  SELECT registration_date IS NULL AS left_out, customer_id IS NOT NULL
         AND customer_id NOT IN (SELECT customer_id FROM customers) AS refused FROM members
)
SELECT 'categories' AS table_name, count(*) FILTER (NOT refused) AS rows_loaded,
       count(*) FILTER (refused) AS rows_refused, 0 AS values_defaulted FROM named
UNION ALL SELECT 'products', count(*) FILTER (NOT refused), count(*) FILTER (refused),
       count(*) FILTER (NOT refused AND left_out) FROM p
UNION ALL SELECT 'customers', count(*), 0, count(*) FILTER (customer_type IS NULL) FROM customers
UNION ALL SELECT 'members', count(*) FILTER (NOT refused), count(*) FILTER (refused),
       count(*) FILTER (NOT refused AND left_out) FROM m
UNION ALL SELECT unnest(['preferences', 'shop_orders', 'order_items']), 0, 0, 0
"""

"""SQL functions give what the column expressions give, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tillroll import functions as X
from tillroll.operators.customers import customer_name_keys
from tillroll.plans.sql import run_sql
from tillroll.sources.tables import load_tables


def test_functions_equal_the_expressions(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    texts = [None, "", " ", "émile Roy", "milk_type", "a_b_c d", "ice__level", "half-sugar-x", "alipay", "wechat", "straße"]
    kinds = ["milk_type", "payment_method", "other", None]
    rows = [
        (text, kinds[i % 4], (None, 0, 99, -5, 2**31 - 1)[i % 5], None if i == 3 else i * 12.345, dt.datetime(2025, 1, 1 + i, i % 24))
        for i, text in enumerate(texts * 4)
        if i < 30
    ]
    odd = spark.createDataFrame(rows, "s string, k string, q int, m double, at timestamp_ntz")
    odd = odd.withColumn("m", F.col("m").cast("decimal(22,2)"))
    odd.createOrReplaceTempView("odd_values")
    found = run_sql(t, """
        SELECT name_key(s), email_from_name(s), email_from_name(s, 'shop.test'), payment_label(s), preference_type_label(s),
               preference_value_label(k, s), credential_hash(s), clamp_quantity(q), clamp_quantity(q, -1), format_money(m),
               elapsed_whole_days(at, :until), us_date(at) FROM odd_values""", {"until": dt.datetime(2025, 1, 9, 5)})
    want = odd.select(
        X.name_key("s"), X.email_from_name("s"), X.email_from_name("s", "shop.test"), X.payment_label("s"),
        X.preference_type_label("s"), X.preference_value_label("k", "s"), X.credential_hash("s"), X.clamp_quantity("q"),
        X.clamp_quantity("q", -1), X.format_money("m"),
        X.elapsed_whole_days("at", F.lit(dt.datetime(2025, 1, 9, 5)).cast("timestamp_ntz")), F.date_format("at", "M/d/yyyy"),
    )
    assert rows_of_spark(found) == rows_of_spark(want)


def test_free_sql_finds_names_as_the_jobs_do(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    keys = customer_name_keys(t)
    found = run_sql(t, "SELECT customer_id, name_key(name) FROM customers")
    assert sorted(rows_of_spark(found)) == sorted(rows_of_spark(keys.select("customer_id", keys.columns[-1])))

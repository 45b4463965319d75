"""The shop's column expressions as SQL functions, for ad-hoc queries.

Each function gives what the expression of the same name gives.  Spark puts their
bodies in the place of the calls, so they cost no more than the text written out.
"""

from __future__ import annotations

import string

from pyspark.sql import SparkSession

from tillroll.functions.text import PAYMENT_LABELS

_PAYMENTS = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in PAYMENT_LABELS.items())

_UPPER = f"'{string.ascii_lowercase}', '{string.ascii_uppercase}'"

#: Signature, return type and body of each function.
SQL_FUNCTIONS = [
    ("name_key(name STRING)", "STRING", f"translate(name, {_UPPER})"),
    (
        "email_from_name(name STRING, domain STRING DEFAULT 'example.com')",
        "STRING",
        "concat(replace(lower(name), ' ', '.'), '@', domain)",
    ),
    ("payment_label(code STRING)", "STRING", f"CASE code {_PAYMENTS} ELSE code END"),
    (
        "preference_type_label(type STRING)",
        "STRING",
        r"array_join(transform(split(regexp_replace(type, r'^([^_]*)_', '$1 '), r'(?<![A-Za-z0-9_])(?=[a-z])'),"
        f" w -> concat(translate(substring(w, 1, 1), {_UPPER}), substring(w, 2))), '')",
    ),
    (
        "preference_value_label(type STRING, value STRING)",
        "STRING",
        "CASE WHEN type IN ('milk_type', 'ice_level')"
        " THEN concat(upper(substring(value, 1, 1)), regexp_replace(substring(value, 2), r'^([^-]*)-', '$1 '))"
        f" WHEN type = 'payment_method' THEN CASE value {_PAYMENTS} ELSE value END ELSE value END",
    ),
    ("credential_hash(password STRING)", "STRING", "sha2(password, 256)"),
    (
        "elapsed_whole_days(start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ)",
        "BIGINT",
        "timestampdiff(DAY, start_time, end_time)",
    ),
    ("us_date(moment TIMESTAMP_NTZ)", "STRING", "date_format(moment, 'M/d/yyyy')"),
    (
        "format_money(amount DECIMAL(22, 2))",
        "STRING",
        "concat('$', cast(coalesce(amount, cast(0 AS DECIMAL(22, 2))) AS STRING))",
    ),
    (
        "clamp_quantity(quantity INT, delta INT DEFAULT 1)",
        "INT",
        "CASE WHEN quantity IS NOT NULL THEN cast(greatest(1L, least(99L, cast(quantity AS BIGINT) + delta)) AS INT) END",
    ),
]


def register_functions(spark: SparkSession) -> None:
    """Make the functions known to the SQL of this session."""
    for signature, returns, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {returns} RETURN {body}")

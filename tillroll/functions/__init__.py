"""Column expressions shared by the operators: text keys and labels, money,
dates and hashing.  All are built-in Spark functions, so they run inside
whole-stage code generation."""

from tillroll.functions.dates import elapsed_whole_days, order_date_fields
from tillroll.functions.money import clamp_quantity, format_money, mean_of
from tillroll.functions.text import (
    blank_to_null,
    credential_hash,
    email_from_name,
    is_blank,
    name_key,
    payment_label,
    preference_type_label,
    preference_value_label,
)

__all__ = [
    "blank_to_null",
    "clamp_quantity",
    "credential_hash",
    "elapsed_whole_days",
    "email_from_name",
    "format_money",
    "is_blank",
    "mean_of",
    "name_key",
    "order_date_fields",
    "payment_label",
    "preference_type_label",
    "preference_value_label",
]

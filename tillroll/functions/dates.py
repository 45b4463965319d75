"""Date and time expressions over zone-less order times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def elapsed_whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero (47 hours is 1)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def as_date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def order_date_fields(orders: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Calendar day, text forms, the day a week earlier and whole days to ``as_of``."""
    ts = F.col("order_date")
    return orders.select(
        "order_id",
        day_of(ts).alias("order_day"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("order_text"),
        F.date_format(ts, "M/d/yyyy").alias("us_date"),
        F.date_sub(day_of(ts), 7).alias("week_before"),
        elapsed_whole_days(ts, as_timestamp_literal(as_of)).alias("elapsed_days"),
    )

"""Money and quantity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_of(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Exact decimal sum divided by a count, as a double; NULL when the count is 0.

    ``avg(decimal)`` would round to the decimal scale, and ``/ 0`` raises under
    ANSI mode, hence the explicit division.
    """
    return F.try_divide(_col(total).cast("double"), _col(count))


def format_money(c: ColumnOrName) -> Column:
    """'$' and exactly two decimals, no grouping; NULL shows as '$0.00'."""
    amount = F.coalesce(_col(c).cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
    return F.concat(F.lit("$"), amount.cast("string"))


def clamp_quantity(c: ColumnOrName, delta: int = 1) -> Column:
    """Step a quantity by ``delta`` and keep it within 1..99; NULL stays NULL."""
    # least/greatest skip NULLs, so NULL is kept explicitly.
    q = _col(c)
    stepped = q.cast("bigint") + F.lit(delta).cast("bigint")
    bounded = F.greatest(F.lit(1).cast("bigint"), F.least(F.lit(99).cast("bigint"), stepped))
    return F.when(q.isNotNull(), bounded).cast("int")

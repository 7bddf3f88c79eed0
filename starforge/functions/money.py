"""Money expressions: exact decimal arithmetic, rounded half up once at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Wide working precision for unrounded intermediate amounts.
WORK = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Round half up to cents and type as decimal(18,2)."""
    return F.round(_col(c).cast(WORK), 2).cast(MONEY)


def mean_money(total, count) -> Column:
    """An exact mean of amounts in whole cents, rounded half up once; null when ``count`` is 0."""
    n = _col(count).cast("decimal(20,0)")
    halves = (F.abs(_col(total)) * 200).cast("decimal(37,0)") + n
    cents = ((halves - halves % (n * 2)) / F.when(n > 0, n * 2)).cast("decimal(20,0)")
    return (F.when(_col(total) < 0, -cents).otherwise(cents) / 100).cast(MONEY)


def exact(c) -> Column:
    """An amount in the wide working decimal."""
    return _col(c).cast(WORK)


def fraction(c, scale: int = 6) -> Column:
    """A double fraction such as a discount or tax rate as an exact decimal."""
    return _col(c).cast(f"decimal(18,{scale})")


def line_value(quantity, price) -> Column:
    """quantity x unit price, exact; null when the price is null."""
    return (_col(quantity).cast("decimal(10,0)") * _col(price).cast("decimal(12,2)")).cast(WORK)

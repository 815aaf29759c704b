"""Value checks and the ordering key used to pick first and last readings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How far order keys of neighbouring seconds lie apart.
SECOND = Decimal(1 << 64)



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wide(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def is_usable(value="value") -> Column:
    """True for a non-null, finite measurement."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def order_key(ts="ts", id_="id") -> Column:
    """``ts * 2^64 + id``: one decimal that sorts like the pair ``(ts, id)``.

    Readings are ordered by measurement second and, within a second, by id. A
    single number keeps min/max/min_by/max_by in hash aggregates, which a struct
    would not, and holds any 64-bit id.
    """
    return (_wide(_col(ts)) * F.lit(SECOND) + _wide(_col(id_))).cast("decimal(38,0)")


def order_key_ts(key) -> Column:
    """The ``ts`` packed into an :func:`order_key`."""
    return F.call_function("div", _col(key) + F.lit(SECOND / 2), F.lit(SECOND)).cast("bigint")


def order_key_id(key) -> Column:
    """The ``id`` packed into an :func:`order_key`."""
    return (_col(key) - _wide(order_key_ts(key)) * F.lit(SECOND)).cast("bigint")

"""Parsers for numbers typed as text: ids, counts, quantities and money.

Every parser returns null for text it cannot read instead of failing the job,
so one bad field never stops a load.  Numbers are read as decimals, because a
cast to double also accepts forms such as ``1d`` or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col, blank_if_null, strip_text

MONEY = "decimal(18,2)"
_WIDE_DECIMAL = "decimal(38,18)"
_DIGITS = r"^[0-9]{1,18}\z"


def parse_decimal(c: Column | str, type_: str = _WIDE_DECIMAL) -> Column:
    """Read trimmed decimal text (sign, point and exponent allowed) as ``type_``."""
    return strip_text(blank_if_null(c)).try_cast(type_)


def coerce_int(c: Column | str) -> Column:
    """Whole-number text as a bigint: ``7``, ``3.0`` and ``1e2`` read; ``2.7`` is null."""
    text = blank_if_null(c)
    n = parse_decimal(c)
    # Most ids are plain digits, which need no decimal.
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint")).when(n == F.floor(n), n.try_cast("bigint"))


def default_quantity(c: Column | str, default: int = 1) -> Column:
    """A quantity truncated toward zero; unreadable or empty text gives ``default``."""
    return F.coalesce(parse_decimal(c).try_cast("bigint"), F.lit(default).cast("bigint"))


def round_money(c: Column | str) -> Column:
    """Money text rounded half away from zero to cents; junk, commas and ``inf`` give null."""
    return parse_decimal(c, MONEY)


def line_value(price: Column | str, quantity: Column | str) -> Column:
    """Unit price times quantity, held at cents; null when the price is null."""
    return (_col(price) * _col(quantity)).try_cast(MONEY)

"""Phone normalisation: E.164 for numbers that fit a national rule, else digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col, blank_if_null

# Default national rule: Indian mobile numbers, optionally written with the
# country code 91 (with or without '+') or a trunk prefix 0.
INDIA_MOBILE = r"^(\+91|91|0)?([6-9][0-9]{9})$"
INDIA_CODE = "+91"
MIN_DIGITS = 8


def normalize_phone_digits(c: Column | str, min_digits: int = MIN_DIGITS) -> Column:
    """ASCII digits only, so ``+`` is lost; null when fewer than ``min_digits`` remain."""
    d = F.regexp_replace(blank_if_null(c), "[^0-9]", "")
    return F.when(F.length(d) >= min_digits, d)


def normalize_phone_e164(
    c: Column | str,
    pattern: str = INDIA_MOBILE,
    country_code: str = INDIA_CODE,
    min_digits: int = MIN_DIGITS,
) -> Column:
    """E.164 form when the digits and ``+`` match ``pattern``, else the digit fallback.

    ``pattern`` must capture the national number as its second group.  Numbers
    in scientific notation are not repaired: ``9.18196E+11`` keeps its digits.
    """
    kept = F.regexp_replace(blank_if_null(c), r"[^0-9+]", "")
    national = F.regexp_extract(kept, pattern, 2)
    return F.when(kept.rlike(pattern), F.concat(F.lit(country_code), national)).otherwise(
        normalize_phone_digits(_col(c), min_digits)
    )

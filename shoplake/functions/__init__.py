"""``Column -> Column`` parsers and normalisers used by the cleaning jobs."""

from shoplake.functions.dates import month_label, parse_timestamp
from shoplake.functions.numbers import (
    MONEY,
    coerce_int,
    default_quantity,
    line_value,
    parse_decimal,
    round_money,
)
from shoplake.functions.phone import normalize_phone_digits, normalize_phone_e164
from shoplake.functions.text import (
    WHITE_SPACE,
    blank_if_null,
    normalize_email,
    strip_text,
    title_case,
)

__all__ = [
    "MONEY",
    "WHITE_SPACE",
    "blank_if_null",
    "coerce_int",
    "default_quantity",
    "line_value",
    "month_label",
    "normalize_email",
    "normalize_phone_digits",
    "normalize_phone_e164",
    "parse_decimal",
    "parse_timestamp",
    "round_money",
    "strip_text",
    "title_case",
]

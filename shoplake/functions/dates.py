"""Date and time parsing for exported text.

Supported forms, tried in this order:

* ``NN-NN-YYYY``: read month-first when that is a real date
  (``01-05-2024`` is 5 January), otherwise day-first (``30-05-2025``);
  ``day_first=True`` always reads day-first.
* ISO 8601 dates and date-times, with ``T`` or a space, optional fraction and
  an optional ``Z``, ``+hh:mm`` or ``+hhmm`` offset.  Times without an offset are UTC.

Anything else, including impossible dates such as ``31-02-2024``, is null.
The session time zone must be UTC (see :func:`shoplake.session.prepare_session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import blank_if_null, strip_text

NUMERIC_DATE = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    # A cast reads an impossible date much faster than a parser with a pattern.
    return F.concat_ws("-", year, month, day).try_cast("timestamp")


def parse_timestamp(c: Column | str, day_first: bool = False) -> Column:
    """Parse exported date or date-time text into a UTC timestamp, or null."""
    s = strip_text(blank_if_null(c))
    a = F.regexp_extract(s, NUMERIC_DATE, 1)
    b = F.regexp_extract(s, NUMERIC_DATE, 2)
    y = F.regexp_extract(s, NUMERIC_DATE, 3)
    day_first_value = _calendar_date(y, b, a)
    if day_first:
        numeric = day_first_value
    else:
        numeric = F.coalesce(_calendar_date(y, a, b), day_first_value)
    # Spark reads six fraction digits and offsets with a colon.
    iso = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]{6})[0-9]+", "$1"), r"(:.*[+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return (
        F.when(s.rlike(NUMERIC_DATE), numeric)
        .when(s.rlike(ISO_DATE_TIME), iso.try_cast("timestamp"))
    )


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(ts, "yyyy-MM")

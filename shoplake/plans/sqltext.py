"""SQL text for the reference queries that tests run on DuckDB.

Each helper returns a DuckDB expression that states one cleaning rule the way
the matching ``shoplake.functions`` column does, so the reference SQL of a
query reads as the rules themselves.  DuckDB differs from Spark in a few
places, handled here: ``regexp_replace`` needs the ``'g'`` flag, a cast to
bigint rounds instead of truncating, and time-zone offsets are applied by hand
so the result does not depend on the connection's time zone.
"""

from __future__ import annotations

from shoplake.functions.dates import ISO_DATE_TIME, NUMERIC_DATE
from shoplake.functions.phone import INDIA_CODE, INDIA_MOBILE, MIN_DIGITS
from shoplake.functions.text import WHITE_SPACE


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def blank(x: str) -> str:
    return f"coalesce({x}, '')"


def strip(x: str) -> str:
    pattern = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
    return f"regexp_replace({x}, {lit(pattern)}, '', 'g')"


def decimal(x: str, type_: str = "decimal(38,18)") -> str:
    return f"try_cast({strip(blank(x))} as {type_})"


def whole_number(x: str) -> str:
    n = decimal(x)
    return f"(case when {n} = floor({n}) then try_cast({n} as bigint) end)"


def quantity(x: str) -> str:
    return f"coalesce(try_cast(trunc({decimal(x)}) as bigint), 1)"


def money(x: str) -> str:
    return decimal(x, "decimal(18,2)")


def title(x: str) -> str:
    return (
        f"(case when {x} is not null then array_to_string(list_transform("
        f"regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), lambda w: case when "
        f"regexp_matches(w, '^\\p{{L}}') then upper(w[1]) || lower(w[2:]) else w end), '') end)"
    )


def email(x: str) -> str:
    return (
        f"(case when {blank(x)} <> '' then "
        f"regexp_replace(lower({blank(x)}), {lit(WHITE_SPACE + '+')}, '', 'g') end)"
    )


def phone(x: str) -> str:
    kept = f"regexp_replace({blank(x)}, '[^0-9+]', '', 'g')"
    digits = f"regexp_replace({blank(x)}, '[^0-9]', '', 'g')"
    return (
        f"(case when regexp_matches({kept}, {lit(INDIA_MOBILE)}) then "
        f"{lit(INDIA_CODE)} || regexp_extract({kept}, {lit(INDIA_MOBILE)}, 2) "
        f"when length({digits}) >= {MIN_DIGITS} then {digits} end)"
    )


def timestamp(x: str) -> str:
    s = strip(blank(x))
    a = f"regexp_extract({s}, {lit(NUMERIC_DATE)}, 1)"
    b = f"regexp_extract({s}, {lit(NUMERIC_DATE)}, 2)"
    y = f"regexp_extract({s}, {lit(NUMERIC_DATE)}, 3)"
    month_first = f"try_strptime({y} || '-' || {a} || '-' || {b}, '%Y-%m-%d')"
    day_first = f"try_strptime({y} || '-' || {b} || '-' || {a}, '%Y-%m-%d')"
    offset = (
        f"(case when regexp_matches({s}, '[+-][0-9]{{2}}:[0-9]{{2}}$') then "
        f"(case when substr({s}, -6, 1) = '-' then -1 else 1 end) * "
        f"(cast(substr({s}, -5, 2) as integer) * 60 + cast(substr({s}, -2, 2) as integer)) "
        f"else 0 end)"
    )
    local = f"try_cast(regexp_replace({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') as timestamp)"
    return (
        f"(case when regexp_matches({s}, {lit(NUMERIC_DATE)}) then "
        f"coalesce({month_first}, {day_first}) "
        f"when regexp_matches({s}, {lit(ISO_DATE_TIME)}) then {local} - to_minutes({offset}) end)"
    )

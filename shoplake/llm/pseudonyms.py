"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass validation are replaced by others of the same
format, using a keyed Feistel permutation of all values of that format.  The
permutation is one-to-one, so equal values stay equal across documents and
different values stay different, and whoever holds the key can undo it.

=================  ==========================================================
Payment cards      13-19 digits with a valid check digit; the new number has one too
Phone numbers      national and international forms; country code kept, the last ten digits permuted
IPv4 addresses     octets up to 255, permuted as 32 bits
Social security    ``ddd-dd-dddd``, nine digits permuted
Dates              real days from 1900 to 2099 (``yyyy-mm-dd``, ``dd/mm/yyyy``, ``mm/dd/yyyy``)
E-mail addresses   name and domain replaced by keyed hashes
Secrets            long hexadecimal strings replaced by keyed hashes
=================  ==========================================================

Digit runs that fail validation are left alone.  All steps are SQL
expressions on the row's own text.  A null text stays null.

Ten digits in one piece are taken for a phone number if they begin like one (2 to
9), unless a word before them names another kind of number (:data:`NOT_PHONES`).
``nn/nn/yyyy`` is read day-first where that is a real date, otherwise month-first.

A card often has other numbers beside it, such as a security code or an expiry
date.  So all numbers in a row are read together: cards in their usual groups
are taken first, then longer or looser ones, and what is left is searched for
the other kinds.  Undoing can misread a card only where its new digits and a
number beside it happen to form another valid card.
"""

from __future__ import annotations

import calendar
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import bind

ROUNDS = 8
FIRST_DAY = "1900-01-01"
DAYS = (250, 292)  # 73,000 days
# Days of a common year that can only be read month-first, and the years with a 29 February.
MONTH_FIRST_DAYS = [
    f"{month:02d}/{day:02d}" for month in range(1, 13) for day in range(13, calendar.monthrange(1900, month)[1] + 1)
]
LEAP_YEARS = [str(year) for year in range(1900, 2100) if calendar.isleap(year)]

_EDGE = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
EMAIL = r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}"
HEX = r"[0-9a-fA-F]{32,}+"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
SLASH_DATE = r"\d{2}/\d{2}/\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
# Numbers named by these words stay, also with "number", "no." or "id" in between.
NOT_PHONES = "order|invoice|ticket|account|item|product|tracking|reference|ref|serial|isbn|id"
_UNNAMED = rf"(?<!(?i:{NOT_PHONES})(?i: number| no\.?| id)?[ :#]{{0,3}})(?<!#)"
# The usual groups come first, so that a number standing behind is not drawn in.
PHONE = (
    r"(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}"
    r"|\+\d{10,15}|\+\d{1,3}[ .\-]?\d{5}[ .\-]?\d{5}|\+\d{1,3} \d{2} \d{4} \d{4}|\+\d{1,3} \d{4} \d{6}"
    r"|\+\d(?:[ .\-]?\d){9,14}"
    rf"|{_UNNAMED}[2-9]\d{{9}}"
)
# Numbers in a row, 13 digits or more, up to one that begins an address, a date or an e-mail.
NUMBERS = r"(?=\d(?:[ \-]?\d){12})\d++(?:[ \-]\d++(?![\p{L}\p{N}_@]|[./]\d{1,3}[./]\d))*+"
USUAL_CARD = r"^(?:\d{13,19}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4}-\d{6}-\d{4,5})$"
# In lists of small numbers, one stretch in ten has a valid check digit by chance.
LOOSE_CARD = r"^\d{3,}(?:-\d{3,})*(?:-\d+)?$"
MOST_DIGITS = 19
_OTHERS = rf"{HEX}|{ADDRESS}|{ISO_DATE}|{SLASH_DATE}|{SOCIAL}|{PHONE}"
NO_CARD = rf"{EMAIL}|{_EDGE}(?=[0-9a-fA-F+(])(?:{_OTHERS}){_END}"
ANY = rf"{EMAIL}|{_EDGE}(?=[0-9a-fA-F+(])(?:{_OTHERS}|{NUMBERS}){_END}"


def _keyed(key: str, kind: str, *parts: Column) -> Column:
    """Hexadecimal digest of ``parts`` under ``key``, separate for each kind of value."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts], F.lit(key)), 256)


def feistel(value: Column, left: int, right: int, key: str, kind: str, undo: bool = False) -> Column:
    """Permute ``value`` within ``0 .. left * right - 1``.

    Rounds add a keyed hash of one half to the other, in turn.  ``undo``
    runs them backwards.
    """
    start = F.struct(F.floor(value / right).cast("long").alias("l"), F.pmod(value, F.lit(right)).cast("long").alias("r"))

    def step(state: Column, i: Column) -> Column:
        odd = F.pmod(i, F.lit(2)) == 1
        digest = F.substring(_keyed(key, kind, i, F.when(odd, state["r"]).otherwise(state["l"])), 1, 14)
        shift = F.conv(digest, 16, 10).cast("long") * (-1 if undo else 1)
        return F.struct(
            F.when(odd, F.pmod(state["l"] + shift, F.lit(left))).otherwise(state["l"]).alias("l"),
            F.when(odd, state["r"]).otherwise(F.pmod(state["r"] + shift, F.lit(right))).alias("r"),
        )

    order = range(ROUNDS, 0, -1) if undo else range(1, ROUNDS + 1)
    return F.aggregate(F.array(*[F.lit(i) for i in order]), start, step, lambda s: s["l"] * right + s["r"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permute_digits(digits: Column, n: int, key: str, kind: str, undo: bool) -> Column:
    moved = feistel(digits.cast("long"), 10 ** (n // 2), 10 ** (n - n // 2), key, kind, undo)
    return F.lpad(moved.cast("string"), n, "0")


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    return F.aggregate(
        F.split(form, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda s, c: F.when(
            c.rlike(r"^\d$"),
            F.struct(F.concat(s["text"], F.substr(digits, s["at"], F.lit(1))).alias("text"), (s["at"] + 1).alias("at")),
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at"))),
        lambda s: s["text"],
    )


def check_sum(digits: Column) -> Column:
    """Luhn sum: every second digit from the right counts double, less nine above nine."""

    def add(total: Column, digit: Column, from_right: Column) -> Column:
        double = digit * 2
        return total + F.when(F.pmod(from_right, F.lit(2)) == 0, digit).when(double > 9, double - 9).otherwise(double)

    reversed_digits = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(F.filter(reversed_digits, lambda x: x["d"].isNotNull()), F.lit(0), lambda t, x: add(t, x["d"], x["i"]))


def _card(found: Column, key: str, undo: bool) -> Column:
    def replace(digits: Column) -> Column:
        new = F.lit(None).cast("string")
        for n in range(13, 20):
            body = _permute_digits(F.substr(digits, F.lit(1), F.lit(n - 1)), n - 1, key, "card", undo)
            new = F.when(F.length(digits) == n, body).otherwise(new)
        last = bind(new, lambda b: F.concat(b, F.pmod(-check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(F.pmod(check_sum(digits), F.lit(10)) == 0, _refill(found, last)).otherwise(found)

    return bind(_digits(found), replace)


def _card_groups(groups: Column, start: Column, fits: Callable[[Column, Column], Column]) -> Column:
    """How many of ``groups`` from ``start`` on make the longest valid card that ``fits(form, count)``; 0 if none."""

    def valid(after: Column, n: Column) -> Column:
        def test(form: Column) -> Column:
            digits = _digits(form)
            return F.when(F.length(digits).between(13, MOST_DIGITS) & fits(form, n), F.pmod(check_sum(digits), F.lit(10)) == 0)

        return F.coalesce(bind(F.array_join(F.slice(after, F.lit(1), n), "-"), test), F.lit(False))

    def longest(after: Column) -> Column:
        return F.array_max(F.filter(F.sequence(F.lit(1), F.size(after)), lambda n: valid(after, n)))

    return F.coalesce(bind(F.slice(groups, start + 1, F.lit(MOST_DIGITS)), longest), F.lit(0))


def _cut_at_cards(numbers: Column) -> Column:
    """``numbers`` in pieces: what stands before a card, the card, and so on, ending with the rest."""

    def cut(parts: Column, groups: Column, usual: Column) -> Column:
        def loose(i: Column) -> Column:
            free = lambda n: ~F.exists(F.slice(usual, i + 1, n), lambda u: u > 0)
            whole = lambda n: (i == 0) & (n == F.size(groups))
            return _card_groups(groups, i, lambda form, n: (form.rlike(LOOSE_CARD) | whole(n)) & free(n))

        def step(state: Column, i: Column) -> Column:
            def add(n: Column) -> Column:
                pieces = F.array(*[F.array_join(F.slice(parts, a + 1, b), "") for a, b in ((state["end"], i - state["end"]), (i, n))])
                return F.when(n == 0, state).otherwise(
                    F.struct((i + n).alias("end"), F.concat(state["pieces"], pieces).alias("pieces"))
                )

            here = F.element_at(usual, i + 1)
            return F.when(i < state["end"], state).otherwise(bind(F.when(here > 0, here).otherwise(loose(i)), add))

        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("pieces"))
        rest = lambda s: F.array(F.array_join(F.slice(parts, s["end"] + 1, F.size(parts)), ""))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1), start, step, lambda s: F.concat(s["pieces"], rest(s)))

    def with_groups(parts: Column) -> Column:
        def with_usual(groups: Column) -> Column:
            usual = F.transform(groups, lambda _, i: _card_groups(groups, i, lambda form, n: form.rlike(USUAL_CARD)))
            return bind(usual, lambda u: cut(parts, groups, u))

        return bind(F.transform(parts, _digits), with_usual)

    return bind(F.regexp_extract_all(numbers, F.lit(r"[ \-]?\d+"), 0), with_groups)


def _numbers(found: Column, key: str, undo: bool) -> Column:
    """Numbers in a row with the cards among them replaced, and other personal data between the cards."""

    def piece(text: Column, i: Column) -> Column:
        return F.when(F.pmod(i, F.lit(2)) == 1, _card(text, key, undo)).otherwise(_rebuilt(text, NO_CARD, lambda m: _other(m, key, undo)))

    return F.array_join(F.transform(_cut_at_cards(found), piece), "")


def _phone(found: Column, key: str, undo: bool) -> Column:
    """Permute the last ten digits; numbers that begin with 0 or 1 stay apart from the others, in every form."""

    def replace(digits: Column) -> Column:
        country = F.substr(digits, F.lit(1), F.length(digits) - 10)
        number = F.substr(digits, F.length(digits) - 9).cast("long")
        low = 2 * 10**9
        moved = bind(
            number,
            lambda n: F.when(n < low, feistel(n, 20_000, 100_000, key, "phone", undo)).otherwise(
                feistel(n - low, 80_000, 100_000, key, "phone", undo) + low
            ),
        )
        return _refill(found, F.concat(country, F.lpad(moved.cast("string"), 10, "0")))

    return bind(_digits(found), replace)


def _address(found: Column, key: str, undo: bool) -> Column:
    def replace(octets: Column) -> Column:
        number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
        text = bind(
            feistel(number, 1 << 16, 1 << 16, key, "address", undo),
            lambda n: F.concat_ws(".", *[F.pmod(F.shiftright(n, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]),
        )
        return F.when(F.array_max(octets) <= 255, text).otherwise(found)

    return bind(F.transform(F.split(found, r"\."), lambda o: o.cast("long")), replace)


def _date(found: Column, form: str, key: str, undo: bool) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def replace(day: Column) -> Column:
        moved = F.date_add(first, feistel(day, *DAYS, key, "date", undo).cast("int"))
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(moved, form)).otherwise(found)

    parsed = F.try_to_timestamp(found, F.lit(form)).cast("date")
    return bind(F.date_diff(parsed, first).cast("long"), replace)


def _month_first_date(found: Column, key: str, undo: bool) -> Column:
    """Permute dates that can't be read day-first among themselves, 29 February only by its year."""
    days, leap_years = (F.split(F.lit(" ".join(values)), " ") for values in (MONTH_FIRST_DAYS, LEAP_YEARS))
    day, year = F.substring(found, 1, 5), F.substring(found, 7, 4)
    n = len(MONTH_FIRST_DAYS)
    moved = bind(
        feistel((year.cast("long") - 1900) * n + F.array_position(days, day) - 1, 200, n, key, "month-first", undo),
        lambda m: F.concat_ws("/", F.get(days, F.pmod(m, F.lit(n)).cast("int")), (F.floor(m / n) + 1900).cast("string")),
    )
    leap = feistel(F.array_position(leap_years, year) - 1, 7, len(LEAP_YEARS) // 7, key, "leap-year", undo)
    return (
        F.when(F.array_contains(days, day) & year.between("1900", "2099"), moved)
        .when((day == "02/29") & F.array_contains(leap_years, year), F.concat(F.lit("02/29/"), F.get(leap_years, leap.cast("int"))))
        .otherwise(found)
    )


def _rebuilt(text: Column, pattern: str, replace: Callable[[Column], Column]) -> Column:
    """``text`` cut at all matches of ``pattern`` once and joined again with the matches replaced."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), replace)
    between = F.split(text, pattern, -1)
    return F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _other(found: Column, key: str, undo: bool, otherwise: Column | None = None) -> Column:
    """The replacement of one match of :data:`NO_CARD`, or ``otherwise``."""
    domain = F.concat(F.substring(_keyed(key, "domain", F.lower(F.substring_index(found, "@", -1))), 1, 8), F.lit(".example"))
    email = F.concat(F.lit("u"), F.substring(_keyed(key, "email", F.lower(found)), 1, 12), F.lit("@"), domain)
    secret = F.substr(F.repeat(_keyed(key, "secret", found), F.ceil(F.length(found) / 64).cast("int")), F.lit(1), F.length(found))
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    social = _refill(found, _permute_digits(_digits(found), 9, key, "social", undo))
    return (
        F.when(found.contains("@"), found if undo else email)
        .when(whole(HEX), found if undo else secret)
        .when(whole(ADDRESS), _address(found, key, undo))
        .when(whole(ISO_DATE), _date(found, "yyyy-MM-dd", key, undo))
        .when(whole(SLASH_DATE) & (F.substring(found, 4, 2) <= "12"), _date(found, "dd/MM/yyyy", key, undo))
        .when(whole(SLASH_DATE), _month_first_date(found, key, undo))
        .when(whole(SOCIAL), social)
        .when(whole(PHONE), _phone(found, key, undo))
        .otherwise(found if otherwise is None else otherwise)
    )


def pseudonym(found: Column, key: str, undo: bool = False) -> Column:
    """The replacement of one match of :data:`ANY`; hashes cannot be undone and stay."""
    return _other(found, key, undo, _numbers(found, key, undo))


def replace_personal_data(documents: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """``documents`` with pseudonyms in ``text``; every row and column stays."""
    text = F.col("text")
    rebuilt = _rebuilt(text, ANY, lambda m: pseudonym(m, key, undo))
    return documents.withColumn("text", F.when(text.rlike(r"[0-9@]|[a-fA-F]{32}"), rebuilt).otherwise(text))

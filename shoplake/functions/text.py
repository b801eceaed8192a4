"""Text normalisers: white-space stripping, title case and e-mail keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as one regular-expression class that
# Java and RE2 both read the same way.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_EDGE_SPACE = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"
_LETTER_OR_OTHER_RUN = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: Column | str) -> Column:
    """Read a missing field as the empty text, as a CSV export would hold it."""
    return F.coalesce(_col(c), F.lit(""))


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too).

    ``trim`` only removes the space character, so names padded with tabs or
    line breaks need this instead.
    """
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    A run restarts after any non-letter, so ``o'neil`` becomes ``O'Neil`` and
    ``h&m`` becomes ``H&M``.  Nothing is trimmed.  ``initcap`` only splits on
    spaces, hence the split into letter and non-letter runs.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_LETTER_OR_OTHER_RUN), 1)
    cased = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ).otherwise(w),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def normalize_email(c: Column | str) -> Column:
    """E-mail key: empty gives null, otherwise lower case without any white space.

    A value of only white space becomes ``''``, which is a key of its own.  No
    validation is done.
    """
    e = blank_if_null(c)
    return F.when(e != "", F.regexp_replace(F.lower(e), f"{WHITE_SPACE}+", ""))

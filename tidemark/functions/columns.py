"""Column expressions shared by the cleaning and feature operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DAY_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
ISO_DAY_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space characters of a regular expression's \s.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included
    (``trim`` without characters only removes spaces)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def clean_ticker(c: str | Column) -> Column:
    """Upper-cased, stripped ticker; blank becomes null."""
    s = F.upper(strip_space(c))
    return F.when(s != "", s)


def index_symbol_to_ticker(c: str | Column) -> Column:
    """Index list symbols write class shares with a dot (``ABCD.B``), the
    feeds with a dash (``ABCD-B``)."""
    return F.translate(clean_ticker(c), ".", "-")


def member_ticker(member: str | Column) -> Column:
    """Ticker named by an archive member path: the file name without folder
    and extension, upper-cased."""
    return F.upper(F.regexp_extract(col(member), r"([^/]+?)(\.[^./]*)?$", 1))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def parse_decimal(c: str | Column) -> Column:
    """Text written as a plain decimal number as a double; anything else
    (empty, NaN, null, ``-``, thousands separators) is null."""
    s = strip_space(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def written_day(c: str | Column) -> Column:
    """The calendar day written at the start of a date text, ignoring any
    time or offset that follows; other text is null."""
    return F.try_to_date(F.regexp_extract(col(c), ISO_DAY_PREFIX, 1), "yyyy-MM-dd")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_day_of_text(c: str | Column) -> Column:
    """UTC calendar day of a timestamp text. Offsets, ``UTC`` and ``Z``
    suffixes are converted; a bare ``yyyy-MM-dd`` is that day; text that
    does not parse is null."""
    s = strip_space(c)
    return (F.when(s.rlike(ISO_DAY_ONLY), F.try_to_date(s, "yyyy-MM-dd"))
            .otherwise(utc_day(F.try_to_timestamp(s))))


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is zero or either side is null."""
    return F.try_divide(col(a), col(b))


def blank_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(x != "", x)

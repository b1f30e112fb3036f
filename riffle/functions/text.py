"""Parsing of lab text into typed values, and calendar labels.

All functions take and return :class:`pyspark.sql.Column` and compile to
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal: optional sign, digits with optional fraction (or a
# leading point), optional exponent.  Hex, 'Inf', 'NaN', thousands separators
# and type suffixes such as '1f' are not numbers here.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A sampling day at the start of the text: four-digit year, '-' or '/', a one-
# or two-digit month, the same separator, a one- or two-digit day, then the end
# or a non-digit (a time or an offset, which is ignored).
_DAY_PREFIX = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(?![0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Each helper names its input once: nested calls would otherwise multiply it
# until the generated code is too large to compile.


def _drop_first(c: Column, char: str) -> Column:
    return F.array_join(F.split(c, char, 2), "")


def strip_qualifiers(c: Column | str) -> Column:
    """Remove the first '>' and then the first '<' of a result text.

    A censored result such as '<1' or '>2419.6' becomes its detection limit.
    Everything else, blanks included, is kept; null stays null.
    """
    return _drop_first(_drop_first(_col(c), ">"), "<")


# White space trimmed around a number before it is read.
_WHITE_SPACE = " \t\n\r\f\u000b"


def parse_value(c: Column | str) -> Column:
    """Read text as a finite double after trimming white space, else null."""
    trimmed = F.btrim(_col(c), F.lit(_WHITE_SPACE))
    number = F.regexp_extract(trimmed, _DECIMAL, 0).try_cast("double")
    # A huge exponent overflows to infinity, which is not a finite number.
    return F.when(F.abs(number) < float("inf"), number)


def parse_sample_date(c: Column | str) -> Column:
    """Read the sampling day from the start of a date text, else null.

    Accepts 'yyyy-M-d' and 'yyyy/M/d' with one- or two-digit month and day,
    followed by nothing or by any non-digit text (a time, an offset) that is
    ignored without shifting the day.  Impossible days such as Feb 30 are null.
    """
    prefix = F.regexp_extract(_col(c), _DAY_PREFIX, 0)
    # Spark's date cast reads 'yyyy-M-d' with one- or two-digit parts and
    # yields null (under try_cast) for no text and for days that do not exist.
    return F.translate(prefix, "/", "-").try_cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def month_label(c: Column | str) -> Column:
    """Month-start label of a date on a monthly chart axis, 'MM/dd/yy'."""
    return F.date_format(month_start(c), "MM/dd/yy")


def water_year(c: Column | str) -> Column:
    """Water year of a date: October to December count toward the next year."""
    c = _col(c)
    return (F.year(c) + F.when(F.month(c) >= 10, 1).otherwise(0)).cast("int")

"""Strict parsing of exported text into typed values.

Every function returns a ``Column`` and yields NULL instead of failing, so a
bad value can be routed to a rejects table rather than stopping a job. The
rules are deliberately exact: the feeds are messy and a lenient parser would
silently accept values the warehouse schema does not allow. All of them are
built-in expressions, so they stay inside whole-stage code generation and do
not depend on the session's ANSI or time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value of a 32-bit signed integer, the width of the warehouse's INT columns.
INT_MAX = 2147483647

# Integer text: optional spaces or tabs around an optional sign and ASCII digits.
# Patterns end with \z (end of input): $ would also accept a trailing newline.
INT_TEXT = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
# A calendar date written exactly as yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A timestamp written exactly as yyyy-MM-dd HH:mm:ss (fields at fixed positions).
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
# Start position and width of year, month, day, hour, minute and second in that text.
TIMESTAMP_FIELDS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
# Characters removed from both ends of free text: all Unicode white space.
WHITE_SPACE = " \t\n\r\f\u000b\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit_run_int(c: Column | str) -> Column:
    """The first run of ASCII digits in ``c`` as an int.

    ``A1042``, ``1042``, ``AGT-1042`` and ``A001042`` all give 1042 (leading
    zeros drop); ``X12-34`` gives 12. NULL when the text holds no digit or the
    number does not fit in an int.
    """
    # The run holds only ASCII digits, so an int cast can fail only by
    # overflow (or on an empty run), and try_cast turns both into NULL.
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("int")


def strict_int(c: Column | str) -> Column:
    """Integer text (optional surrounding spaces or tabs, optional sign, ASCII
    digits) as an int; NULL for anything else, including ``312.0``, ``n/a``,
    empty text and values outside the int range."""
    text = _col(c)
    return F.when(text.rlike(INT_TEXT), F.btrim(text, F.lit(" \t")).try_cast("int"))


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly as ``yyyy-MM-dd``; else NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def strict_timestamp_ntz(c: Column | str) -> Column:
    """A valid wall-clock time written exactly as ``yyyy-MM-dd HH:mm:ss``, as a
    time-zone-free timestamp; else NULL (bad hours, days or leap days too)."""
    text = _col(c)
    parts = [text.substr(start, width).try_cast("int") for start, width in TIMESTAMP_FIELDS]
    return F.when(text.rlike(TIMESTAMP_TEXT), F.try_make_timestamp_ntz(*parts))


def trimmed_or_null(c: Column | str) -> Column:
    """Text with leading and trailing white space removed; empty becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(WHITE_SPACE)), F.lit(""))

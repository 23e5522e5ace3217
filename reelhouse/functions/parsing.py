"""Reading numbers and dates out of landed text, null when unreadable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import _col, collapse_spaces, unicode_trim

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# English month names as written in catalogue dates such as "September 25, 2021".
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June", "July", "August",
    "September", "October", "November", "December",
)
_DATE_PATTERN = r"^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}\z"


def _decimal_text(c) -> Column:
    text = unicode_trim(c)
    return F.when(text.rlike(_DECIMAL_PATTERN), text)


def read_whole_number(c) -> Column:
    """Text holding a whole decimal number (``2019``, ``2019.0``, ``2.019e3``) as bigint.

    Surrounding space separators are allowed; anything else, a fraction, a
    blank or null gives null.
    """
    text = _decimal_text(c)
    exact = text.try_cast("decimal(38,18)")
    approx = text.try_cast("double")
    whole = (exact == F.floor(exact)) & (approx == F.floor(approx))
    return F.when(whole, exact.try_cast("bigint"))


def read_rounded_integer(c) -> Column:
    """Text holding a decimal number as int, fractions rounded half away from zero."""
    exact = _decimal_text(c).try_cast("decimal(38,18)")
    return F.round(exact, 0).try_cast("int")


def read_integer(c) -> Column:
    """Alias of :func:`read_rounded_integer` for integer-valued fields."""
    return read_rounded_integer(c)


def parse_month_day_year(c) -> Column:
    """Parse ``Month d, yyyy`` (full English month name) into a date.

    Leading and trailing space separators are removed and inner runs count as
    one space.  Impossible days, abbreviated months, other layouts and null
    give null.
    """
    text = collapse_spaces(unicode_trim(c))
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "MMMM d, yyyy"))


def minutes_from_duration(c) -> Column:
    """Runtime in minutes from text such as ``90 min``.

    Only text containing ``min`` is read: every `` min`` is removed and the
    rest read as a number, so ``90min`` and ``90 mins`` stay null.
    """
    c = _col(c)
    return F.when(c.contains("min"), read_rounded_integer(F.replace(c, F.lit(" min"), F.lit(""))))


def seasons_from_duration(c) -> Column:
    """Number of seasons from text such as ``3 Seasons``: its first space-separated token."""
    c = _col(c)
    return F.when(c.contains("Season"), read_rounded_integer(F.split_part(c, F.lit(" "), F.lit(1))))

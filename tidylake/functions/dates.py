"""Date and time parsing.

A value that does not match gives NULL instead of failing the job under ANSI
mode. The accepted forms are strict: ``3/2019``, ``Mar 2019``, padded text,
date-times and impossible days such as ``2019-02-30`` do not parse, while
``May 2019`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of a crossing month, tried in this order: two-digit month and
# year, full English month name and year, and a full ISO date (which keeps its day).
MONTH_FORMS = ("MM/yyyy", "MMMM yyyy", "yyyy-MM-dd")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Full English month names, in calendar order.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

_MM_YYYY = r"^(0[1-9]|1[0-2])/([0-9]{4})\z"
_MONTH_YYYY = r"^(" + "|".join(MONTH_NAMES) + r") ([0-9]{4})\z"
_ISO = r"^([0-9]{4})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"


def _num(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def _month_form(c: Column, form: str) -> Column:
    # One shape test, then the fields are cut out by position and the date is
    # built directly. This is much cheaper than a formatter, which has to fail
    # (and throw) on every value of another form.
    if form == "MM/yyyy":
        y = _num(c, 4, 4)
        return F.when(c.rlike(_MM_YYYY) & (y >= 1), F.make_date(y, _num(c, 1, 2), F.lit(1)))
    if form == "MMMM yyyy":
        y = F.substring(c, -4, 4).try_cast("int")
        month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]),
                                 F.substring_index(c, " ", 1)).cast("int")
        return F.when(c.rlike(_MONTH_YYYY) & (y >= 1), F.make_date(y, month, F.lit(1)))
    if form == "yyyy-MM-dd":
        y, m, d = _num(c, 1, 4), _num(c, 6, 2), _num(c, 9, 2)
        last = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
        return F.when(c.rlike(_ISO) & (y >= 1),
                      F.when(d <= last, F.make_date(y, m, d)))
    return F.try_to_date(c, form)


def parse_month_or_day(c, forms=MONTH_FORMS) -> Column:
    """First successful parse among ``forms``; NULL when none matches.

    The three standard forms are matched exactly (two-digit month, full month
    name with its capital, real calendar day); other forms go to Spark's parser.
    """
    c = _col(c)
    return F.coalesce(*[_month_form(c, f) for f in forms])


def parse_iso_date(c) -> Column:
    """An exact ``yyyy-MM-dd`` calendar date, else NULL."""
    return _month_form(_col(c), "yyyy-MM-dd")


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_text(ts) -> Column:
    """Second-precision UTC text ending in ``Z``, as the run log stores it."""
    shifted = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def parse_utc_timestamp(c) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ``, with or without fractional seconds, or
    ``yyyy-MM-dd HH:mm:ss``; text without a zone is taken as UTC."""
    c = F.trim(_col(c))
    zoned = F.when(c.rlike(r"(Z|[+-]\d\d:?\d\d)$"), c).otherwise(F.concat(c, F.lit("Z")))
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d\d:?\d\d)?$")
    return F.when(ok, zoned.try_cast("timestamp"))


def lookback_start(as_of, days: int = 30) -> Column:
    """The first day of a trailing window of ``days`` days ending at ``as_of``."""
    return F.date_sub(F.to_date(F.lit(as_of) if isinstance(as_of, str) else as_of), days)

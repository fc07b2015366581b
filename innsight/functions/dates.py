"""Calendar expressions: date keys, week numbers, Italian names, day arithmetic.

All helpers are independent of the session time zone: UTC days are taken from
epoch seconds rather than from the session's local clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions._util import col

# Italian month names, January to December, as the reports print them.
MONTH_NAMES_IT = [
    "Gennaio", "Febbraio", "Marzo", "Aprile", "Maggio", "Giugno",
    "Luglio", "Agosto", "Settembre", "Ottobre", "Novembre", "Dicembre",
]
# Italian weekday names without accents, Monday to Sunday.
DAY_NAMES_IT = ["Lunedi", "Martedi", "Mercoledi", "Giovedi", "Venerdi", "Sabato", "Domenica"]

SECONDS_PER_DAY = 86400


def date_key(c) -> Column:
    """Date to its ``yyyyMMdd`` integer; NULL stays NULL."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def weekday_num(c) -> Column:
    """Monday = 1 to Sunday = 7."""
    return (F.weekday(col(c)) + 1).cast("int")


def week_of_year_monday(c) -> Column:
    """Week number 0-53 where week 1 starts on the year's first Monday.

    This is the ``%W`` week of C's ``strftime``, not the ISO week.
    """
    d = col(c)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def month_name_it(c) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_IT]), F.month(col(c)))


def day_name_it(c) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_IT]), F.weekday(col(c)) + 1)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def as_utc_epoch_seconds(moment: dt.datetime | str) -> int:
    """Epoch seconds of a naive-UTC or zone-aware instant given as datetime or ISO text."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp())


def days_from_instant(instant_epoch_seconds: int, d) -> Column:
    """Whole days from a fixed instant to the UTC midnight of date ``d``, truncated toward zero."""
    diff = F.unix_date(col(d)).cast("long") * SECONDS_PER_DAY - F.lit(instant_epoch_seconds)
    return F.call_function("div", diff, F.lit(SECONDS_PER_DAY)).cast("int")


def parse_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)

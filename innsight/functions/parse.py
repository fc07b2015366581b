"""Lenient parsers for the text columns of a PMS export.

The export writes dates day first and amounts with a decimal comma. The rules
follow how the original loader read them: dates are cut by position from the
untrimmed text, and numbers take the longest numeric prefix of the text.
Impossible dates become NULL instead of junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions._util import col

# Day at characters 1-2, month at 4-5, year at 7-10, any separators between them.
_DAY_FIRST_SHAPE = r"^[0-9]{2}.[0-9]{2}.[0-9]{4}"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Longest leading signed decimal number, optional leading spaces (as a SQL cast reads it).
_NUMBER_PREFIX = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"
_INTEGER_PREFIX = r"^\s*([+-]?[0-9]+)"
_WHOLE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def day_first_date(c) -> Column:
    """Positional ``dd?MM?yyyy`` text to a date.

    Day is characters 1-2, month 4-5 and year 7-10 of the untrimmed text, so any
    separator and a trailing time are accepted. NULL, blank text and anything
    that is not a real calendar date give NULL.
    """
    s = col(c)
    day = F.substring(s, 1, 2)
    month = F.substring(s, 4, 2)
    year = F.substring(s, 7, 4)
    iso = F.concat_ws("-", year, month, day)
    return F.when(s.rlike(_DAY_FIRST_SHAPE), iso.try_cast("date"))


def iso_prefix_date(c) -> Column:
    """First ten characters read as ``yyyy-MM-dd``; NULL unless a real date.

    Accepts a bare ISO date, a date-time or a date-time with a zone offset and
    keeps the date as written (no shift to UTC).
    """
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike(_ISO_DATE), head.try_cast("date"))


def decimal_comma_amount(c, precision: int = 18, scale: int = 6) -> Column:
    """Decimal-comma text to a decimal.

    Commas are read as points, then the longest leading signed number is taken;
    text with no numeric prefix is 0 and NULL stays NULL, as does a number too
    large for the type. A thousands separator therefore truncates: ``1.234,56``
    reads as 1.234.
    """
    s = F.replace(col(c), F.lit(","), F.lit("."))
    prefix = F.regexp_extract(s, _NUMBER_PREFIX, 1)
    return F.when(prefix == "", F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(
        prefix.try_cast(f"decimal({precision},{scale})")
    )


def leading_integer(c, null_as_zero: bool = False) -> Column:
    """Leading integer of the text (``3.0`` is 3); 0 when there is none.

    NULL stays NULL unless ``null_as_zero`` is set; an integer too large for the
    type is NULL.
    """
    prefix = F.regexp_extract(col(c), _INTEGER_PREFIX, 1)
    value = F.when(prefix == "", F.lit(0)).otherwise(prefix.try_cast("int"))
    return F.when(col(c).isNull(), F.lit(0)).otherwise(value) if null_as_zero else value


def is_plain_decimal_comma(c) -> Column:
    """True when the text, commas read as points, is wholly one signed decimal number."""
    s = F.replace(F.trim(col(c)), F.lit(","), F.lit("."))
    return F.coalesce(s.rlike(_WHOLE_NUMBER), F.lit(False))

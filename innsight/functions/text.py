"""Text cleaning expressions for raw property-management exports.

Every helper returns a Spark ``Column`` so the work stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions._util import col


def blank_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def default_label(c, default: str) -> Column:
    """Trimmed text, or ``default`` when the value is NULL or blank."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def is_blank(c) -> Column:
    """True when the value is NULL or only spaces."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))

"""Month/day/year date parsing, in a safe form (NULL on bad text) and a strict form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape a feed date must have once surrounding spaces are removed:
# 1-2 digit month, 1-2 digit day, 4-digit year, nothing else.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_safe(c: str | Column) -> Column:
    """Parse month/day/year text to a midnight ``timestamp_ntz``; NULL for anything invalid.

    Leading and trailing spaces are removed first.  Impossible days such as 2/30/2024,
    two-digit years, ISO dates, time suffixes and missing markers all give NULL.
    """
    text = F.trim(_col(c))
    parsed = F.try_to_date(text, MDY_FORMAT)
    return F.when(text.rlike(MDY_PATTERN), parsed).cast("timestamp_ntz")


def strict_date_error(c: str | Column) -> Column:
    """True for non-null text that :func:`parse_date_safe` cannot turn into a date."""
    col = _col(c)
    return col.isNotNull() & parse_date_safe(col).isNull()


def parse_date_strict(c: str | Column) -> Column:
    """Like :func:`parse_date_safe`, but non-null text that does not parse fails the job."""
    col = _col(c)
    return F.when(
        strict_date_error(col),
        F.raise_error(F.concat(F.lit("CANNOT_PARSE_DATE: strict month/day/year date, got '"),
                               col, F.lit("'"))),
    ).otherwise(parse_date_safe(col)).cast("timestamp_ntz")

"""Strict parsing of app-store dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "2025", "2025-3-1", padding and time zone suffixes.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date with optional HH:MM:SS as ``timestamp_ntz``; return null for any other text."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse text as a date, using the same rules as :func:`parse_timestamp`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))

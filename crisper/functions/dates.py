"""Date parsing, formatting and truncation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source files use two date formats: yyyy-MM-dd and M/d/yyyy. Year 0000 is invalid.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_date(text: Column) -> Column:
    """Parse an ISO or US date, returning null unless the entire string is a valid date.

    Uses a cast instead of a format pattern, so the session's time parser policy has no effect.
    """
    normalized = F.when(text.rlike(ISO_DATE_PATTERN), text).when(
        text.rlike(US_DATE_PATTERN), F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2")
    )
    return normalized.try_cast("date")


def parse_iso_day(text: Column) -> Column:
    """Parse a date like `parse_date`, but accept only yyyy-MM-dd."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text).try_cast("date")


def detect_date_format(text: Column) -> Column:
    """Classify a date string as missing, invalid, iso or us."""
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(parse_date(text).isNull(), "invalid")
        .when(text.contains("-"), "iso")
        .otherwise("us")
    )


def format_date(date: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return (F.col(date) if isinstance(date, str) else date).cast("string")


def month_start(date: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date, "month").alias("month_start")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week").alias("week_start")

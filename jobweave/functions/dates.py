"""Publication date parsing and date conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Matches 2026-3-14, 2026/3/14 or 2026年3月14日, for years from 1900 onward.
_DATE_PATTERN = r"^(?:19|[2-9]\d)\d\d(?:-\d\d?-\d\d?|/\d\d?/\d\d?|年\d\d?月\d\d?日)\z"


def parse_date(text: Column) -> Column:
    """Parse cleaned text as a date, returning null for unsupported formats and invalid dates."""
    return F.when(
        text.rlike(_DATE_PATTERN), F.translate(text, "/年月日", "---").try_cast("date")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(to_utc_date(timestamp), "month")

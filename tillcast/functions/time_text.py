"""Strict parsing of timestamp strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone is too lenient: it accepts "2023-1" as a date and ignores time zone suffixes.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}([ T]{_TIME_PATTERN})?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[( |T)HH:mm:ss[.ffffff]]`` as ``timestamp_ntz``, ignoring leading and trailing spaces.

    Other formats and invalid dates return null instead of raising an error.
    """
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    )

"""Date predicates that limit scans of a long history to the days affected by a batch.

Dates are given as epoch days (days since 1970-01-01). A set of them is bounded by the calendar, not by data
volume. As literals they are pushed down to the Parquet scan, which skips the row groups and pages of other days.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_days(df: DataFrame, day: str = "event_date") -> set[int]:
    """Collect the distinct non-null values of the date column ``day`` as epoch days."""
    return {
        epoch_day for (epoch_day,) in df.select(F.unix_date(day)).distinct().collect()
    } - {None}


def day_ranges(epoch_days: Iterable[int], margin: int = 0) -> list[tuple[int, int]]:
    """Merge the days, each padded by ``margin`` days on both sides, into the fewest inclusive ranges."""
    ranges = []
    for day in sorted(epoch_days):
        if ranges and day - margin <= ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], day + margin)
        else:
            ranges.append((day - margin, day + margin))
    return ranges


def is_near_days(
    epoch_days: Iterable[int], margin: int = 0, day: str = "event_date"
) -> Column:
    """Check whether the date column ``day`` is within ``margin`` days of any of the ``epoch_days``."""
    predicates = [
        f"({day} >= date_from_unix_date({start}) AND {day} <= date_from_unix_date({end}))"
        for start, end in day_ranges(epoch_days, margin)
    ]
    return F.expr(" OR ".join(predicates) or "false")

"""Window operations over an account's events, designed to distribute a high-volume account across tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import interval


def with_previous_value(
    df: DataFrame, key: str, period_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``, the ``value_col`` of the preceding row with the same ``key``. Values must be non-null.

    This is a skew-resistant ``lag`` that avoids sending a whole key to one task. ``order_cols`` must be unique
    within a key, and ``period_col`` must split that order into contiguous ranges, such as hourly buckets.
    The lag is computed within each period first; then only each period's first and last rows are shuffled
    by key. A key that needs no splitting can use null as its only period, and is then shuffled just once.
    """
    period_window = Window.partitionBy(key, period_col).orderBy(*order_cols)
    lagged = df.withColumn("previous", F.lag(value_col).over(period_window))
    is_split = F.col(period_col).isNotNull()
    is_first = F.col("previous").isNull()
    boundaries = lagged.withColumn(
        "_next", F.lead(value_col).over(period_window)
    ).filter(is_split & (is_first | F.isnull("_next")))
    first_rows = boundaries.withColumn(
        "_carried", F.lag(value_col).over(Window.partitionBy(key).orderBy(*order_cols))
    ).filter(is_first)
    return lagged.filter(~(is_split & is_first)).union(
        first_rows.select(*df.columns, "_carried")
    )


def with_session_start(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add ``spell_start``, the start of each span's session per key. A gap over ``max_gap`` starts a new session."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col(start_col) - max_previous_end <= interval(max_gap)
    with_starts = spans.withColumn(
        "spell_start", F.when(is_same_session, None).otherwise(F.col(start_col))
    )
    return with_starts.withColumn("spell_start", F.max("spell_start").over(window))

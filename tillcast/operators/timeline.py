"""Window functions over sparse time series, measured in calendar steps instead of rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Timeline:
    """The partition keys and time column that define a time series.

    ``time`` is a date or an integer step, such as an hour or week index. A series must have at most
    one row per step and no null times. This bounds each window partition by the length of the calendar,
    regardless of event volume. All windows of one timeline share a single shuffle and sort.
    """

    keys: tuple[str, ...]
    time: str

    @property
    def in_order(self) -> WindowSpec:
        """The window from the start of each series to the current row."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def whole(self) -> WindowSpec:
        """The unbounded window covering each entire series."""
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def over(self, function_sql: str, frame: str = "") -> Column:
        """Apply a SQL window function over each series, with an optional ``frame`` clause."""
        keys = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(
            f"{function_sql} OVER (PARTITION BY {keys} ORDER BY `{self.time}` {frame})"
        )

    def between(self, aggregate_sql: str, start: int, end: int) -> Column:
        """Apply a SQL aggregate over the steps ``start`` to ``end`` relative to each row; negative is earlier.

        The frame is written in SQL because ``Window.rangeBetween`` does not support ordering by a date.
        """
        start_bound, end_bound = (
            f"{abs(n)} {'PRECEDING' if n < 0 else 'FOLLOWING'}" for n in (start, end)
        )
        return self.over(aggregate_sql, f"RANGE BETWEEN {start_bound} AND {end_bound}")

    def at(self, value_col: str, offset: int) -> Column:
        """Return ``value_col`` exactly ``offset`` steps from each row, or null if the series has no row there."""
        return self.between(f"max(`{value_col}`)", offset, offset)


SHOP_DAYS = Timeline(("shop_id",), "event_date")


def fill_gaps(
    series: DataFrame,
    count_cols: Sequence[str],
    timeline: Timeline = SHOP_DAYS,
    until: Column | None = None,
) -> DataFrame:
    """Add a row for every missing time step from each series' first row to its last, or through ``until``.

    ``count_cols`` are set to 0 on added rows and where they were null. Other columns are forward-filled
    into the added rows.
    """
    time = F.col(timeline.time)
    last_step = F.coalesce(
        F.lead(time).over(timeline.in_order) - 1, time if until is None else until
    )
    exploded = series.withColumn("_last_step", last_step).select(
        "*", F.posexplode(F.sequence(time, "_last_step")).alias("_added", "_time")
    )
    filled_counts = {
        name: F.expr(f"IF(_added = 0, coalesce(`{name}`, 0), 0)") for name in count_cols
    }
    return exploded.withColumns(
        {timeline.time: F.col("_time"), **filled_counts}
    ).select(series.columns)

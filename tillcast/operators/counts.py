"""Aggregate raw events into counts per shop and period.

Every plan aggregates first. Spark does map-side partial aggregation before the shuffle, so even a shop
with a third of a log's events yields one row per day per task and does not skew downstream stages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import calendar_parts
from tillcast.operators.sizing import partial_sum_by_key, sum_by_key

LOG_NAMES = ("pay", "view")
SERIES = ("pay_events", "view_events")


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the calendar day of ``timestamp``."""
    return events.withColumn("event_date", F.col("timestamp").cast("date"))


def with_calendar_columns(events: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day``, ``DoW`` and ``date``, derived from ``timestamp``."""
    return with_event_date(events).select(*events.columns, *calendar_parts())


def filter_countable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``shop_id`` and ``timestamp``, and add ``event_date``."""
    return with_event_date(
        events.filter("shop_id IS NOT NULL AND timestamp IS NOT NULL")
    )


def union_logs(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Union payments and views, with a leading ``log_name`` column that identifies the source."""
    pay, view = (
        log.selectExpr(f"'{name}' AS log_name", "*")
        for name, log in zip(LOG_NAMES, (payments, views))
    )
    return pay.unionByName(view, allowMissingColumns=True)


def with_log_indicators(events: DataFrame) -> DataFrame:
    """Keep the unioned logs' countable events and add ``SERIES`` indicators: 1 for the source log, else null."""
    indicators = {
        series: F.when(F.col("log_name") == name, 1)
        for name, series in zip(LOG_NAMES, SERIES)
    }
    return filter_countable_events(events).withColumns(indicators)


def aggregate_activity(events: DataFrame, *periods: str | Column) -> DataFrame:
    """Count unioned events per shop and period, with one column per log. A log with no events gives null."""
    return (
        with_log_indicators(events)
        .groupBy("shop_id", *periods)
        .agg(*(F.sum(series).alias(series) for series in SERIES))
    )


def aggregate_daily_activity(
    payments: DataFrame, views: DataFrame, expected_rows: int = 0
) -> DataFrame:
    """Return ``shop_id, event_date, pay_events, view_events`` for each shop and day with any event.

    Pass the combined row count of both logs as ``expected_rows`` to size the shuffle by data volume
    instead of the session config.
    """
    return sum_by_key(
        with_log_indicators(union_logs(payments, views)),
        ["shop_id", "event_date"],
        SERIES,
        expected_rows,
        ["shop_id"],
    )


def count_daily_events(events: DataFrame, count_col: str = "pay_events") -> DataFrame:
    """Count events per ``shop_id`` and ``event_date`` as ``count_col``. Days without events have no row."""
    return (
        filter_countable_events(events)
        .groupBy("shop_id", "event_date")
        .agg(F.count("*").alias(count_col))
    )


def daily_series(events: DataFrame) -> DataFrame:
    """Count a log's rows per shop and day as ``nevents``, and add the calendar columns.

    Unlike ``count_daily_events``, this counts every row: null shop ids and timestamps form their own groups.
    The number of tasks scales with the log's row count.
    """
    unit_counts = with_event_date(events).withColumn("nevents", F.lit(1))
    counts = sum_by_key(
        unit_counts, ["shop_id", "event_date"], ["nevents"], events.count()
    )
    return counts.select("shop_id", *calendar_parts(), "nevents")


def count_by_account_timestamp(events: DataFrame, shuffle: bool = True) -> DataFrame:
    """Count unioned events as ``pays`` and ``views`` per shop, account and timestamp.

    Events with a null ``user_id`` match nothing, so they are collapsed into one midnight row per shop and day.
    With ``shuffle=False`` the aggregation is partial: a key can have several rows, which sum to its total.
    """
    timestamp = F.nvl2(
        "user_id", "timestamp", F.col("event_date").cast("timestamp_ntz")
    ).alias("timestamp")
    if not shuffle:
        indicators = (
            F.coalesce(series, F.lit(0)).alias(name)
            for series, name in zip(SERIES, ("pays", "views"))
        )
        unit_counts = with_log_indicators(events).select(
            "shop_id", "user_id", timestamp, *indicators
        )
        return with_event_date(
            partial_sum_by_key(
                unit_counts, ["shop_id", "user_id", "timestamp"], ["pays", "views"]
            )
        )
    grouped = with_log_indicators(events).groupBy("shop_id", "user_id", timestamp)
    return with_event_date(
        grouped.agg(
            F.count("pay_events").alias("pays"), F.count("view_events").alias("views")
        )
    )

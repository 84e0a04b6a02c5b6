"""Operators for the event feed, which carries both logs and may deliver late or duplicate events.

Deliveries with the same ``feed_id`` are identical in all columns, including ``received_at``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.counts import LOG_NAMES
from tillcast.operators.day_filters import collect_distinct_days, is_near_days
from tillcast.sources.batch_tables import AppendTable


class LateDeliveryError(ValueError):
    """Raised when the feed has new events for a day that a job has already treated as complete."""


def is_valid_event() -> Column:
    """Check whether an event has a non-null ``shop_id`` and ``timestamp`` and a known ``log_name``."""
    return (
        F.col("shop_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("log_name").isin(*LOG_NAMES)
    )


def with_received_date(feed: DataFrame) -> DataFrame:
    """Add ``received_date``, the date on which the event was delivered."""
    return feed.withColumn("received_date", F.col("received_at").cast("date"))


def get_distinct_valid_events(feed: DataFrame) -> DataFrame:
    """Return the deduplicated valid events, with only the columns needed for counting."""
    valid_events = with_received_date(feed.filter(is_valid_event()))
    return valid_events.select(
        "feed_id", "received_date", "log_name", "shop_id", "timestamp"
    ).distinct()


def deduplicate_deliveries(
    deliveries: DataFrame, ingested: AppendTable, batch: str
) -> DataFrame:
    """Deduplicate the deliveries and drop events that were written to ``ingested`` before ``batch``.

    A duplicate has the same ``received_date`` as the original, so only those dates are scanned.
    """
    date_filter = is_near_days(
        collect_distinct_days(deliveries, "received_date"), day="received_date"
    )
    return deliveries.distinct().join(
        ingested.read(date_filter, before=batch), "feed_id", "left_anti"
    )


def count_events_per_delivery(feed: DataFrame) -> dict[date, int]:
    """Count the distinct events received on each day."""
    return dict(
        with_received_date(feed)
        .groupBy("received_date")
        .agg(F.count_distinct("feed_id"))
        .collect()
    )


def get_pending_deliveries(
    event_counts: Mapping[date, int], batches: Sequence[str]
) -> dict[date, str]:
    """Map each delivery date not yet ingested in ``batches`` to its batch name, oldest first.

    The batch name records the day's event count. If an ingested day has since gained events,
    ``LateDeliveryError`` is raised to prevent silent data loss.
    """
    name_parts = (batch.split("_") for batch in batches if batch.endswith("_events"))
    ingested_counts = {
        date.fromisoformat(day): int(count) for day, count, _ in name_parts
    }
    for day, count in ingested_counts.items():
        if event_counts.get(day, 0) > count:
            raise LateDeliveryError(
                f"the delivery of {day} was taken in with {count} events and now has {event_counts[day]}"
            )
    return {
        day: f"{day}_{event_counts[day]}_events"
        for day in sorted(event_counts.keys() - ingested_counts.keys())
    }

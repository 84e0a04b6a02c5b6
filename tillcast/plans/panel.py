"""A dense daily panel for methods that require a time series without gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import SERIES, aggregate_daily_activity
from tillcast.operators.timeline import SHOP_DAYS, fill_gaps
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_logs


def build_dense_panel(activity: DataFrame) -> DataFrame:
    """Build one row per day in each shop's payment span, with zero-filled counts and linearly interpolated payments."""
    payment_struct = "IF(pay_events IS NULL, NULL, struct(event_date, pay_events))"
    with_adjacent_payments = activity.withColumns(
        {
            "latest": SHOP_DAYS.over(f"last({payment_struct}) IGNORE NULLS"),
            "next": SHOP_DAYS.over(f"lead({payment_struct}) IGNORE NULLS"),
        }
    )
    in_span = with_adjacent_payments.filter(
        "latest IS NOT NULL AND (pay_events IS NOT NULL OR next IS NOT NULL)"
    )
    elapsed_days = F.datediff("event_date", "latest.event_date")
    pay_delta = F.col("next.pay_events") - F.col("latest.pay_events")
    increment = F.when(
        elapsed_days > 0,
        pay_delta * elapsed_days / F.datediff("next.event_date", "latest.event_date"),
    )
    return fill_gaps(in_span, SERIES).select(
        "shop_id",
        "event_date",
        *SERIES,
        elapsed_days.alias("days_since_payment"),
        (F.col("latest.pay_events") + increment.otherwise(0.0)).alias(
            "pay_interpolated"
        ),
    )


def dense_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts per shop, plus interpolated values for days without payments."""
    return build_dense_panel(aggregate_daily_activity(*read_logs(spark, data_dir)))


DENSE_DAILY_PANEL_SQL = f"""
WITH {sql.LOGS}, {sql.FILLED_DAYS}
SELECT f.shop_id, f.d AS event_date, f.n AS pay_events, coalesce(v.n, 0) AS view_events,
    (f.d - a.d)::INTEGER AS days_since_payment,
    CASE WHEN f.n > 0 THEN f.n ELSE (a.n * (b.d - f.d) + b.n * (f.d - a.d)) / (b.d - a.d) END
        AS pay_interpolated
FROM filled f
ASOF JOIN pay a ON f.shop_id = a.shop_id AND f.d >= a.d
ASOF JOIN pay b ON f.shop_id = b.shop_id AND f.d <= b.d
LEFT JOIN daily v ON v.log_name = 'view' AND v.shop_id = f.shop_id AND v.d = f.d
"""

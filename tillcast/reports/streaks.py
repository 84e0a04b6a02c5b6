"""Streaks of consecutive active days. Gaps between streaks indicate closures or logging outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import count_daily_events, union_logs
from tillcast.operators.timeline import Timeline
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_logs


def find_streaks(daily_counts: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per streak of consecutive days in a series, with its total ``nevents`` and preceding gap."""
    day = F.col(timeline.time)
    with_streak_id = daily_counts.withColumns(
        {
            # Gaps and islands: the date minus the row number is constant within a streak.
            "streak": day - F.row_number().over(timeline.in_order),
            "gap": F.datediff(day, F.lag(day).over(timeline.in_order)) - 1,
        }
    )
    summary = with_streak_id.groupBy(*timeline.keys, "streak").agg(
        F.min(day).alias("start_date"),
        F.max(day).alias("end_date"),
        F.count("*").cast("int").alias("streak_days"),
        F.sum("nevents").alias("nevents"),
        F.nullifzero(F.max("gap")).alias("gap_days"),
    )
    return summary.drop("streak")


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's payment streaks and view streaks, and the gaps between them."""
    daily_counts = union_logs(
        *(count_daily_events(log, "nevents") for log in read_logs(spark, data_dir))
    )
    return find_streaks(daily_counts, Timeline(("log_name", "shop_id"), "event_date"))


ACTIVITY_STREAKS_SQL = f"""
WITH {sql.LOGS}, starts AS (
    SELECT log_name, shop_id, d, (d - lag(d) OVER (PARTITION BY log_name, shop_id ORDER BY d) - 1) AS gap
    FROM daily QUALIFY gap IS DISTINCT FROM 0
)
SELECT s.log_name, s.shop_id, s.d AS start_date, max(e.d) AS end_date, count(*)::INTEGER AS streak_days,
    sum(n)::BIGINT AS nevents, gap::INTEGER AS gap_days
FROM daily e ASOF JOIN starts s ON e.log_name = s.log_name AND e.shop_id = s.shop_id AND e.d >= s.d
GROUP BY ALL
"""

"""Daily counts that separate organic traffic from heavy hitters such as crawlers and shared guest logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.counts import LOG_NAMES, filter_countable_events, union_logs
from tillcast.operators.heavy_accounts import exact_heavy_accounts
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_logs


def aggregate_organic_activity(
    payments: DataFrame, views: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Aggregate daily activity per shop, excluding accounts with at least ``min_share`` of a log's rows.

    Excluded events are counted in ``heavy_pay_events`` and ``heavy_view_events``. Each log has at most
    ``1 / min_share`` heavy hitters, so they are broadcast and their raw events are never shuffled.
    """
    events = union_logs(payments, views)
    heavy_accounts = exact_heavy_accounts(events, min_share).selectExpr(
        "log_name", "user_id", "true AS is_heavy"
    )
    flagged = filter_countable_events(events).join(
        F.broadcast(heavy_accounts), ["log_name", "user_id"], "left"
    )
    return flagged.groupBy("shop_id", "event_date").agg(
        *(
            F.expr(
                f"sum(IF(log_name = '{log}' AND is_heavy IS NULL, 1, NULL)) AS {log}_events"
            )
            for log in LOG_NAMES
        ),
        *(
            F.expr(f"count_if(log_name = '{log}' AND is_heavy) AS heavy_{log}_events")
            for log in LOG_NAMES
        ),
    )


def organic_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment and view counts excluding crawlers and guest logins, as cleaner input for lag tables."""
    return aggregate_organic_activity(*read_logs(spark, data_dir))


ORGANIC_DAILY_ACTIVITY_SQL = f"""
WITH {sql.LOGS}, marked AS (
    SELECT *, user_id IS NOT NULL AND
        500 * count(*) OVER (PARTITION BY log_name, user_id) >= count(user_id) OVER (PARTITION BY log_name) AS heavy
    FROM logs
)
SELECT shop_id, "timestamp"::DATE AS event_date,
    nullif(count(*) FILTER (log_name = 'pay' AND NOT heavy), 0) AS pay_events,
    nullif(count(*) FILTER (log_name = 'view' AND NOT heavy), 0) AS view_events,
    count(*) FILTER (log_name = 'pay' AND heavy) AS heavy_pay_events,
    count(*) FILTER (log_name = 'view' AND heavy) AS heavy_view_events
FROM marked WHERE shop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

"""Demand across shops: by category, by city and for the market as a whole."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.operators.counts import (
    SERIES,
    aggregate_activity,
    filter_countable_events,
    union_logs,
)
from tillcast.operators.dimension import get_group_memberships
from tillcast.operators.timeline import Timeline
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_inputs, read_payments, read_shops

CATEGORY_LEVELS = ("category1", "category2", "category3")

_SHOP_MONTHS = Timeline(("shop_id",), "month_start")


def aggregate_demand_by_category(
    payments: DataFrame, views: DataFrame, shops: DataFrame
) -> DataFrame:
    """Aggregate monthly payments, views and active shops at each ``depth`` of the category hierarchy.

    A plain ``rollup`` would double-count a shop at the depths where its conflicting dimension rows agree,
    so the dimension is exploded by depth and deduplicated to one row per shop and group before the join.
    """
    depths = F.explode(F.lit(list(range(len(CATEGORY_LEVELS) + 1))))
    exploded_shops = shops.withColumn("depth", depths).withColumns(
        {
            level: F.when(F.col("depth") >= n, F.col(level))
            for n, level in enumerate(CATEGORY_LEVELS, 1)
        }
    )
    shop_months = aggregate_activity(
        union_logs(payments, views), month_start().alias("month_start")
    )
    return (
        shop_months.join(
            get_group_memberships(exploded_shops, "depth", *CATEGORY_LEVELS), "shop_id"
        )
        .groupBy("month_start", "depth", *CATEGORY_LEVELS)
        .agg(
            *(F.zeroifnull(F.sum(s)).alias(s) for s in SERIES),
            F.count("pay_events").alias("active_shops"),
        )
        .withColumn("pays_per_view", F.try_divide(*SERIES))
    )


def rank_top_shops(payments: DataFrame, shops: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` shops by payment count per city and month, with city share and prior-month count.

    Each task keeps only its local top N before the ranking shuffle, and city totals are aggregated
    separately, so no single task has to process all the rows of a large city.
    """
    monthly = (
        filter_countable_events(payments)
        .groupBy("shop_id", month_start().alias("month_start"))
        .count()
    )
    # Only the previous month starts 28 to 31 days earlier.
    previous_count = F.coalesce(_SHOP_MONTHS.between("max(count)", -31, -28), F.lit(0))
    shop_cities = get_group_memberships(
        shops.filter("city_name IS NOT NULL"), "city_name"
    )
    monthly_with_city = monthly.withColumn("previous_pay_events", previous_count).join(
        shop_cities, "shop_id"
    )

    group_cols = ["city_name", "month_start"]
    rank = F.row_number().over(
        Window.partitionBy(group_cols).orderBy(F.desc("count"), "shop_id")
    )
    top_shops = monthly_with_city.withColumn("city_rank", rank).filter(
        F.col("city_rank") <= top_n
    )
    city_totals = (
        monthly_with_city.groupBy(group_cols)
        .sum("count")
        .toDF("city", "month", "city_total")
    )
    # Use null-safe equality: "=" would push a null filter into one branch and stop the two from sharing a scan.
    return top_shops.join(
        city_totals, F.expr("city_name = city AND month_start <=> month")
    ).selectExpr(
        *group_cols,
        "city_rank",
        "shop_id",
        "count AS pay_events",
        "count / city_total AS city_share",
        "previous_pay_events",
    )


def category_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payments, views and active shops at every level of the category hierarchy."""
    return aggregate_demand_by_category(*read_inputs(spark, data_dir))


def top_shops_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten shops by payment count for each city and month."""
    return rank_top_shops(read_payments(spark, data_dir), read_shops(spark, data_dir))


CATEGORY_DEMAND_ROLLUP_SQL = f"""
WITH {sql.LOGS}, members AS (
    SELECT shop_id, 3 AS depth, category1, category2, category3 FROM shop_info
    UNION SELECT shop_id, 2, category1, category2, NULL FROM shop_info
    UNION SELECT shop_id, 1, category1, NULL, NULL FROM shop_info
    UNION SELECT shop_id, 0, NULL, NULL, NULL FROM shop_info
)
SELECT *, pay_events / nullif(view_events, 0) AS pays_per_view FROM (
    SELECT date_trunc('month', d)::DATE AS month_start, depth, category1, category2, category3,
        count(*) FILTER (log_name = 'pay') AS pay_events, count(*) FILTER (log_name = 'view') AS view_events,
        count(DISTINCT shop_id) FILTER (log_name = 'pay') AS active_shops
    FROM dated JOIN members USING (shop_id) GROUP BY ALL
)
"""

TOP_SHOPS_BY_CITY_SQL = f"""
WITH {sql.PAY_DAYS}, monthly AS (
    SELECT shop_id, date_trunc('month', d)::DATE AS m, sum(n)::BIGINT AS n FROM pay GROUP BY ALL
)
SELECT city_name, a.m AS month_start,
    (row_number() OVER (PARTITION BY city_name, a.m ORDER BY a.n DESC, a.shop_id))::INTEGER AS city_rank,
    a.shop_id, a.n AS pay_events, a.n / sum(a.n) OVER (PARTITION BY city_name, a.m) AS city_share,
    coalesce(b.n, 0) AS previous_pay_events
FROM monthly a
JOIN (SELECT DISTINCT shop_id, city_name FROM shop_info WHERE city_name IS NOT NULL) USING (shop_id)
LEFT JOIN monthly b ON b.shop_id = a.shop_id AND b.m = a.m - INTERVAL 1 MONTH
QUALIFY city_rank <= 10
"""

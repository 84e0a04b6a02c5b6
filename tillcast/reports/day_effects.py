"""A market-wide demand index that is robust to shops opening and closing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.wide import json_literal
from tillcast.operators.counts import count_daily_events
from tillcast.plans import shared_sql as sql
from tillcast.sources.readers import read_payments
from tillcast.sources.writers import materialize

_PAGE_DAYS = 256


def fit_day_effects(daily_pay: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit ``log(payments) = shop effect + day effect`` by backfitting and return the day factors.

    Each shop's counts, at most one per calendar day, are collected into one row. Each iteration is then a
    single scan that computes the shop effect within the row and aggregates by day. Only the day effects are
    collected to the driver between iterations, and their size is independent of the number of shops.
    """
    if num_iterations < 1:
        raise ValueError("sweeps must be at least 1")
    observation = F.struct(
        F.unix_date("event_date").alias("day"),
        "pay_events",
        F.log("pay_events").alias("y"),
    )
    by_shop = daily_pay.repartition("shop_id").groupBy("shop_id")
    shop_series = materialize(
        by_shop.agg(F.collect_list(observation).alias("cells")), "shop-series"
    )

    day_effects = _refit_effects(shop_series, {})
    for _ in range(num_iterations - 1):
        day_effects = _refit_effects(
            shop_series, dict(day_effects.select("day", "effect").collect())
        )
    return day_effects.selectExpr(
        "date_from_unix_date(day) AS event_date",
        "active_shops",
        "pay_events",
        "exp(effect) AS day_factor",
    )


def _refit_effects(
    shop_series: DataFrame, effects_by_day: dict[int, float]
) -> DataFrame:
    """Run one iteration: refit the shop effects given the day effects, then refit the day effects."""
    day_effect = _effect_lookup_sql("c.day", effects_by_day) if effects_by_day else "0"
    shop_effect = f"aggregate(cells, 0D, (total, c) -> total + c.y - {day_effect}) / size(cells) AS shop_effect"
    observations = shop_series.selectExpr("cells", shop_effect).selectExpr(
        "shop_effect", "inline(cells)"
    )
    return observations.groupBy("day").agg(
        F.count("*").alias("active_shops"),
        F.sum("pay_events").alias("pay_events"),
        F.avg(F.col("y") - F.col("shop_effect")).alias("effect"),
    )


def _effect_lookup_sql(day_expr: str, effects_by_day: dict[int, float]) -> str:
    """Build SQL that looks up a day's effect in a map literal of pages (fixed-size arrays of consecutive days).

    A flat map would be slow because Spark scans maps linearly, and one outlier date would make a flat array huge.
    """
    pages = [
        {
            "page": page,
            "effects": [
                effects_by_day.get(page * _PAGE_DAYS + offset, 0)
                for offset in range(_PAGE_DAYS)
            ],
        }
        for page in {day // _PAGE_DAYS for day in effects_by_day}
    ]
    page_map = f"map_from_entries({json_literal(pages, 'array<struct<page: int, effects: array<double>>>')})"
    return f"{page_map}[int(floor({day_expr} / {_PAGE_DAYS}))][pmod({day_expr}, {_PAGE_DAYS})]"


def market_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's market-wide demand factor (e.g. a holiday effect), controlling for shop size."""
    return fit_day_effects(count_daily_events(read_payments(spark, data_dir)))


_ITERATION_SQL = """shops_{n} AS MATERIALIZED (
    SELECT shop_id, avg(ln(n) - effect) AS effect FROM pay JOIN days_{before} USING (d) GROUP BY shop_id
), days_{n} AS MATERIALIZED (
    SELECT d, avg(ln(n) - effect) AS effect FROM pay JOIN shops_{n} USING (shop_id) GROUP BY d
)"""

MARKET_DAY_EFFECTS_SQL = f"""
WITH {sql.PAY_DAYS}, days_0 AS (SELECT DISTINCT d, 0 AS effect FROM pay),
{", ".join(_ITERATION_SQL.format(n=n, before=n - 1) for n in range(1, 11))}
SELECT d AS event_date, count(*) AS active_shops, sum(n)::BIGINT AS pay_events, exp(effect) AS day_factor
FROM pay JOIN days_10 USING (d) GROUP BY d, effect
"""

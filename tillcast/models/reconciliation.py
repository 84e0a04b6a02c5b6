"""Hierarchical reconciliation of next week's payment forecasts for shops, locations, cities and the market.

Reconciliation finds the coherent forecasts closest to the base forecasts by weighted least squares, dividing
each group's squared adjustment by its payments. With additive weights on a tree, no matrix is needed:

- Bottom-up: estimate each group as the mean of its base forecast totals at every level from its own to the shops.
- Top-down: allocate the difference between that estimate and the sum of its children's in proportion to payments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.smoothing import LAST_DAY
from tillcast.operators.counts import count_daily_events
from tillcast.sources.readers import read_payments, read_shops
from tillcast.sources.writers import materialize

LEVELS = ("city_name", "location_id", "shop_id")
_SHOP_DEPTH = len(LEVELS)


def compute_base_forecasts(
    daily_pay: DataFrame, shops: DataFrame, last_day: date, weeks: int = 8
) -> DataFrame:
    """Compute each group's total ``payments`` and 7-day same-weekday median forecast from the last ``weeks`` weeks.

    ``depth`` is 0 for the market and 3 for a shop. A shop that is missing from ``shops``, or has conflicting
    city or location values, gets null for both. Null is treated as a regular group.
    """
    location = F.struct(*LEVELS[:2])
    locations = shops.groupBy("shop_id").agg(
        F.when(F.min(location) == F.max(location), F.min(location)).alias("place")
    )
    recent = daily_pay.withColumn("age", F.datediff(F.lit(last_day), "event_date"))
    recent = recent.filter(F.col("age").between(0, 7 * weeks - 1)).join(
        locations, "shop_id", "left"
    )

    grouping_sets = [[*LEVELS[:depth], "age"] for depth in range(_SHOP_DEPTH + 1)]
    daily_totals = recent.select("*", "place.*").groupingSets(
        grouping_sets, *LEVELS, "age"
    )
    daily_totals = daily_totals.agg(
        (_SHOP_DEPTH - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("pay_events").alias("total"),
    )
    groups = daily_totals.groupBy("depth", *LEVELS).agg(
        F.sum("total").alias("payments"),
        F.map_from_entries(F.collect_list(F.struct("age", "total"))).alias("by_age"),
    )
    weekday_totals = (
        F.try_element_at("by_age", 7 * week - F.col("horizon"))
        for week in range(1, weeks + 1)
    )
    sorted_totals = F.sort_array(
        F.array(*(F.coalesce(total, F.lit(0)) for total in weekday_totals))
    )
    horizons = groups.withColumn(
        "horizon", F.explode(F.lit(list(range(1, 8))))
    ).withColumn("totals", sorted_totals)
    median = (F.col("totals")[(weeks - 1) // 2] + F.col("totals")[weeks // 2]) / 2
    forecast_date = F.date_add(F.lit(last_day), "horizon").alias("forecast_date")
    return horizons.select(
        "depth", *LEVELS, forecast_date, median.alias("base_forecast"), "payments"
    )


def reconcile(base_forecasts: DataFrame) -> DataFrame:
    """Reconcile the output of ``compute_base_forecasts`` so each group's ``forecast`` is the sum over its shops."""
    base_forecasts = materialize(base_forecasts, "base-forecasts")
    is_subtree_root = F.col("depth") == F.col("above")
    levels_below = _SHOP_DEPTH - F.col("above")
    subtrees = base_forecasts.withColumn(
        "above",
        F.explode(F.sequence(F.lit(0), F.least("depth", F.lit(_SHOP_DEPTH - 1)))),
    )
    estimate = F.sum("base_forecast") / (levels_below + 1)
    children_total = (
        F.sum(F.when(~is_subtree_root, F.col("base_forecast"))) / levels_below
    )
    parents = subtrees.groupBy("above", _group_key(F.col("above")).alias("parent")).agg(
        estimate.alias("estimate"),
        ((estimate - children_total) / F.max("payments")).alias("gap"),
    )
    parents = materialize(parents, "group-estimates", partition_by=["above"])

    reconciled = base_forecasts.withColumn(
        "forecast",
        F.when(F.col("depth") == _SHOP_DEPTH, F.col("base_forecast")).otherwise(0.0),
    )
    for depth in range(_SHOP_DEPTH):
        level_estimates = parents.filter(F.col("above") == depth).drop("above")
        adjustment = F.expr(
            f"CASE WHEN depth = {depth} THEN estimate WHEN depth > {depth} THEN payments * gap ELSE 0 END"
        )
        joined = reconciled.withColumn("parent", _group_key(F.lit(depth))).join(
            level_estimates, "parent", "left"
        )
        reconciled = joined.withColumn("forecast", F.col("forecast") + adjustment).drop(
            *level_estimates.columns
        )
    return reconciled.drop("payments")


def _group_key(depth: Column) -> Column:
    """Build the join key for a row's group at ``depth``, which must be above the shop level."""
    key_columns = (
        F.when(depth > position, F.col(name)).alias(name)
        for position, name in enumerate(LEVELS[:-1])
    )
    return F.struct(*key_columns, "forecast_date")


def reconciled_pay_forecast(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Forecast next week's payments per shop, location, city and market, reconciled across all levels."""
    daily_pay = count_daily_events(read_payments(spark, data_dir))
    return reconcile(
        compute_base_forecasts(daily_pay, read_shops(spark, data_dir), last_day)
    )

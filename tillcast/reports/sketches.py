"""Approximate aggregates from fixed-size, mergeable sketches, which avoid shuffling every account id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start, weekday_name
from tillcast.operators.counts import (
    filter_countable_events,
    count_daily_events,
    union_logs,
    with_log_indicators,
)
from tillcast.operators.dimension import get_group_memberships
from tillcast.operators.heavy_accounts import estimate_heavy_accounts
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.sources.folders import scratch_folder
from tillcast.sources.readers import read_logs, read_payments, read_shops
from tillcast.sources.writers import write_table

# A HyperLogLog sketch with 2^13 registers takes at most 8 KiB and has a standard error of 1.1%.
SKETCH_PRECISION = 13
# Allowing for sketch error, this threshold reports every account above 0.2% of its log and none below 0.1%.
HEAVY_HITTER_SHARE = 0.0015
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_payer_sketches(payments: DataFrame) -> DataFrame:
    """Count payments and build a HyperLogLog ``sketch`` of payers per shop and month, excluding null user ids."""
    valid_payments = filter_countable_events(payments.filter("user_id IS NOT NULL"))
    return valid_payments.groupBy("shop_id", month_start().alias("month_start")).agg(
        F.count("*").alias("pay_events"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
    )


def estimate_payers_by_grain(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers per shop-month, per shop, per month and overall from ``build_payer_sketches`` output."""
    grain = (
        F.when(F.isnotnull("shop_id"), "shop")
        .when(F.isnotnull("month_start"), "month")
        .otherwise("total")
    )
    rollups = sketches.groupingSets(
        [["shop_id"], ["month_start"], []], "shop_id", "month_start"
    ).agg(
        F.sum("pay_events").alias("pay_events"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    all_grains = sketches.withColumn("grain", F.lit("shop_month")).unionByName(
        rollups.withColumn("grain", grain)
    )
    payer_estimate = F.hll_sketch_estimate("sketch").alias("payers")
    return all_grains.select(
        "grain", "shop_id", "month_start", "pay_events", payer_estimate
    )


def estimate_trailing_reach(
    payments: DataFrame, views: DataFrame, days: int = 14
) -> DataFrame:
    """Estimate distinct payers and visitors over the preceding ``days`` for each shop and payment day."""
    payer_id = F.when(F.col("log_name") == "pay", F.col("user_id"))
    daily_sketches = (
        with_log_indicators(union_logs(payments, views))
        .groupBy("shop_id", "event_date")
        .agg(
            F.count("pay_events").alias("pay_events"),
            F.hll_sketch_agg(payer_id, SKETCH_PRECISION).alias("payers"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("reach"),
        )
    )
    estimates = {
        f"{sketch_col}_{days}d": F.hll_sketch_estimate(
            SHOP_DAYS.between(f"hll_union_agg({sketch_col})", -days, -1)
        )
        for sketch_col in ("payers", "reach")
    }
    anchors = daily_sketches.withColumns(estimates).filter("pay_events > 0")
    return anchors.select(
        "shop_id", F.col("event_date").alias("anchor_date"), *estimates
    )


def estimate_daily_count_quantiles(
    daily_pay: DataFrame, shops: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the ``QUANTILES`` of shops' daily payment counts per top-level category and weekday."""
    quantiles = F.percentile_approx(
        "pay_events", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        daily_pay.join(get_group_memberships(shops, "category1"), "shop_id")
        .groupBy("category1", weekday_name("event_date").alias("DoW"))
        .agg(
            F.count("*").alias("shop_days"),
            F.max("pay_events").alias("max_events"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one payer sketch per shop and month, then estimate distinct payers at all four grains from them."""
    sketches = build_payer_sketches(read_payments(spark, data_dir))
    return estimate_payers_by_grain(
        write_table(sketches, scratch_folder(spark, "payer-sketches"))
    )


def approx_trailing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct accounts paid at or viewed a shop in the 14 days before each payment day."""
    return estimate_trailing_reach(*read_logs(spark, data_dir))


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily payment count quantiles per category and weekday, as benchmarks for individual shops."""
    return estimate_daily_count_quantiles(
        count_daily_events(read_payments(spark, data_dir)), read_shops(spark, data_dir)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts, such as crawlers and shared guest logins, that inflate payment and view counts."""
    return estimate_heavy_accounts(
        union_logs(*read_logs(spark, data_dir)), HEAVY_HITTER_SHARE
    )

"""Resumable backfill of the strict feature table by monthly partition."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillcast.concurrency import map_concurrently
from tillcast.functions.dates import month_start
from tillcast.operators.counts import SERIES, aggregate_daily_activity
from tillcast.operators.eligibility import STRICT_RULE, with_payment_span
from tillcast.operators.lags import with_lags
from tillcast.operators.timeline import SHOP_DAYS
from tillcast.plans.feature_tables import (
    FEATURE_SCHEMA,
    FEATURE_TABLE_STRICT_SQL,
    LAG_DAYS,
    LAG_DEPTH,
    to_feature_table,
)
from tillcast.sources.batch_tables import AppendTable
from tillcast.sources.folders import scratch_folder
from tillcast.sources.part_tables import PartitionedTable
from tillcast.sources.readers import read_custom_tables

_DAILY_COUNTS_DDL = "event_date date, pay_events bigint, view_events bigint, is_anchor boolean, month date"


def backfill_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_months: int | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write up to ``max_months`` pending monthly partitions, oldest first, and return the stored table.

    The first run aggregates the logs to daily counts in ``output_dir/days``. Every partition is built from
    that snapshot, so all months are consistent and later runs do not rescan the logs. Partitions are written
    to ``output_dir/features/year=.../month=...`` and marked complete individually. Later runs skip completed
    partitions and rewrite partial ones. Each row's ``run_no`` identifies the run that wrote it.

    ``file_names`` overrides the default ``<table>.parquet`` input names. Shop IDs may be integers or strings.
    """
    (shops_df,) = read_custom_tables(spark, input_dir, file_names, ["shop_info"])
    shop_id_field = shops_df.schema["shop_id"]
    daily_table = AppendTable(
        spark,
        f"{output_dir}/days",
        _daily_counts_schema(shop_id_field),
        partition_by=["month"],
    )
    if not daily_table.batches:
        payments_df, views_df, _ = read_custom_tables(
            spark, input_dir, file_names, without=["user_id"]
        )
        daily_table.apply("logs", _flag_anchor_days(payments_df, views_df))
    daily_df = daily_table.read()
    schema = StructType([shop_id_field, *FEATURE_SCHEMA[1:]])
    feature_table = PartitionedTable(
        spark, f"{output_dir}/features", schema, ["year", "month"]
    )

    def write_month(month: date) -> None:
        feature_table.write(
            to_feature_table(_build_month_anchors(daily_df, month), shops_df),
            month.year,
            month.month,
        )

    months = (
        daily_df.filter("is_anchor")
        .join(shops_df, "shop_id", "left_semi")
        .select("month")
        .distinct()
        .collect()
    )
    pending_months = sorted(
        month
        for (month,) in months
        if not feature_table.is_finished(month.year, month.month)
    )
    map_concurrently(spark, write_month, pending_months[:max_months])
    return feature_table.read()


def _daily_counts_schema(shop_id_field: StructField) -> StructType:
    return StructType([shop_id_field, *StructType.fromDDL(_DAILY_COUNTS_DDL)])


def _flag_anchor_days(payments_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Aggregate daily counts and add the ``is_anchor`` flag, which depends on each shop's full history."""
    prior_complete_days = SHOP_DAYS.between(
        "count(pay_events, view_events)", -LAG_DEPTH, -1
    )
    is_anchor = (
        F.col("pay_events").isNotNull()
        & STRICT_RULE.admits()
        & (prior_complete_days == LAG_DEPTH)
    )
    return with_payment_span(
        aggregate_daily_activity(payments_df, views_df)
    ).withColumns({"is_anchor": is_anchor, "month": month_start()})


def _build_month_anchors(daily_df: DataFrame, month: date) -> DataFrame:
    """Return a month's anchor rows with their lag features.

    The preceding 14 days only supply lag values; they are dropped because their own lags are incomplete.
    """
    lookback_start = F.date_sub(F.lit(month), LAG_DEPTH)
    pruned_df = daily_df.filter(
        F.col("month").between(F.trunc(lookback_start, "month"), month)
    ).drop("month")
    window_df = pruned_df.filter(F.col("event_date") >= lookback_start)
    return with_lags(window_df, SERIES, LAG_DAYS, "drop").filter("is_anchor")


def feature_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict feature table with a backfill that stops after two months and then resumes."""
    output_dir = scratch_folder(spark, "backfill")
    backfill_features(spark, data_dir, output_dir, max_months=2)
    return backfill_features(spark, data_dir, output_dir)


FEATURE_BACKFILL_RESUME_SQL = f"""
SELECT *, CASE WHEN dense_rank() OVER (ORDER BY year, month) <= 2 THEN 1 ELSE 2 END AS run_no
FROM ({FEATURE_TABLE_STRICT_SQL})
"""

"""Tests for physical plan properties that determine performance at scale."""

import re
from collections import Counter

import pytest

from tests.support import (
    assert_results_equal,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    get_shuffle_row_counts,
)
from tillcast.catalog import QUERIES
from tillcast.jobs.validation import validate_log
from tillcast.operators import skew
from tillcast.plans.history import look_up_counts
from tillcast.reports import trade_areas
from tillcast.sources.readers import read_logs, read_payments, read_shops

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# These thresholds make AQE treat a partition of a few thousand rows as skewed.
LARGE_DATA_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def count(operator_pattern: str, plan: str) -> int:
    return len(re.findall(rf"- (?:\*\(\d+\) )?{operator_pattern}", plan))


@pytest.mark.parametrize(
    "name, joins", [("feature_table_strict", 1), ("feature_table_zero_filled", 0)]
)
def test_lag_features_use_single_window_over_daily_counts(
    spark, sample_dir, name, joins
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert count("Window ", plan) == 1 and count(r"\w+Join", plan) == joins
    # Only the dimension table adds a shuffle and sort; the feature side reuses its partitioning for the join.
    assert count("Exchange", plan) == 2 + joins and count("Sort ", plan) == 1 + joins
    assert "user_id" not in plan


@pytest.mark.parametrize(
    "name, log_scans",
    [
        ("activity_streaks", 2),
        ("approx_trailing_reach", 2),
        ("baseline_forecast_backtest", 1),
        ("category_demand_rollup", 2),
        ("daily_anomalies", 1),
        ("eligible_anchor_days", 1),
        ("feature_drift_report", 2),
        ("neighbour_demand_features", 1),
        ("point_in_time_attributes", 1),
        ("seasonal_smoothing_forecast", 1),
        ("top_shops_by_city", 1),
        ("view_to_pay_features", 2),
    ],
)
def test_plan_scans_logs_once_and_stays_distributed(spark, sample_dir, name, log_scans):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert count(r"FileScan parquet \[[^\]]*timestamp", plan) == log_scans
    assert not re.search("SinglePartition|Broadcast|CartesianProduct|Python", plan)


def test_aqe_splits_skewed_lookup_partition(spark, sample_dir):
    probes_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "'pay' AS log_name",
        "IF(id % 3 = 0, 417, id) AS shop_id",
        "DATE '2024-01-05' AS probe_date",
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(
            look_up_counts(probes_df, *read_logs(spark, sample_dir))
        )


def test_hot_keys_are_joined_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 5)
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS key"
    )
    lookup_df = skewed_df.groupBy("key").count()
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.skew_join(skewed_df, lookup_df, "key", "count")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key")
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.selectExpr("spark_partition_id()"))
        )
    assert max(partition_sizes.values()) < 10_000


def test_rejected_rows_use_predicate_pushdown_and_semi_join(spark, sample_dir):
    _, rejected_df = validate_log(
        read_payments(spark, sample_dir), read_shops(spark, sample_dir)
    )
    plan = get_executed_plan(rejected_df)
    assert "PushedFilters: [Or(IsNull(shop_id),IsNull(timestamp))]" in plan
    assert (
        count(r"FileScan parquet \[[^\]]*timestamp", plan) == 2
        and count("Exchange", plan) == 0
    )
    assert re.search(r"Join \[shop_id#\w+\], \[shop_id#\w+\], LeftSemi", plan)


def test_shop_transition_counts_shuffle_full_log_once(spark, large_dir):
    df = read_payments(spark, large_dir).dropna()
    shuffle_sizes = get_shuffle_row_counts(trade_areas._count_movers_by_shop_pair(df))
    num_events = df.count()
    assert (
        sum(size > 0.75 * num_events for size in shuffle_sizes) == 1
        and sum(shuffle_sizes) < 2.5 * num_events
    )


def test_trade_areas_match_reference_when_most_accounts_are_hot_keys(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 1.0)
    assert_results_equal(
        trade_areas.shop_trade_areas(spark, sample_dir),
        run_sql(sample_dir, trade_areas.SHOP_TRADE_AREAS_SQL),
    )


def test_account_event_window_is_partitioned_by_hour(spark, sample_dir):
    plan = get_executed_plan(QUERIES["view_to_pay_features"](spark, sample_dir))
    time_ordered_windows = [
        line
        for line in plan.splitlines()
        if re.search(r"- Window .*\[timestamp#\d+ ASC", line)
    ]
    assert len(time_ordered_windows) == 1 and "hour#" in time_ordered_windows[0]

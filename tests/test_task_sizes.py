"""Test that parallelism scales with table size, even when the session has too few shuffle partitions."""

import re
from collections import Counter

from tests.support import (
    assert_results_equal,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)
from tillcast.catalog import QUERIES, get_reference_sql
from tillcast.jobs import nightly
from tillcast.operators import sizing
from tillcast.sources.readers import read_logs

SINGLE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "1"}


def get_partition_sizes(df) -> list[int]:
    return list(
        Counter(collect_sorted_rows(df.selectExpr("spark_partition_id()"))).values()
    )


def test_sum_by_key_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    for num_rows in (2000, 8000):
        sums_df = sizing.sum_by_key(
            spark.range(num_rows).selectExpr("id", "1 AS n"), ["id"], ["n"], num_rows
        )
        partition_sizes = get_partition_sizes(sums_df)
        assert sum(partition_sizes) == num_rows and max(partition_sizes) < 150


def test_hot_keys_are_pre_aggregated_before_shuffle(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "nullif(id % 2, 1) AS key", "nullif(id % 2, 0) AS n"
    )
    assert (
        collect_sorted_rows(sizing.partial_sum_by_key(df, ["key"], ["n"]))
        == [(0, None)] * 2 + [(None, 1500)] * 2
    )


def test_nightly_forecast_fitting_uses_multiple_partitions(
    spark, sample_dir, monkeypatch
):
    expected = QUERIES["nightly_forecast_accuracy"](spark, sample_dir).toArrow()
    original_moments_by = nightly.moments_by
    partition_counts = []

    def moments_by_spy(df, *args):
        partition_counts.append(len(get_partition_sizes(df)))
        return original_moments_by(df, *args)

    monkeypatch.setattr(nightly, "moments_by", moments_by_spy)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10_000)
    with settings(spark, SINGLE_PARTITION_CONF):
        assert_results_equal(
            QUERIES["nightly_forecast_accuracy"](spark, sample_dir), expected
        )
    assert len(partition_counts) == 2 and min(partition_counts) > 1


def test_nightly_history_load_uses_multiple_partitions(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10_000)
    with settings(spark, SINGLE_PARTITION_CONF):
        nightly.NightlyCycle(spark, str(tmp_path)).load_logs(
            *read_logs(spark, sample_dir)
        )
    assert len(list(tmp_path.rglob("is_first=false/part-*"))) > 10


def test_payer_classification_uses_multiple_partitions(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", read_logs(spark, awkward_dir)[0].count() // 20
    )
    with settings(spark, SINGLE_PARTITION_CONF):
        mix_df = QUERIES["payer_mix_features"](spark, awkward_dir)
        (num_partitions,) = re.findall(
            r"hashpartitioning\(shop_id#\w+, user_id#\w+, (\d+)\)",
            get_executed_plan(mix_df),
        )
    assert int(num_partitions) >= 20
    assert_results_equal(
        mix_df, run_sql(awkward_dir, get_reference_sql("payer_mix_features"))
    )


def test_daily_series_job_uses_multiple_partitions(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", read_logs(spark, awkward_dir)[0].count() // 20
    )
    with settings(spark, SINGLE_PARTITION_CONF):
        series_df = QUERIES["daily_series_job"](spark, awkward_dir)
    assert len(series_df.inputFiles()) >= 20
    assert_results_equal(
        series_df, run_sql(awkward_dir, get_reference_sql("daily_series_job"))
    )

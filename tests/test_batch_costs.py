"""Verify that a few rows arriving months late do not trigger large scans or shuffles of historical data."""

import pytest

from tests.support import (
    BASE_DATE,
    get_executed_plan,
    collect_sorted_rows,
    get_scan_row_counts,
    settings,
    get_shuffle_row_counts,
)
from tillcast.operators.counts import union_logs
from tillcast.operators.zones import MAX_RANGES, zone_ranges
from tillcast.sources.batch_tables import UpsertTable
from tillcast.sources.schemas import SCHEMAS
from tillcast.streaming.city_traffic import CityTrafficStream
from tillcast.streaming.job import LOG_TABLES
from tillcast.streaming.live_features import FeatureTableStream
from tillcast.streaming.silent_shops import SilentShopStream
from tillcast.streaming.view_conversion import ViewConversionStream
from tillcast.streaming.view_visits import ViewVisitsStream

SHOPS, DAYS, LATE_ROWS = 2000, 168, 6


@pytest.mark.parametrize(
    "kind",
    [
        FeatureTableStream,
        SilentShopStream,
        ViewConversionStream,
        ViewVisitsStream,
        CityTrafficStream,
    ],
)
def test_sparse_late_rows_have_bounded_scan_and_shuffle_cost(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    def make_batch(num_rows: int, shop_expr: str, day_expr: str):
        timestamp_expr = (
            f"TIMESTAMP_NTZ '{BASE_DATE} 12:00' + make_dt_interval(int({day_expr}))"
        )
        events_df = spark.range(num_rows).selectExpr(
            f"{shop_expr} AS shop_id", "7L AS user_id", f"{timestamp_expr} AS timestamp"
        )
        # Limit views to a few shops to avoid writing a large feature table.
        return (
            union_logs(events_df, events_df.filter(f"shop_id <= {LATE_ROWS}"))
            if kind.sources == LOG_TABLES
            else events_df
        )

    job = kind.open(spark, str(tmp_path), awkward_dir)
    changes = []
    job.absorb("history", make_batch(SHOPS * DAYS, f"id % {SHOPS}", f"id DIV {SHOPS}"))
    monkeypatch.setattr(job.table, "apply", lambda _, df: changes.append(df))
    # With one late row every four weeks, every day is within 14 days of a late row.
    job.absorb("late", make_batch(LATE_ROWS, "1 + id", "14 + 28 * id"))
    assert sum(get_scan_row_counts(changes[0])) < SHOPS * DAYS / 2
    assert max(get_shuffle_row_counts(changes[0].select("*"))) <= LATE_ROWS * (
        DAYS if kind is SilentShopStream else 43
    )


def test_ranges_cover_all_zones_and_exclude_widest_gaps():
    assert zone_ranges([]) == [] and zone_ranges([9, -2, -1, 4]) == [
        (-2, -1),
        (4, 4),
        (9, 9),
    ]
    ranges = zone_ranges(n * n for n in range(100))
    assert ranges == [
        (0, (100 - MAX_RANGES) ** 2),
        *((n * n, n * n) for n in range(101 - MAX_RANGES, 100)),
    ]


def make_noon_events(
    spark, job, num_rows: int, shop_expr: str, day_expr: str, minute: int = 0
):
    timestamp_expr = f"TIMESTAMP_NTZ '{BASE_DATE} 12:00' + make_dt_interval(int({day_expr}), 0, {minute})"
    events_df = spark.range(num_rows).selectExpr(
        f"{shop_expr} AS shop_id", "7L AS user_id", f"{timestamp_expr} AS timestamp"
    )
    return union_logs(events_df, events_df) if job.sources == LOG_TABLES else events_df


def run_late_data_batch(spark, job, monkeypatch) -> tuple[int, list[tuple]]:
    """Process 600 late rows against 60,000 historical rows with automatic broadcast joins disabled.

    Disabling them simulates a batch too large to broadcast. Return the largest shuffle row count
    and the new ``view_events`` values.
    """
    changes = []
    job.absorb(
        "history", make_noon_events(spark, job, 60_000, "id % 2000", "id DIV 2000")
    )
    monkeypatch.setattr(job.table, "apply", lambda _, df: changes.append(df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.absorb("late", make_noon_events(spark, job, 600, "id", "id % 30", minute=5))
        return max(get_shuffle_row_counts(changes[0])), collect_sorted_rows(
            changes[0], "view_events"
        )


def test_large_conversion_batch_does_not_shuffle_history(spark, tmp_path, monkeypatch):
    max_shuffle_rows, view_counts = run_late_data_batch(
        spark, ViewConversionStream(spark, str(tmp_path)), monkeypatch
    )
    assert max_shuffle_rows < 3000 and view_counts == [(1,)] * 600


def test_batch_with_many_shops_broadcasts_only_bounded_filter(
    spark, tmp_path, monkeypatch
):
    shops_df = spark.range(20_000).selectExpr("id AS shop_id").to(SCHEMAS["shop_info"])
    job = FeatureTableStream(spark, str(tmp_path), shops_df)
    changes = []
    monkeypatch.setattr(job.table, "apply", lambda _, df: changes.append(df))
    job.absorb("history", make_noon_events(spark, job, 16, "1L", "id"))
    job.absorb("today", make_noon_events(spark, job, 20_000, "id", "16"))
    broadcasts = [
        line
        for line in get_executed_plan(changes[1]).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert len(broadcasts) == 1 and "_word" in broadcasts[0]
    assert collect_sorted_rows(changes[1], "shop_id", "date") == [(1, "2024-03-02")]


def test_large_upserts_do_not_broadcast_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    for n in range(2):
        table.apply(str(n), spark.range(20_000).selectExpr("id", f"{n} AS n"))
    assert "Broadcast" not in get_executed_plan(table.read())
    assert collect_sorted_rows(table.read(), "n") == [(1,)] * 20_000


def test_large_visits_batch_does_not_shuffle_history(spark, tmp_path, monkeypatch):
    max_shuffle_rows, view_counts = run_late_data_batch(
        spark, ViewVisitsStream(spark, str(tmp_path)), monkeypatch
    )
    assert max_shuffle_rows < 3000 and view_counts == [(2,)] * 600

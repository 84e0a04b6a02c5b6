"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    at,
    day,
    make_events,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tillcast.catalog import get_reference_sql
from tillcast.operators.counts import union_logs
from tillcast.sources import batch_tables
from tillcast.sources.schemas import SchemaError
from tillcast.streaming.city_traffic import CityTrafficStream
from tillcast.streaming.feed_routing import OUTPUTS, FeedRouter
from tillcast.streaming.files import REPLAY_BATCHES, replay_table, stream_table
from tillcast.streaming.live_counts import DailyCountsStream
from tillcast.streaming.live_features import FeatureTableStream
from tillcast.streaming.silent_shops import SilentShopStream
from tillcast.streaming.view_conversion import ViewConversionStream
from tillcast.streaming.view_visits import ViewVisitsStream

JOBS = {
    "stream_city_payment_traffic": CityTrafficStream,
    "stream_daily_counts": DailyCountsStream,
    "stream_feature_table": FeatureTableStream,
    "stream_feed_late_routing": FeedRouter,
    "stream_silent_shop_alerts": SilentShopStream,
    "stream_view_conversion": ViewConversionStream,
    "stream_view_visits": ViewVisitsStream,
}
NUM_DELIVERIES = 5


def write_deliveries(landing_dir: Path, table: str, file_ids: range) -> None:
    """Write the selected input files for a table, in event-time order but with about 1 row in 8 assigned at random."""
    rng = random.Random(table)
    rows = sorted(awkward.TABLES[table], key=lambda row: row[-1] or datetime.min)
    assigned_ids = [
        (
            rng.randrange(NUM_DELIVERIES)
            if rng.random() < 1 / 8
            else row_index * NUM_DELIVERIES // len(rows)
        )
        for row_index in range(len(rows))
    ]
    (landing_dir / table).mkdir(exist_ok=True)
    for file_id in file_ids:
        file_rows = [
            row
            for row, assigned_id in zip(rows, assigned_ids)
            if assigned_id == file_id
        ]
        pq.write_table(
            make_arrow_table(table, file_rows),
            landing_dir / table / f"{file_id}.parquet",
        )


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_late_data_failures_and_compaction(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 3)

    def run_job(file_ids: range, failure_point: str | None = None):
        job = JOBS[name].open(spark, str(tmp_path / "job"), awkward_dir)
        original_apply = job.table.apply

        def failing_apply(batch_id, df):
            if failure_point == "after the result":
                original_apply(batch_id, df)
            raise InterruptedError

        if failure_point:
            monkeypatch.setattr(job.table, "apply", failing_apply)
        for table in job.sources:
            write_deliveries(tmp_path, table, file_ids)
        return job.catch_up(
            *(
                stream_table(spark, str(tmp_path / table), table, 1)
                for table in job.sources
            )
        )

    run_job(range(2))
    with pytest.raises(StreamingQueryException):
        run_job(range(2, 3), failure_point="before the result")
    with pytest.raises(StreamingQueryException):
        run_job(range(0), failure_point="after the result")
    assert_results_equal(
        run_job(range(3, NUM_DELIVERIES)), run_sql(awkward_dir, get_reference_sql(name))
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ViewVisitsStream(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(landing_dir), "user_view"), every="100 milliseconds"
    )
    try:
        for n in (1, 2):
            pq.write_table(
                make_arrow_table("user_view", [(1, 7, at(n))]), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(landing_dir / f"{n}.parquet")
            query.processAllAvailable()
            assert ViewVisitsStream(spark, job.folder).read().count() == n
    finally:
        query.stop()


def test_start_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    job = ViewVisitsStream(spark, str(tmp_path / "job"))
    job.absorb("0", make_df(spark, "user_view", [(1, 7, at(0))]))
    write_deliveries(tmp_path, "user_view", range(1))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.start(stream_table(spark, str(tmp_path / "user_view"), "user_view"))


def test_replay_produces_multiple_batches_in_log_order(spark, sample_dir, tmp_path):
    job = DailyCountsStream(spark, str(tmp_path))
    job.catch_up(*(replay_table(spark, sample_dir, table) for table in job.sources))
    medians = [
        job.table.read_batch(b).selectExpr("median(unix_date(event_date))").first()
        for b in job.table.batches
    ]
    assert len(medians) == REPLAY_BATCHES and medians == sorted(medians)


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path, monkeypatch):
    payments_df = make_df(spark, "user_pay", make_events(1, range(10))).repartition(7)
    payments_df.write.parquet(str(tmp_path / "user_pay.parquet"))
    monkeypatch.delattr("tillcast.streaming.files.write_table")
    job = SilentShopStream(spark, str(tmp_path / "job"))
    batch_sizes = []
    monkeypatch.setattr(
        job, "absorb", lambda batch_id, df: batch_sizes.append(df.count())
    )
    job.catch_up(replay_table(spark, str(tmp_path), "user_pay", files_per_batch=3))
    assert (
        len(batch_sizes) == REPLAY_BATCHES and sum(batch_sizes) == payments_df.count()
    )


@pytest.mark.parametrize("partition_by", [[], ["day"], ["shop_id"]])
def test_table_is_streamed_in_place_for_any_partition_layout(
    spark, tmp_path, monkeypatch, partition_by
):
    views_df = make_df(
        spark, "user_view", [(1, 7, at(0)), (1, 7, at(1)), (2, 7, at(1))]
    ).coalesce(1)
    raw_df = views_df.selectExpr(
        "int(shop_id)", "user_id", "string(timestamp)", "day(timestamp) AS day"
    )
    raw_df.write.parquet(str(tmp_path / "user_view.parquet"), partitionBy=partition_by)
    monkeypatch.delattr("tillcast.streaming.files.write_table")
    assert collect_sorted_rows(
        ViewVisitsStream.replay(spark, str(tmp_path)),
        "shop_id",
        "user_id",
        "visit_start",
    ) == collect_sorted_rows(views_df)


def test_missing_required_column_fails_stream_until_file_is_fixed(spark, tmp_path):
    landing_dir = tmp_path / "new files"
    landing_dir.mkdir()
    job = ViewVisitsStream(spark, str(tmp_path / "job"))
    stream_df = stream_table(spark, str(landing_dir), "user_view")
    pq.write_table(
        make_arrow_table("user_view", [(1, None, None)]),
        landing_dir / "all null.parquet",
    )
    assert job.catch_up(stream_df).isEmpty()

    views = make_arrow_table("user_view", [(1, 7, at(0))])
    pq.write_table(
        views.rename_columns({"timestamp": "ts"}), landing_dir / "views.parquet"
    )
    with pytest.raises(SchemaError, match="views.parquet lacks timestamp"):
        job.catch_up(stream_df)
    assert job.table.batches == ["0"]
    pq.write_table(views, landing_dir / "views.parquet")
    assert job.catch_up(stream_df).count() == 1


def test_late_views_merge_visits_and_update_start_time(spark, tmp_path):
    job = ViewVisitsStream(spark, str(tmp_path))
    job.absorb(
        "0",
        make_df(spark, "user_view", [(1, 7, at(0, "23:30")), (1, 7, at(1, "00:30"))]),
    )
    assert job.read().count() == 2
    job.absorb(
        "1",
        make_df(spark, "user_view", [(1, 7, at(1, "00:00")), (1, 7, at(0, "23:00"))]),
    )
    assert collect_sorted_rows(job.read()) == [
        (1, 7, at(0, "23:00"), at(1, "00:30"), 4)
    ]


def test_view_conversion_is_counted_once_regardless_of_arrival_order(spark, tmp_path):
    job = ViewConversionStream(spark, str(tmp_path))

    def process_batch(batch_id, payments=(), views=()):
        job.absorb(
            batch_id,
            union_logs(
                *(
                    make_df(spark, "user_pay", [(1, 7, t) for t in ts])
                    for ts in (payments, views)
                )
            ),
        )
        return collect_sorted_rows(job.read(), "view_events", "converted_views")

    assert process_batch("0", views=[at(0, "23:30")]) == [(1, 0)]
    assert process_batch("1", payments=[at(1, "00:30")]) == [(1, 1)]
    assert process_batch(
        "2", payments=[at(0, "23:30")], views=[at(0, "23:45"), at(0, "22:29")]
    ) == [(3, 2)]


def test_alerts_update_on_event_time_progress_and_late_payments(spark, tmp_path):
    job = SilentShopStream(spark, str(tmp_path))

    def process_batch(batch_id, shop_id, days):
        job.absorb(
            batch_id, make_df(spark, "user_pay", [(shop_id, 1, at(n)) for n in days])
        )
        return collect_sorted_rows(job.read())

    assert process_batch("week", 1, range(7)) == []
    assert process_batch("too-soon", 2, [9]) == []
    assert process_batch("clock", 2, [10]) == [(1, day(6), 7, None)]
    assert process_batch("resumed", 1, [40]) == [(1, day(6), 7, day(40))]
    assert process_batch("sooner", 1, [20]) == [(1, day(6), 7, day(20))]
    assert process_batch("recount", 1, [0]) == [(1, day(6), 8, day(20))]
    assert process_batch("withdrawn", 1, [9]) == []


def test_each_feed_event_is_routed_to_exactly_one_output(spark, tmp_path):
    events = [
        (1, at(1), "pay", 1, None, at(0)),
        (2, at(1), "view", 1, 7, at(5)),
        (3, at(1, "12:00:00.000001"), "pay", 1, 7, at(0)),
        (4, at(1), "Pay", 1, 7, at(1)),
    ]
    job = FeedRouter(spark, str(tmp_path))
    job.absorb("0", make_df(spark, "event_feed", events[:3] * 2))
    job.absorb("1", make_df(spark, "event_feed", events))
    assert [collect_sorted_rows(job.read_output(output)) for output in OUTPUTS] == [
        [event] for event in events
    ]

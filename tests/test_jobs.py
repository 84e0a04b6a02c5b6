"""Test batch job outputs, recovery after interruption and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    at,
    day,
    make_events,
    get_file_mtimes,
    make_df,
    make_shop_row,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)
from tillcast.catalog import QUERIES
from tillcast.jobs.audit import audit_features
from tillcast.jobs.backfill import backfill_features
from tillcast.jobs.counts_merge import DAILY_COUNTS_MERGE_SQL, DailyCounts
from tillcast.jobs.feature_export import export_features, export_from_series
from tillcast.jobs.log_store import LOG_COMPACTION_JOB_SQL, LogStore
from tillcast.jobs.refresh import LagTable
from tillcast.jobs.shop_upsert import SHOP_INFO_UPSERT_SQL, ShopDimension
from tillcast.jobs.stored_series import (
    activity_from_series,
    store_calendar_logs,
    store_daily_series,
)
from tillcast.jobs.text_ingest import ingest_export
from tillcast.jobs.validation import validate_inputs
from tillcast.operators.counts import aggregate_daily_activity
from tillcast.operators.feed import LateDeliveryError
from tillcast.plans.feature_tables import (
    COUNT_COLUMNS,
    FEATURE_SCHEMA,
    FEATURE_TABLE_STRICT_SQL,
    ORIGINAL_LAG_DAYS,
    build_strict_anchors,
    strict_features,
)
from tillcast.sources.readers import read_logs, read_shops, read_table
from tillcast.sources.schemas import SCHEMAS, SHOP_ATTRIBUTES, SchemaError


def list_partition_dirs(root: Path, depth: int) -> list[str]:
    return sorted(
        str(path.relative_to(root)) for path in root.glob("/".join(["*=*"] * depth))
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_writes_one_part_file_and_prints_ten_rows(
    spark, sample_dir, tmp_path, capsys, file_format
):
    export_features(spark, sample_dir, str(tmp_path / "out"), file_format)
    (part_file,) = (tmp_path / "out").glob(f"part-*.{file_format}")
    header = (
        part_file.read_text().partition("\n")[0].split(",")
        if file_format == "csv"
        else pq.read_schema(part_file).names
    )
    assert header == FEATURE_SCHEMA.names
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines())
        == 1 + 10
    )


def test_export_rejects_unknown_format_and_existing_output_dir(
    spark, sample_dir, tmp_path
):
    for file_format in ("json", "CSV"):
        with pytest.raises(ValueError, match=file_format):
            export_features(spark, sample_dir, str(tmp_path / "out"), file_format)
    with pytest.raises(FileExistsError):
        export_features(spark, sample_dir, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_export_accepts_string_timestamps_and_any_attribute_type(spark, tmp_path):
    log = pa.table(
        {
            "shop_id": pa.array([1] * 17, "int32"),
            "timestamp": [str(at(n)) for n in range(17)],
        }
    )
    shops = pa.table({"shop_id": [1], **dict.fromkeys(SHOP_ATTRIBUTES, [4.5])})
    for table_name, table in {
        "user_pay": log,
        "user_view": log,
        "shop_info": shops,
    }.items():
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    exported_df = export_features(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(exported_df, "date", "score", "view_events_14") == [
        ("2024-03-02", 4.5, 1)
    ]


def test_only_the_zero_filled_export_is_written_in_parallel(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        names = ("feature_job", "feature_job_csv", "feature_job_zero_filled")
        parquet, csv, zero_filled = (
            len(QUERIES[name](spark, sample_dir).inputFiles()) for name in names
        )
    assert parquet == csv == 1 < zero_filled


@pytest.fixture
def own_files(tmp_path):
    """Write inputs with custom file names and string IDs that collide if cast to numbers or case-folded."""
    ids = ["7", "07", "S7", "s7", " 7", "", "unlisted"]
    rows = [
        {"shop_id": shop, "user_id": 1, "timestamp": at(n)}
        for k, shop in enumerate(ids)
        for n in [*range(17)] * k
    ]
    shops = make_arrow_table("shop_info", [make_shop_row(0)] * 6).set_column(
        0, "shop_id", pa.array(ids[:6])
    )
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "log.gz.parquet")
    pq.write_table(shops, tmp_path / "shops.gz.parquet")
    return {
        "user_pay": "log.gz.parquet",
        "user_view": "log.gz.parquet",
        "shop_info": "shops.gz.parquet",
    }


def test_string_ids_match_exactly_and_are_preserved(spark, tmp_path, own_files):
    data_dir = str(tmp_path)
    expected = [("", 5), (" 7", 4), ("07", 1), ("S7", 2), ("s7", 3)]
    exported_df = export_features(
        spark, data_dir, f"{data_dir}/out", file_names=own_files
    )
    backfilled_df = backfill_features(
        spark, data_dir, f"{data_dir}/months", file_names=own_files
    )
    assert (
        collect_sorted_rows(exported_df, "shop_id", "pay_events")
        == collect_sorted_rows(backfilled_df, "shop_id", "pay_events")
        == expected
    )
    report = validate_inputs(spark, data_dir, f"{data_dir}/rejects", own_files).filter(
        "finding <> 'ok'"
    )
    assert (
        collect_sorted_rows(report, "finding", "n_rows", "n_shops")
        == [("unlisted_shop", 6 * 17, 1)] * 2
    )


def test_export_rejects_mixed_string_and_numeric_join_keys(spark, tmp_path, own_files):
    pq.write_table(
        make_arrow_table("shop_info", [make_shop_row(7)]),
        tmp_path / own_files["shop_info"],
    )
    with pytest.raises(
        SchemaError, match="user_view.shop_id is string; shop_info.shop_id is bigint"
    ):
        export_features(
            spark, str(tmp_path), str(tmp_path / "out"), file_names=own_files
        )


def test_export_from_series_does_not_read_raw_logs(spark, awkward_dir, tmp_path):
    data_dir = write_tables(tmp_path / "in", **awkward.TABLES)
    series_dir = str(tmp_path / "series")
    store_daily_series(spark, data_dir, series_dir)
    for table_name in ("user_pay", "user_view"):
        Path(data_dir, f"{table_name}.parquet").write_text(
            "deliberately not Parquet any more"
        )
    exported_df = export_from_series(
        spark, series_dir, f"{data_dir}/shop_info.parquet", str(tmp_path / "out")
    )
    assert_results_equal(exported_df, run_sql(awkward_dir, FEATURE_TABLE_STRICT_SQL))
    with pytest.raises(FileNotFoundError, match="daily series"):
        export_from_series(
            spark,
            str(tmp_path / "out"),
            f"{data_dir}/shop_info.parquet",
            str(tmp_path / "other"),
        )


def test_calendar_logs_are_partitioned_by_log_and_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        user_pay=[(1, 1, at(0)), (1, 1, None)],
        user_view=[(1, 1, at(20))],
    )
    store_calendar_logs(spark, data_dir, str(tmp_path / "out"))
    assert list_partition_dirs(tmp_path / "out", 3) == [
        "log_name=pay/year=2024/month=2",
        "log_name=pay/year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__",
        "log_name=view/year=2024/month=3",
    ]


def test_activity_from_series_matches_activity_from_logs(spark, awkward_dir, tmp_path):
    series = store_daily_series(spark, awkward_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(activity_from_series(series)) == collect_sorted_rows(
        aggregate_daily_activity(*read_logs(spark, awkward_dir))
    )


@pytest.mark.parametrize("hot_keys", [3, 1000])
def test_validation_quarantines_reported_rows(
    spark, awkward_dir, tmp_path, monkeypatch, hot_keys
):
    monkeypatch.setattr("tillcast.operators.skew.HOT_KEYS", hot_keys)
    report = validate_inputs(spark, awkward_dir, str(tmp_path / "rejects")).filter(
        "finding <> 'ok'"
    )
    reject_counts = [
        (table_name, finding["values"], finding["counts"])
        for table_name in ("shop_info", "user_pay", "user_view")
        for finding in pq.read_table(tmp_path / "rejects" / table_name)["finding"]
        .value_counts()
        .to_pylist()
    ]
    assert sorted(reject_counts) == collect_sorted_rows(
        report, "table_name", "finding", "n_rows"
    )
    assert len(reject_counts) == 9


def test_validation_fails_fast_on_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        pa.table({"shop_id": [1], "user_id": [1]}), f"{data_dir}/user_view.parquet"
    )
    with pytest.raises(SchemaError, match="user_view.timestamp is missing"):
        validate_inputs(spark, data_dir, str(tmp_path / "rejects"))
    assert not (tmp_path / "rejects").exists()


def test_ingest_writes_gzip_log_and_records_malformed_timestamps(
    spark, awkward_dir, tmp_path
):
    log_dir = tmp_path / "log"
    rejects_dir = tmp_path / "rejects"
    ingest_export(
        read_table(spark, awkward_dir, "pay_export"), str(log_dir), str(rejects_dir)
    )
    assert spark.read.parquet(str(log_dir)).schema == SCHEMAS["user_pay"]
    assert pq.read_table(log_dir).num_rows == len(awkward.TABLES["pay_export"])
    assert (
        pq.read_metadata(next(log_dir.glob("part-*")))
        .row_group(0)
        .column(0)
        .compression
        == "GZIP"
    )
    assert sorted(pq.read_table(rejects_dir)["bad_text"].to_pylist()) == sorted(
        awkward.MALFORMED_TIMESTAMPS * 2
    )


def test_backfill_resumes_without_reprocessing_or_duplicating_months(
    spark, awkward_dir, tmp_path
):
    backfill_features(spark, awkward_dir, str(tmp_path), max_months=3)
    features_dir = tmp_path / "features"
    assert list_partition_dirs(features_dir, 2) == [
        "year=1969/month=12",
        "year=1970/month=1",
        "year=2023/month=12",
    ]
    # Simulate a crash while writing the third month.
    (features_dir / "year=2023/month=12/run_no=1/_SUCCESS").unlink()
    mtimes_after_crash = get_file_mtimes(tmp_path)

    features_df = backfill_features(spark, awkward_dir, str(tmp_path))
    assert_results_equal(
        features_df.drop("run_no"), run_sql(awkward_dir, FEATURE_TABLE_STRICT_SQL)
    )
    assert collect_sorted_rows(features_df.select("year", "run_no").distinct()) == [
        (1969, 1),
        (1970, 1),
        (2023, 2),
        (2024, 2),
    ]
    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert mtimes_after_crash.items() <= mtimes_after_resume.items()

    backfill_features(spark, awkward_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_after_resume


def test_count_merge_resumes_and_skips_processed_batches(spark, awkward_dir, tmp_path):
    def run_merge(max_batches=None):
        counts = DailyCounts(spark, str(tmp_path))
        counts.load_logs(*read_logs(spark, awkward_dir))
        return counts.merge_feed(
            read_table(spark, awkward_dir, "event_feed"), max_batches
        )

    assert run_merge(max_batches=1) == [date(2024, 5, 1)]
    assert run_merge() == [date(2024, 5, 2), date(2024, 5, 3)]
    mtimes_before = get_file_mtimes(tmp_path)
    assert run_merge() == [] and get_file_mtimes(tmp_path) == mtimes_before
    assert_results_equal(
        DailyCounts(spark, str(tmp_path)).read(),
        run_sql(awkward_dir, DAILY_COUNTS_MERGE_SQL),
    )


def test_count_merge_rejects_late_events_for_merged_batch(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    feed = [(n, at(5), "pay", 1, 1, at(4)) for n in range(4)]
    assert counts.merge_feed(make_df(spark, "event_feed", feed[:2])) == [day(5)]
    assert counts.merge_feed(make_df(spark, "event_feed", feed[:2] * 2)) == []
    with pytest.raises(
        LateDeliveryError, match="2024-02-20 was taken in with 2 events and now has 4"
    ):
        counts.merge_feed(make_df(spark, "event_feed", feed))


def test_audit_distinguishes_mislabelled_columns_from_stale_values(spark, tmp_path):
    log = make_df(spark, "user_pay", make_events(1, range(19)))
    shops = make_df(spark, "shop_info", [make_shop_row(1)])
    features_df = strict_features(log, log, shops, lag_days=ORIGINAL_LAG_DAYS)
    with_late_views = log.union(make_df(spark, "user_view", [(1, 1, at(2))] * 50))
    report = audit_features(
        features_df,
        aggregate_daily_activity(log, with_late_views),
        str(tmp_path / "stale"),
    )
    findings = {name: metrics for name, *metrics in collect_sorted_rows(report)}
    assert len(findings) == 29 and findings["pay_events"] == [3, 0, 0, 0]
    assert findings["pay_events_6"] == [3, 3, 7, 0] and findings["view_events_9"] == [
        3,
        3,
        6,
        0,
    ]
    assert findings["view_events_14"] == [3, 1, 14, 1]
    assert collect_sorted_rows(pq.read_table(tmp_path / "stale")) == [
        (1, day(16), "view_events_14", 3, 53)
    ]


def test_log_store_resumes_and_skips_compacted_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def open_store():
        store = LogStore(spark, str(tmp_path / "a store"))
        store.load_logs(*(log.repartition(2) for log in read_logs(spark, awkward_dir)))
        return store

    def fail_before_commit(operation):
        store = open_store()
        monkeypatch.setattr(store._list, "apply", lambda batch, rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            operation(store)

    feed = read_table(spark, awkward_dir, "event_feed")
    assert open_store().add_feed(feed, max_batches=1) == [date(2024, 5, 1)]
    fail_before_commit(lambda store: store.add_feed(feed))
    open_store().add_feed(feed)
    fail_before_commit(LogStore.compact)

    report = open_store().compact().collect()
    assert all(
        row.files_after == 1 and row.rows_after == row.rows_before for row in report
    )
    assert max(row.files_before for row in report) > 2
    store = open_store()
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        store.add_feed(feed) == []
        and store.compact().filter("files_before > 1").isEmpty()
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_results_equal(store.read(), run_sql(awkward_dir, LOG_COMPACTION_JOB_SQL))
    data_files = list((tmp_path / "a store" / "logs").rglob("*.gz.parquet"))
    assert len(data_files) - len(store.unused_files()) == len(report)


def test_compaction_splits_large_partition_by_target_file_size(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    log = spark.range(40_000, numPartitions=20).selectExpr(
        "xxhash64(id)", "1L", "CAST(NULL AS timestamp_ntz)"
    )
    store.load_logs(
        log.toDF(*SCHEMAS["user_pay"].names), make_df(spark, "user_view", [])
    )
    ((*_, files_before, _, files_after, rows_after),) = store.compact(
        target_bytes=100_000
    ).collect()
    assert (files_before, files_after, rows_after) == (20, 4, 40_000)
    assert all(
        50_000 < size <= 100_000
        for (size,) in collect_sorted_rows(store.files(), "bytes")
    )


def test_refresh_matches_full_rebuild_after_failure_and_overlapping_feeds(
    spark, awkward_dir, tmp_path, monkeypatch
):
    logs = read_logs(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "event_feed")
    lag_table = LagTable(spark, str(tmp_path))
    lag_table.load_logs(*logs)
    monkeypatch.setattr(lag_table.table, "apply", lambda batch, rows: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lag_table.refresh(feed.filter("feed_id < 600"))

    lag_table = LagTable(spark, str(tmp_path))
    assert not lag_table.refresh(feed.filter("feed_id > 400")).isEmpty()
    full_logs = [
        log.union(feed.distinct().filter(feed["log_name"] == name).select(log.columns))
        for name, log in zip(("pay", "view"), logs)
    ]
    expected = collect_sorted_rows(
        build_strict_anchors(*full_logs), "shop_id", "event_date", *COUNT_COLUMNS
    )
    assert collect_sorted_rows(lag_table.read()) == expected

    mtimes_before = get_file_mtimes(tmp_path)
    assert lag_table.refresh(feed).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_earlier_first_payment_makes_distant_anchors_eligible(spark, tmp_path):
    lag_table = LagTable(spark, str(tmp_path))
    log = make_df(spark, "user_pay", make_events(1, range(18)))
    lag_table.load_logs(log, log)
    changes = lag_table.refresh(
        make_df(spark, "event_feed", [(1, at(30), "pay", 1, 1, at(-200))])
    )
    assert collect_sorted_rows(changes, "anchor_date", "change_type") == [
        (day(14), "insert"),
        (day(15), "insert"),
    ]


def test_shop_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    revisions = read_table(spark, awkward_dir, "shop_revisions")
    ShopDimension(spark, str(tmp_path)).load_shops(read_shops(spark, awkward_dir))
    for batch_filter in ("revision_id % 3 = 2", "is_deleted", "revision_id % 3 < 2"):
        ShopDimension(spark, str(tmp_path)).revise(revisions.filter(batch_filter))
    dimension = ShopDimension(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert dimension.revise(revisions).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_results_equal(dimension.read(), run_sql(awkward_dir, SHOP_INFO_UPSERT_SQL))

"""Test that batches and partitions are written atomically and exactly once."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import get_file_mtimes, collect_sorted_rows
from tillcast.operators.day_filters import day_ranges, is_near_days
from tillcast.sources import batch_tables
from tillcast.sources.batch_tables import AppendTable, TotalsTable, UpsertTable
from tillcast.sources.part_tables import PartitionedTable
from tillcast.sources.retention import unused_files

SCHEMA = "k int, n bigint"


def values(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(k, n)"
    ).coalesce(1)


def write_without_success_marker(df, path):
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        str(path)
    )


def test_batch_apply_is_idempotent_after_reopening(spark, tmp_path):
    path = str(tmp_path / "a table")
    assert AppendTable(spark, path, SCHEMA).read().collect() == []
    AppendTable(spark, path, SCHEMA).apply("first", values(spark, (1, 10)))
    mtimes_before = get_file_mtimes(path)
    reopened = AppendTable(spark, path, SCHEMA)
    assert (
        collect_sorted_rows(reopened.apply("first", values(spark, (2, 20))))
        == collect_sorted_rows(reopened.read())
        == [(1, 10)]
    )
    assert get_file_mtimes(path) == mtimes_before


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    write_without_success_marker(
        values(spark, (1, 99)), tmp_path / "version=1" / "batch=first"
    )
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.batches == []
    table.apply("first", values(spark, (1, 10)))
    assert collect_sorted_rows(AppendTable(spark, str(tmp_path), SCHEMA).read()) == [
        (1, 10)
    ]


@pytest.mark.parametrize("name", ["", "a/b", "x=1", "compacted-from-1"])
def test_invalid_batch_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path), SCHEMA).apply(name, values(spark, (1, 1)))


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.apply("a", values(spark, (1, 10), (1, 10), (2, 20), (2, 21), (3, 30)))
    table.apply("b", values(spark, (2, 22), (4, 40)))
    table.apply("c", values(spark, (4, 41), (4, 41)))
    expected = [(1, 10), (1, 10), (2, 22), (3, 30), (4, 41), (4, 41)]
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(F.col("k") > 2, before="c")) == [
        (3, 30),
        (4, 40),
    ]


def test_compaction_preserves_totals_and_makes_old_files_deletable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 3)

    def open_table():
        return TotalsTable(spark, str(tmp_path), SCHEMA, {"n": "sum"})

    for n in range(1, 13):
        open_table().apply(str(n), values(spark, (0, n), (n, 1)))
    assert len({Path(file).parent for file in open_table().read().inputFiles()}) == 2

    obsolete_files = open_table().unused_files()
    assert len(obsolete_files) >= 9
    for file in obsolete_files:
        Path(file.removeprefix("file://")).unlink()
    table = open_table()
    assert table.batches == [str(n) for n in range(1, 13)]
    assert collect_sorted_rows(table.read()) == [
        (0, 78),
        *((n, 1) for n in range(1, 13)),
    ]
    assert collect_sorted_rows(table.read(F.col("k") == 0, before="12")) == [(0, 66)]
    assert collect_sorted_rows(table.read_batch("12")) == [(0, 12), (12, 1)]


def test_write_overwrites_only_target_partition(spark, tmp_path):
    def open_table():
        return PartitionedTable(spark, str(tmp_path), SCHEMA, ["k"])

    first_run = open_table()
    first_run.write(values(spark, (1, 10), (1, 11)), 1)
    first_run.write(values(spark, (2, 20)), 2)
    write_without_success_marker(
        values(spark, (3, 99)).drop("k"), tmp_path / "k=3" / "run_no=1"
    )
    second_run = open_table()
    assert [second_run.is_finished(k) for k in (1, 2, 3)] == [True, True, False]
    second_run.write(values(spark, (1, 12)), 1)
    second_run.write(values(spark, (3, 30)), 3)
    assert collect_sorted_rows(open_table().read()) == [
        (1, 12, 2),
        (2, 20, 1),
        (3, 30, 2),
    ]


def test_unused_files_lists_unreferenced_files_in_state_dir(spark, tmp_path):
    state_dir = tmp_path / "my state"
    counts_table = AppendTable(spark, f"{state_dir}/counts", SCHEMA, partition_by=["k"])
    for batch_id in "abc":
        counts_table.compact()
        counts_table.apply(batch_id, values(spark, (1, 1)))
    for partition_value in (1, 2, 1):
        partitioned_table = PartitionedTable(spark, f"{state_dir}/parts", SCHEMA, ["k"])
        partitioned_table.write(values(spark, (partition_value, 1)), partition_value)
    folders = [
        Path(file.removeprefix("file://")).parent
        for file in unused_files(spark, str(state_dir))
    ]
    assert sorted(str(folder.relative_to(state_dir)) for folder in folders) == [
        "counts/version=1/batch=a/k=1",
        "counts/version=2/batch=b/k=1",
        "parts/k=1/run_no=1",
    ]


def test_date_filter_enables_data_skipping(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "id bigint, event_date date", sort_by=["event_date"]
    )
    df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "id", "date_from_unix_date(int(id % 100)) AS event_date"
    )
    table.apply("history", df)
    filtered_df = table.read(is_near_days({3, 90}, margin=1))
    assert filtered_df.toArrow().num_rows == 60_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 150_000


def test_day_ranges_merges_adjacent_ranges():
    assert day_ranges([]) == []
    assert day_ranges([20, 0, 3, 7], margin=1) == [(-1, 4), (6, 8), (19, 21)]

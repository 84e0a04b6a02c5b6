"""Test that exports minimize single-task bottlenecks."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_results_equal, collect_sorted_rows, run_sql, settings
from tillcast.jobs import feature_export
from tillcast.sources.csv_files import read_in_splits
from tillcast.sources.writers import write_table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_single_csv_file_is_read_in_parallel(spark, sample_dir, tmp_path):
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.files.maxPartitionBytes": "8k"}
    ):
        exported_df = feature_export.export_features(
            spark, sample_dir, str(tmp_path / "out"), "csv"
        )
        assert (
            len(
                set(collect_sorted_rows(exported_df.selectExpr("spark_partition_id()")))
            )
            > 4
        )
        assert_results_equal(
            exported_df, run_sql(sample_dir, feature_export.FEATURE_JOB_CSV_SQL)
        )
    assert len(list(Path(tmp_path, "out").glob("part-*"))) == 1


@pytest.mark.parametrize("split_bytes, files", [("23", 1), ("101", 2), ("1m", 1)])
def test_csv_records_are_preserved_across_split_boundaries(
    spark, tmp_path, split_bytes, files
):
    # These values deliberately resemble malformed CSV.
    values = [
        *EDGE_CASE_STRINGS,
        "\n",
        "a\n\n\nb",
        '"\n"',
        '",\n,"',
        "1,2,3\n" * 20,
        "a\r\nb",
        "a\rb",
        "a\uffffb",
        "\ufffe1",
    ]
    df = spark.createDataFrame(
        pa.table({"first": values, "n": range(len(values)), "last": values})
    )
    write_table(df, str(tmp_path / "out"), "csv", num_files=files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual_df = read_in_splits(spark, str(tmp_path / "out"), df.schema)
        assert collect_sorted_rows(actual_df, "n", "first", "last") == [
            (n, v or None, v or None) for n, v in enumerate(values)
        ]


def test_single_file_is_merged_from_compressed_parts_written_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillcast.sources.writers.scratch_folder", lambda *_: str(tmp_path / "parts")
    )
    exported_df = write_table(
        spark.range(1000, numPartitions=5), str(tmp_path / "out"), num_files=1
    )
    row_groups = [
        pq.read_metadata(part_file).row_group(0)
        for part_file in tmp_path.glob("parts/part-*")
    ]
    assert [(group.num_rows, group.column(0).compression) for group in row_groups] == [
        (200, "ZSTD")
    ] * 5
    assert len(exported_df.inputFiles()) == 1 and collect_sorted_rows(exported_df) == [
        (n,) for n in range(1000)
    ]


def test_features_from_series_are_written_in_parallel(spark, sample_dir):
    with settings(spark, NO_COALESCE_CONF):
        exported_df = feature_export.feature_job_from_series(spark, sample_dir)
    assert len(exported_df.inputFiles()) > 1
    assert_results_equal(
        exported_df, run_sql(sample_dir, feature_export.FEATURE_JOB_FROM_SERIES_SQL)
    )

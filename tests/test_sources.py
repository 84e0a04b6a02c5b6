"""Tests for schema validation, writers and scratch folders."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.csv
import pytest
from pyspark import StorageLevel

from tests.awkward import MALFORMED_TIMESTAMPS, EDGE_CASE_STRINGS, VALID_TIMESTAMP_CASES
from tests.support import get_file_mtimes, collect_sorted_rows
from tillcast.functions.time_text import parse_timestamp
from tillcast.operators.caching import cached
from tillcast.sources.folders import SHARED_FOLDER_SETTING, scratch_folder
from tillcast.sources.schemas import SCHEMAS, SchemaError, conform
from tillcast.sources.writers import write_table


def test_timestamps_are_parsed_strictly(spark):
    df = spark.createDataFrame(
        pa.table({"text": [*VALID_TIMESTAMP_CASES, *MALFORMED_TIMESTAMPS]})
    )
    parsed = dict(
        collect_sorted_rows(
            df.select("text", parse_timestamp(df["text"]).alias("time"))
        )
    )
    assert parsed == {**VALID_TIMESTAMP_CASES, **dict.fromkeys(MALFORMED_TIMESTAMPS)}


@pytest.mark.parametrize("times", [["2024-02-29", "soon"], [date(2024, 2, 29), None]])
def test_conform_casts_compatible_types(spark, times):
    table = pa.table(
        {
            "extra": [0, 0],
            "Timestamp": times,
            "user_id": [3, 4],
            "shop_id": pa.array([1, 2], "int16"),
        }
    )
    conformed_df = conform(spark.createDataFrame(table), "user_pay")
    assert conformed_df.schema == SCHEMAS["user_pay"]
    assert collect_sorted_rows(conformed_df) == [
        (1, 3, datetime(2024, 2, 29)),
        (2, 4, None),
    ]


def test_schema_error_lists_all_invalid_columns(spark):
    invalid_df = spark.createDataFrame(
        pa.table({"shop_id": [1.5], "timestamp": [True]})
    )
    with pytest.raises(SchemaError) as exc_info:
        conform(invalid_df, "user_view")
    assert str(exc_info.value).split("; ") == [
        "user_view.shop_id is double, not bigint",
        "user_view.user_id is missing",
        "user_view.timestamp is boolean, not timestamp_ntz",
    ]


def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path):
    df = spark.createDataFrame(
        pa.table(
            {
                "n": range(len(EDGE_CASE_STRINGS)),
                "inner": EDGE_CASE_STRINGS,
                "last": EDGE_CASE_STRINGS,
            }
        )
    )
    written_df = write_table(df, str(tmp_path / "out"), "csv", num_files=1)
    assert collect_sorted_rows(written_df) == [
        (n, text or None, text or None) for n, text in enumerate(EDGE_CASE_STRINGS)
    ]

    (part_file,) = (tmp_path / "out").glob("part-*")
    arrow_table = pyarrow.csv.read_csv(
        part_file, parse_options=pyarrow.csv.ParseOptions(newlines_in_values=True)
    )
    assert collect_sorted_rows(arrow_table, "n", "inner") == [
        (n, text or "") for n, text in enumerate(EDGE_CASE_STRINGS)
    ]


def test_write_table_supports_append_and_ignore_but_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "out")
    write_table(spark.range(2), path)
    mtimes_before = get_file_mtimes(path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), path)
    with pytest.raises(ValueError):
        write_table(spark.range(3), path, mode="overwrite")
    assert write_table(spark.range(3), path, mode="ignore").count() == 2
    assert get_file_mtimes(path) == mtimes_before
    assert write_table(spark.range(3), path, mode="append").count() == 5


def test_cached_limits_partitions_and_unpersists_on_error(spark):
    with pytest.raises(ZeroDivisionError), cached(
        spark.range(100, numPartitions=20), max_partitions=16
    ) as cached_df:
        assert (
            cached_df.storageLevel.useMemory and cached_df.rdd.getNumPartitions() == 16
        )
        raise ZeroDivisionError
    assert cached_df.storageLevel == StorageLevel.NONE


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_are_unique_paths_under_shared_folder():
    session = make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first_path = scratch_folder(session, "x")
    second_path = scratch_folder(session, "x")
    assert first_path != second_path and first_path.startswith("hdfs:///shared/x-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(make_fake_session(master, {}), "x")


def test_local_mode_falls_back_to_temp_folder():
    assert Path(scratch_folder(make_fake_session("local[2]", {}), "x")).parent.is_dir()

"""Find files that a retention policy can remove from a job's state directory. The library never deletes files."""

from collections import defaultdict

from pyspark.sql import SparkSession

from tillcast.sources.batch_tables import AppendTable
from tillcast.sources.folders import SUCCESS_MARKER, find

# Tables are stored at the state directory root or one level below, with up to two partition columns.
_TABLE_GLOBS = ("", "*/")
_PARTITION_GLOBS = ("*/*=*/", "*/*=*/*=*/")


def unused_files(spark: SparkSession, state_dir: str) -> list[str]:
    """List data files that were compacted, superseded or never committed. Call only while the job is stopped."""
    table_paths = {
        tuple(segments[:-1])
        for prefix in _TABLE_GLOBS
        for segments in find(spark, state_dir, f"{prefix}version=*")
    }
    unused_paths = _find_superseded_runs(spark, state_dir)
    for segments in table_paths:
        unused_paths += AppendTable(
            spark, "/".join([state_dir, *segments]), "shop_id bigint"
        ).unused_files()
    return sorted(unused_paths)


def _find_superseded_runs(spark: SparkSession, state_dir: str) -> list[str]:
    files, latest_committed_run = [], defaultdict(int)
    for prefix in _PARTITION_GLOBS:
        for *partition, run_dir, file_name in find(
            spark, state_dir, f"{prefix}run_no=*/*"
        ):
            run_no = int(run_dir.removeprefix("run_no="))
            if file_name == SUCCESS_MARKER:
                latest_committed_run[tuple(partition)] = max(
                    latest_committed_run[tuple(partition)], run_no
                )
            elif file_name.endswith(".parquet"):
                files.append(
                    (
                        tuple(partition),
                        run_no,
                        "/".join([state_dir, *partition, run_dir, file_name]),
                    )
                )
    return [
        path
        for partition, run_no, path in files
        if run_no != latest_committed_run[partition]
    ]
